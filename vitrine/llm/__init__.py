"""Operators that prepare training text: archives, tokens, scores, duplicates and mixes."""
