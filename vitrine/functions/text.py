"""Text cleaning and word splitting as Spark column expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Characters that JavaScript's String.prototype.trim removes: U+0009-000D, U+0020,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000 and U+FEFF.
# U+200E (left-to-right mark) is not among them.
JS_WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E), 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF,
    ]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(col: Column | str) -> Column:
    """Delete every LF, then trim JavaScript whitespace from both ends.

    Inner spaces, tabs and CR stay; NULL stays NULL.  Runs inside the JVM."""
    return F.btrim(F.replace(_col(col), F.lit("\n"), F.lit("")), F.lit(JS_WHITESPACE))


def clean_array(col: Column | str) -> Column:
    """``clean_text`` applied to every element; NULL arrays stay NULL."""
    return F.transform(_col(col), lambda x: clean_text(x))


def _fold_accents_series(s: pd.Series) -> pd.Series:
    import unicodedata

    def fold(v):
        d = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in d if not unicodedata.combining(ch)).lower()

    return s.map(fold, na_action="ignore")


def _nfc_series(s: pd.Series) -> pd.Series:
    import unicodedata

    return s.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def _fold_accents(c: Column) -> Column:
    # Built on call, not at import: workers import this module without a session.
    return pandas_udf(_fold_accents_series, "string")(c)


def _nfc(c: Column) -> Column:
    return pandas_udf(_nfc_series, "string")(c)


def title_words(col: Column | str) -> Column:
    """Words of a title, ignoring case, accents and punctuation.

    Unicode NFKD with combining marks removed, lower-cased, then split on runs
    of characters that are neither letters nor digits; empty pieces dropped.
    Spark has no Unicode normaliser, so only the folding step is an
    Arrow-batched Python function; the split stays in the JVM."""
    folded = _fold_accents(_col(col))
    return F.filter(F.split(folded, r"[^\p{L}\p{N}]+"), lambda w: w != F.lit(""))


def fold_for_compare(col: Column | str) -> Column:
    """NFC, lower-case, whitespace runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_nfc(_col(col))), r"(?U)\s+", " "))
