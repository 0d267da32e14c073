"""Token counts without token ids.

A byte-level tokenizer first cuts a text into pre-tokens and then each pre-token into
pieces on its own.  Pre-tokens repeat, so their pieces are counted once per distinct
pre-token, joined to each document's pre-token frequencies and summed.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tasks import map_batches

#: How a byte-level vocabulary of this family cuts texts into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Outside these blocks (Latin to Cyrillic, punctuation, currency, CJK, kana, Hangul), versions of
#: Unicode disagree on which characters are letters; the tokenizer itself cuts such texts.
UNSETTLED = regex.compile("[^\0-ԯ‐-⁤₠-₽　-〿ぁ-ゖァ-ヺ一-龥가-힣]")
#: Distinct pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> "PieceCounts":
    return PieceCounts(vocabulary)


class PieceCounts(dict):
    """Pieces of every pre-token met so far."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def pre_tokens(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PRE_TOKENS.findall(text)

    def learn(self, pre_tokens: set[str]) -> None:
        new = [t for t in pre_tokens if t not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(pre_tokens)
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            self.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))


def token_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``documents`` (``doc_id, text``).

    ``vocabulary`` is a tokenizer definition (JSON text) with a byte-level pre-tokenizer.  Begin,
    end and padding tokens are not counted; the vocabulary's special strings count as one token
    where a text holds them.  A null or empty text has no bytes and no tokens; repeated rows and
    null ids each give their own row.  Documents stay where they were read: nothing is shuffled."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pieces = _counter(vocabulary)
        ids = batch.column("doc_id")
        for start in range(0, len(batch), 500):
            texts = [t or "" for t in batch.column("text").slice(start, 500).to_pylist()]
            frequencies, specials = [], []
            for text in texts:
                parts = pieces.special.split(text) if pieces.special else [text]
                specials.append(len(parts) - 1)
                found = Counter()
                for part in parts:
                    found.update(pieces.pre_tokens(part))
                frequencies.append(found)
            pieces.learn(set().union(*frequencies))
            totals = [n + sum(k * pieces[t] for t, k in f.items()) for n, f in zip(specials, frequencies)]
            yield pa.record_batch(
                [ids.slice(start, 500), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, count, "doc_id long, n_bytes long, n_tokens long")


def context_overflow(spark: SparkSession, folder: str, vocabularies: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context of ``limit`` tokens.

    ``vocabularies`` names the folder of tokenizer definitions (default: ``TOKENIZER_DIR``)."""
    vocabulary = Path(vocabularies or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    counted = token_counts(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
