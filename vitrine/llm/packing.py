"""Token sequences of one length, cut from the whole corpus laid end to end.

The first pass encodes every document and notes how many tokens its task had before it.  Prefix sums over
the tasks' totals then give each document its place in the whole, and the second pass cuts at every multiple
of the sequence length.  A document that runs over a cut leaves a piece on each side, so only the end of the
corpus is short of a full sequence; it becomes sequences whose lengths are powers of two.  Nothing is padded.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tasks import prepare
from vitrine.llm.token_counts import REMEMBERED, UNSETTLED, PieceCounts
from vitrine.session import cut_lineage

#: Ids are packed as unsigned 32-bit integers, lowest byte first.
ID_BYTES = 4
#: Texts encoded at once.
AT_ONCE = 200


def _settled(kind: str) -> str:
    """The characters of a Unicode category (by its first letter) on which its versions agree, as ranges of a pattern."""
    places = np.array([c for c in range(0x10000) if unicodedata.category(chr(c))[0] == kind and not UNSETTLED.match(chr(c))])
    ends = np.flatnonzero(np.diff(places, append=-1) != 1)
    return "".join(f"{chr(places[a])}-{chr(places[b])}" for a, b in zip(np.append(0, ends[:-1] + 1), ends))


def _fast_pre_tokens() -> re.Pattern:
    """The same cuts as ``PRE_TOKENS`` in texts of settled characters, found in half the time."""
    letters, numbers = _settled("L"), _settled("N")
    return re.compile(rf" ?[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{numbers}]+| ?[^\s{letters}{numbers}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceIds(PieceCounts):
    """Packed ids of every pre-token met so far."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.model, self.letters, self.settled = self.tokenizer.model, _byte_letters(), _fast_pre_tokens()

    def __missing__(self, text: str) -> bytes:
        pieces = self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))
        if len(self) >= REMEMBERED:
            self.clear()
        self[text] = ids = array("I", [piece.id for piece in pieces]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; the vocabulary's special strings have their own ids."""
        return b"".join([b"".join(map(self.__getitem__, pre_tokens)) + special for pre_tokens, special in self.parts(text)])

    def parts(self, text: str) -> Iterator[tuple[list[str], bytes]]:
        """The pre-tokens before each special string and at the end, with the special string's id."""
        split = self.pre_tokens if UNSETTLED.search(text) else self.settled.findall
        at = 0
        for found in self.special.finditer(text) if self.special else ():
            yield split(text[at : found.start()]), array("I", [self.tokenizer.token_to_id(found[0])]).tobytes()
            at = found.end()
        yield split(text[at:]), b""


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PieceIds:
    return PieceIds(vocabulary)


def _encoded(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id, ids, doc_tokens`` of every document, with its ``task`` and the tokens ``before`` it there."""
    prepare(documents.sparkSession)
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, total, encoder = TaskContext.get().partitionId(), 0, _encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                ids = pa.array([encoder.encode(t or "") + end for t in part.column("text").to_pylist()], pa.binary())
                sizes = np.array([len(i.as_buffer()) for i in ids], np.int64) // ID_BYTES
                before = total + np.cumsum(sizes) - sizes
                total += int(sizes.sum())
                columns = [part.column("doc_id"), ids, pa.array(sizes), pa.array(np.full(len(part), task)), pa.array(before)]
                yield pa.record_batch(columns, ["doc_id", "ids", "doc_tokens", "task", "before"])
        pa.default_memory_pool().release_unused()

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, doc_tokens long, task long, before long")


def pack(documents: DataFrame, vocabulary: str, end_id: int = 0, length: int = 1024) -> DataFrame:
    """``sequence_id, offset, doc_id, start, length, ids, doc_tokens``: the pieces of all documents in sequences of ``length`` tokens.

    ``vocabulary`` is a tokenizer definition (JSON text) with a byte-level pre-tokenizer.  Every row of
    ``documents`` (``doc_id, text``) gives its tokens and then ``end_id``, ``doc_tokens`` in all; a null or
    empty text gives ``end_id`` alone, and repeated rows and null ids each have their own pieces.  ``start``
    counts the document's tokens before the piece, ``offset`` those of the sequence; ``ids`` are packed
    32-bit integers.  Documents follow each other as they are stored.  Texts are encoded once, into a table
    in the shared checkpoint folder, and are never shuffled.  Other columns are ignored."""
    encoded = cut_lineage(_encoded(documents, vocabulary, end_id), "encoded")
    totals = encoded.groupBy("task").agg(F.sum("doc_tokens").alias("tokens"))
    first = F.sum("tokens").over(Window.orderBy("task")) - F.col("tokens")
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    # Sequences end at each multiple of the length, then at the powers of two that make up what is left.
    full, left = divmod(total, length)
    ends, at = [], full * length
    for bit in reversed(range(length.bit_length())):
        if left >> bit & 1:
            at += 1 << bit
            ends.append(at)
    late_ends = F.array(*map(F.lit, ends)) if ends else F.array().cast("array<long>")

    def sequence_of(place: Column) -> Column:
        return F.least(F.floor(place / length), F.lit(full)) + F.size(F.filter(late_ends, lambda e: e <= place))

    def end_of(sequence: Column) -> Column:
        return F.when(sequence < full, (sequence + 1) * length).otherwise(F.get(late_ends, (sequence - full).cast("int")))

    def piece(sequence: Column) -> Column:
        begin = F.greatest(F.col("place"), F.coalesce(end_of(sequence - 1), F.lit(0)))
        size = F.least(F.col("place") + F.col("doc_tokens"), end_of(sequence)) - begin
        begin_of_sequence = F.when(sequence > 0, end_of(sequence - 1)).otherwise(0)
        start = begin - F.col("place")
        ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int"))
        return F.struct(
            sequence.alias("sequence_id"), (begin - begin_of_sequence).alias("offset"), "doc_id", start.alias("start"), size.alias("length"), ids.alias("ids"), "doc_tokens"
        )

    # One row a task: small enough to send to every executor whatever the size of the corpus.
    placed = encoded.join(F.broadcast(totals.select("task", first.alias("first"))), "task").withColumn("place", F.col("first") + F.col("before"))
    last = F.col("place") + F.col("doc_tokens") - 1
    pieces = F.transform(F.sequence(sequence_of(F.col("place")), sequence_of(last)), piece)
    return placed.select(F.inline(pieces))


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the pieces of :func:`pack` put together, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Where each document's tokens went, with a checksum of every piece, in sequences of 1,024 tokens.

    ``vocabularies`` names the folder of tokenizer definitions (default: ``TOKENIZER_DIR``)."""
    vocabulary = Path(vocabularies or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
