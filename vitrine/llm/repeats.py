"""Removing paragraphs and passages that repeat across a corpus.

Exact repeats are found by windows of 32 words that start at places the words themselves choose, so
that a repeated passage has common windows wherever it stands; around those, the windows at all places
are compared, which gives the passage's exact ends.  Paragraphs that only
resemble each other meet by MinHash bands, enough of them that few are missed; those that bands connect
are searched for pairs by the exact Jaccard similarity of their five-word shingles, and of every group of
similar ones one stays.  Only then is it settled which occurrence of a repeated passage stays, among the
text that is left.  Documents are stored in blocks that stay in place; only questions about keys, and
the shingles of paragraphs that share a band, move between machines.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.llm import words
from vitrine.llm.components import components
from vitrine.llm.questions import ASKED, answer, ask, bucket_count, part_count, unpack
from vitrine.llm.shingle_join import similar_pairs
from vitrine.llm.tasks import map_groups, packed, prepare
from vitrine.session import cut_lineage

#: Text in a block, in bytes.
BLOCK_BYTES = 4 << 20
#: Words in a window (a power of 2), and consecutive places of which at least one starts a window.
WINDOW, STEP = 32, 8
#: Paragraphs with fewer words are left alone: headings, notices and other short lines repeat by nature.
LEAST_WORDS = 20
SHINGLE, ROWS = 5, 4
#: Paragraphs that one task searches for similar ones; larger groups are searched part against part.
GROUP = 2_000
BLOCK, ROW = "_block_of_text", "_row_in_block"


def band_count(percent: int, recall: float = 0.995) -> int:
    """Bands by which a pair at the threshold meets with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** ROWS))


def _repeats(keys: np.ndarray, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` occur more than once in the corpus, and which of those are not the occurrence that stays."""
    distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
    totals, mine = unpack(answers, distinct)
    stays = np.zeros(len(keys), bool)
    stays[first[mine]] = True
    repeated = totals[at] > 1
    return repeated, repeated & ~stays


class Passages:
    """The windows and paragraphs of a block of texts, as ranges of its words with keys."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = words.text_bytes(texts)
        self.hashes, self.bounds, self.begins, self.ends = words.hash_words_at(texts)
        size = len(self.hashes)
        text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        rolled, grams, step = self.hashes, self.hashes, 1
        while step < WINDOW:
            shifted = np.zeros_like(rolled)
            shifted[: max(0, size - step)] = rolled[step:]
            rolled = words.mix(rolled * np.uint64(3) + shifted)
            grams, step = (rolled if step == 2 else grams), step * 2
        chosen = np.zeros(size, bool)
        if size >= STEP:
            runs = np.lib.stride_tricks.sliding_window_view(grams, STEP)
            least = runs.min(1)
            for k in range(STEP):
                chosen[k : size - STEP + 1 + k] |= grams[k : size - STEP + 1 + k] == least
        first = np.flatnonzero(chosen)
        first = first[first + WINDOW <= self.bounds[text[first] + 1]] if size else first
        line = np.searchsorted(np.flatnonzero(self.data == 10), self.begins)
        fresh = np.ones(size, bool)
        fresh[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(fresh)
        lengths = np.diff(np.append(starts, size))
        place = np.arange(size) - np.repeat(starts, lengths)
        sums = np.add.reduceat(words.mix(self.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts) if size else self.hashes
        long = lengths >= LEAST_WORDS
        self.first = np.concatenate((first, starts[long]))
        self.last = np.concatenate((first + WINDOW, (starts + lengths)[long]))
        self.keys = np.concatenate((rolled[first], words.mix(sums[long] + lengths[long].astype(np.uint64))))
        self.paragraph = np.arange(len(self.keys)) >= len(first)
        self.windows = rolled

    def places(self, block: int) -> np.ndarray:
        """Numbers of the paragraphs in the order of the corpus; windows come out below their block's."""
        return (block << 23) + np.arange(len(self.keys)) - int((~self.paragraph).sum())

    def bands(self, answers: list[dict], bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Indexes, band keys and shingles (with bounds) of the paragraphs that stay after exact removal."""
        kept = np.flatnonzero(self.paragraph & ~_repeats(self.keys, answers)[1])
        lengths = self.last[kept] - self.first[kept]
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        inside = np.repeat(self.first[kept] - bounds[:-1], lengths) + np.arange(bounds[-1])
        sets, bounds = words.shingle_sets(self.hashes[inside], bounds, SHINGLE)
        return kept, words.minhash_bands(sets, bounds, bands, ROWS), sets, bounds

    def covered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the given ranges."""
        size = len(self.hashes) + 1
        return np.cumsum(np.bincount(first, minlength=size) - np.bincount(last, minlength=size))[:-1] > 0

    def settle(self, answers: list[dict], lost: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word goes with its paragraph, repeated or with a number in ``lost``, and where windows
        begin that may repeat in what is left: all those less than ``STEP`` places from a repeated one.

        Every ``STEP`` places inside a repeated passage hold the start of such a window, in each of its copies,
        so all copies ask for all of the passage's windows."""
        repeated, more = _repeats(self.keys, answers)
        paragraphs = self.paragraph & (more | np.isin(self.places(block), lost))
        gone = self.covered(self.first[paragraphs], self.last[paragraphs])
        found = self.first[repeated & ~self.paragraph]
        text = np.searchsorted(self.bounds, found, "right") - 1
        last = np.minimum(found + STEP, self.bounds[text + 1] - WINDOW + 1)
        begins = np.flatnonzero(self.covered(np.maximum(found - STEP + 1, self.bounds[text]), last))
        sums = np.concatenate(([0], np.cumsum(gone)))
        return gone, begins[sums[begins + WINDOW] == sums[begins]]

    def without(self, gone: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The texts without the words that are ``gone``, and the number of those."""
        sums = np.concatenate(([0], np.cumsum(gone)))
        counts = sums[self.bounds[1:]] - sums[self.bounds[:-1]]
        texts = []
        for i, count in enumerate(counts):
            low, high = self.offsets[i], self.offsets[i + 1]
            if not count:
                texts.append(self.data[low:high].tobytes().decode())
                continue
            own = slice(self.bounds[i], self.bounds[i + 1])
            edges = np.flatnonzero(np.diff(gone[own], prepend=False, append=False)) + self.bounds[i]
            parts, at = [], low
            for begin, end in zip(edges[::2], edges[1::2]):
                parts.append(self.data[at : self.begins[begin]].tobytes())
                at = self.begins[end] if end < self.bounds[i + 1] else high
            parts.append(self.data[at:high].tobytes())
            texts.append(b"".join(parts).decode())
        return texts, counts


def store_blocks(documents: DataFrame, table: str) -> None:
    """Write ``documents`` as a table bucketed by blocks of neighbouring rows."""
    names = [*documents.columns, BLOCK, ROW]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, row, size = TaskContext.get().partitionId() << 20, 0, 0
        for batch in batches:
            at = 0
            while at < len(batch):
                _, offsets = words.text_bytes(batch.column("text").slice(at).cast(pa.string()))
                take = max(1, int(np.searchsorted(offsets, BLOCK_BYTES - size, "right")) - 1)
                part = batch.slice(at, take)
                numbers = [pa.array(np.full(len(part), block)), pa.array(np.arange(row, row + len(part)))]
                yield pa.RecordBatch.from_arrays([*part.columns, *numbers], names)
                row, at, size = row + len(part), at + take, size + int(offsets[len(part)])
                if at < len(batch) or size >= BLOCK_BYTES:
                    block, row, size = block + 1, 0, 0

    schema = StructType([*documents.schema.fields, StructField(BLOCK, LongType()), StructField(ROW, LongType())])
    stored = documents.mapInArrow(run, schema)
    stored.write.bucketBy(bucket_count(documents), BLOCK).option("compression", "zstd").saveAsTable(table)


def _visit(stored: DataFrame, notes: DataFrame, function: Callable[[int, pa.Table, dict], pa.Table], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to every block's number, rows and notes (one row of ``notes`` for each ``block``)."""

    def run(rows: pa.Table, note: pa.Table) -> pa.Table:
        rows = rows.sort_by(ROW)
        result = function(rows.column(BLOCK)[0].as_py(), rows, note.to_pylist()[0])
        pa.default_memory_pool().release_unused()
        return result

    return stored.groupBy(BLOCK).cogroup(notes.groupBy("block")).applyInArrow(run, schema)


def _notes(answers: DataFrame) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("part", "totals", "mine")).alias("answers"))


def _texts(rows: pa.Table) -> pa.Array:
    return pa.concat_arrays(rows.column("text").cast(pa.large_string()).chunks)


def _similar(met: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar paragraphs of ``met`` (``paragraph, bands, shingles``).

    The first paragraph of each band only ties the band's others into a group; inside it all are compared."""
    banded = met.select("paragraph", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("paragraph").alias("hub"))
    groups = components(banded.join(hubs, "band").select(F.col("paragraph").alias("a"), F.col("hub").alias("b")))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    grouped = cut_lineage(groups.join(sizes, "component").select(F.col("node").alias("paragraph"), "component", "parts", part), "groups")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    facing = met.select("paragraph", "shingles").join(grouped, "paragraph").withColumn("other", others).select(
        "paragraph", "shingles", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("paragraph")
        numbers, part = rows.column("paragraph").to_numpy(), rows.column("part").to_numpy()
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        links = similar_pairs([np.frombuffer(s.as_py(), np.uint64) for s in rows.column("shingles")], part == low, part == high, percent)
        a, b = np.array(links, int).reshape(-1, 2).T
        return pa.table({"a": pa.array(numbers[a], pa.int64()), "b": pa.array(numbers[b], pa.int64())})

    return map_groups(facing, ["component", "low", "high"], search, "a long, b long")


def remove_repeats(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` (any columns, with ``text``) without repeated passages, plus ``removed_words``.

    Of passages of 39 or more equal words, and of paragraphs of 20 or more whose five-word shingles have a
    Jaccard similarity of at least ``percent`` percent, one occurrence stays in the corpus.  Documents keep
    their row even when all of their text goes.  Null and empty texts stay as they are, as do short lines;
    of repeated rows the first keeps its text."""
    spark = documents.sparkSession
    prepare(spark)
    table = f"text_blocks_{uuid.uuid4().hex}"
    store_blocks(documents.withColumn("text", F.col("text").cast("string")), table)
    try:
        return cut_lineage(_removed(spark.table(table), max(1, documents.rdd.getNumPartitions()), percent), "without_repeats")
    finally:
        spark.sql(f"DROP TABLE {table}")


def _removed(stored: DataFrame, size: int, percent: int) -> DataFrame:
    parts, bands = part_count(size), band_count(percent)
    texts = stored.select(BLOCK, ROW, "text")

    def ask_exact(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(ROW)
        keys, counts = np.unique(Passages(_texts(rows)).keys, return_counts=True)
        return pa.Table.from_batches([ask(rows.column(BLOCK)[0].as_py(), keys, counts, parts)])

    exact = _notes(answer(texts.groupBy(BLOCK).applyInArrow(ask_exact, ASKED), "exact"))

    def ask_bands(block: int, rows: pa.Table, note: dict) -> pa.Table:
        _, keys, _, _ = Passages(_texts(rows)).bands(note["answers"], bands)
        keys, counts = np.unique(keys, return_counts=True)
        return pa.Table.from_batches([ask(block, keys, counts, parts)])

    shared = _notes(answer(_visit(texts, exact, ask_bands, ASKED), "bands")).withColumnRenamed("answers", "bands")

    def meet(block: int, rows: pa.Table, note: dict) -> pa.Table:
        """Paragraphs that share bands with others, each once with those bands and its shingles."""
        passages = Passages(_texts(rows))
        kept, banded, sets, bounds = passages.bands(note["answers"], bands)
        distinct, at = np.unique(banded, return_inverse=True)
        totals, _ = unpack(note["bands"], distinct)
        common = (totals[at.ravel()] > 1).reshape(banded.shape)
        chosen = np.flatnonzero(common.any(1))
        return pa.table(
            {
                "block": pa.array(np.full(len(chosen), block)),
                "paragraph": pa.array(passages.places(block)[kept[chosen]]),
                "bands": pa.array([banded[k, common[k]].view(np.int64) for k in chosen], pa.list_(pa.int64())),
                "shingles": pa.array([sets[bounds[k] : bounds[k + 1]].tobytes() for k in chosen], pa.binary()),
            }
        )

    both = exact.join(shared, "block")
    met = cut_lineage(_visit(texts, both, meet, "block long, paragraph long, bands array<long>, shingles binary"), "met")
    # A group's smallest number is its first paragraph.
    groups = components(_similar(met, percent))
    lost = groups.where("node != component").select(F.col("node").alias("paragraph"))
    places = met.select("block", "paragraph").join(lost, "paragraph").groupBy("block").agg(F.collect_list("paragraph").alias("lost"))
    settled = exact.join(cut_lineage(places, "lost"), "block", "left")

    def ask_windows(block: int, rows: pa.Table, note: dict) -> pa.Table:
        passages = Passages(_texts(rows))
        _, begins = passages.settle(note["answers"], np.array(note["lost"] or [], np.int64), block)
        keys, counts = np.unique(passages.windows[begins], return_counts=True)
        return pa.Table.from_batches([ask(block, keys, counts, parts)])

    left = _notes(answer(_visit(texts, settled, ask_windows, ASKED), "windows")).withColumnRenamed("answers", "windows")
    schema = StructType([f for f in stored.schema.fields if f.name not in (BLOCK, ROW)] + [StructField("removed_words", LongType())])

    def finish(block: int, rows: pa.Table, note: dict) -> pa.Table:
        passages = Passages(_texts(rows))
        gone, begins = passages.settle(note["answers"], np.array(note["lost"] or [], np.int64), block)
        begins = begins[_repeats(passages.windows[begins], note["windows"])[1]]
        texts, counts = passages.without(gone | passages.covered(begins, begins + WINDOW))
        missing = rows.column("text").is_null().to_numpy()
        rows = rows.drop([BLOCK, ROW])
        rows = rows.set_column(rows.column_names.index("text"), "text", pa.array(texts, pa.string(), mask=missing))
        return rows.append_column("removed_words", pa.array(counts, pa.int64()))

    return _visit(stored, settled.join(left, "block"), finish, schema)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after repeated passages are gone, and how many words went."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "removed_words", "text")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages, and without those documents that held nothing else."""
    # The text travels once, outside its document.
    apart = packed(documents, "text").withColumn("document", F.col("document").withField("text", F.lit(None).cast("string")))
    left = remove_repeats(apart).where("removed_words = 0 or length(trim(text)) > 0")
    return left.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")
