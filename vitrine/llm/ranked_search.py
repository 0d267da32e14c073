"""The highest-scoring documents for each of many search texts.

Documents are read twice: once for the terms that any search text asks for, and once to rank them.
Every task puts its documents into blocks.  In a block, each term has a list of the documents that hold it
and a sparse table over that list, which gives the highest score of the term in any range of documents with
two lookups.  Summed over a text's terms, these bound what a document of the range can score.  The search
opens the ranges with the highest bounds first: it scores the range's document with the single highest
term score, and puts the ranges before and after that document back, unless their bounds are too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tasks import map_batches, prepare
from vitrine.llm.words import hash_words_at
from vitrine.session import cut_lineage

#: Byte values between terms: ASCII other than digits and letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Search texts are taken in blocks of about so many terms; the documents are read anew for each block.
TERMS_AT_ONCE = 500_000
#: Documents are searched in blocks of about so many entries in posting lists.
ENTRIES = 1_500_000
#: Ranges opened at once.
OPENED = 512
#: Stands for a missing document id while documents are ranked; it sorts last.
NO_ID = np.iinfo(np.int64).max


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id, terms``: hashes of the distinct terms of all texts of an item."""

    def terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, bounds, _, _ = hash_words_at(batch.column("text"), BETWEEN)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.record_batch([batch.column("item_id"), lists], ["item_id", "terms"])

    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    found = map_batches(rows, terms, "item_id long, terms array<long>").select("item_id", F.explode("terms").alias("term"))
    return found.distinct().groupBy("item_id").agg(F.collect_list("term").alias("terms"))


def _asked_terms(documents: DataFrame, asked: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document: its length in terms, which of the ``asked`` ones it
    holds (as places in that sorted array), and how often."""

    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, bounds, _, _ = hash_words_at(batch.column("text"), BETWEEN)
        places = np.minimum(np.searchsorted(asked, hashes.view(np.int64)), len(asked) - 1)
        hit = asked[places] == hashes.view(np.int64)
        owners = np.repeat(np.arange(len(batch)), np.diff(bounds))[hit]
        held, counts = np.unique(owners * len(asked) + places[hit], return_counts=True)
        offsets = pa.array(np.searchsorted(held, np.arange(len(batch) + 1) * len(asked)), pa.int32())
        columns = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (held % len(asked), counts)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), *columns], ["doc_id", "n", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, find, "doc_id long, n long, terms array<int>, counts array<int>")


class Block:
    """Posting lists of one block of documents, one after the other, with their sparse tables.

    ``documents`` and ``terms`` give each entry's document (its place among ``ids``) and term, ``scores``
    what that term adds to that document."""

    def __init__(self, ids: np.ndarray, documents: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        order = np.argsort(terms * len(ids) + documents)
        self.ids, self.documents, self.scores = ids, documents[order], scores[order]
        self.keys = (terms * len(ids) + documents)[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Entries by ascending score: tables of these ranks give both the highest score and where it stands.
        self.by_rank = np.argsort(self.scores, kind="stable")
        ranks = np.empty(len(order), np.int32)
        ranks[self.by_rank] = np.arange(len(order), dtype=np.int32)
        levels, width, longest = [ranks], 1, int(np.diff(self.starts).max(initial=0))
        while 2 * width <= longest:
            wider = levels[-1].copy()
            np.maximum(levels[-1][:-width], levels[-1][width:], out=wider[:-width])
            levels.append(wider)
            width *= 2
        self.table = np.stack(levels)
        self.ranked_scores = np.append(self.scores[self.by_rank], 0)  # the last one is that of no entry

    def highest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The rank of the highest score among the entries from ``first`` to before ``end``; -1 if there are none."""
        some = end > first
        level = np.frexp(np.maximum(end - first, 1))[1] - 1
        ranks = np.maximum(self.table[level, np.where(some, first, 0)], self.table[level, np.where(some, end - (1 << level), 0)])
        return np.where(some, ranks, -1)

    def search(self, terms: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of this block's documents and those found before (``scores``, ``ids``), best first."""
        first, end = self.starts[terms][None, :], self.starts[terms + 1][None, :]
        ranks = self.highest(first, end)
        bounds = self.ranked_scores[ranks].sum(1)
        while True:
            least = scores[-1] if len(scores) == k else 1
            open_ = bounds >= least
            first, end, ranks, bounds = first[open_], end[open_], ranks[open_], bounds[open_]
            if not len(bounds):
                return scores, ids
            best = np.argpartition(-bounds, OPENED)[:OPENED] if len(bounds) > OPENED else np.arange(len(bounds))
            middle = self.documents[self.by_rank[ranks[best].max(1)]]
            at = np.searchsorted(self.keys, terms * len(self.ids) + middle[:, None])
            there = np.minimum(at, len(self.keys) - 1)
            holds = (at < end[best]) & (self.documents[there] == middle[:, None])
            scores = np.append(scores, np.where(holds, self.scores[there], 0).sum(1))
            ids = np.append(ids, self.ids[middle])
            top = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top], ids[top]
            rest = np.ones(len(bounds), bool)
            rest[best] = False
            parts = np.concatenate((first[best], at + holds)), np.concatenate((at, end[best]))
            part_ranks = self.highest(*parts)
            first, end = np.concatenate((first[rest], parts[0])), np.concatenate((end[rest], parts[1]))
            ranks = np.concatenate((ranks[rest], part_ranks))
            bounds = np.concatenate((bounds[rest], self.ranked_scores[part_ranks].sum(1)))


def _best_of_tasks(found: DataFrame, items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the ``k`` best documents of every task for every item."""
    prepare(found.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

        def search_block(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
            counts = rows["counts"].combine_chunks()
            owners = np.repeat(np.arange(len(ids)), np.diff(counts.offsets.to_numpy()))
            terms = rows["terms"].combine_chunks().flatten().to_numpy().astype(np.int64)
            if not len(terms):
                return
            often = counts.flatten().to_numpy().astype(np.int64)
            lengths = 100 - 50 + (50 * rows["n"].to_numpy() * n_documents) // n_terms
            block = Block(ids, owners, terms, weights[terms] * ((1_000_000_000 * often) // (1000 * often + 20 * lengths[owners])), len(weights))
            for i, (_, asked) in enumerate(items):
                best[i] = block.search(asked, k, *best[i])

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries >= ENTRIES:
                search_block(held)
                held, entries = [], 0
        if held:
            search_block(held)
        for (item, _), (scores, ids) in zip(items, best):
            doc_ids = pa.array(ids, pa.int64(), mask=ids == NO_ID)
            yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), doc_ids, pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return found.select("doc_id", "n", "terms", "counts").mapInArrow(search, "item_id long, doc_id long, score long")


def _search_block(documents: DataFrame, items: list[tuple[int | None, list[int]]], k: int) -> DataFrame:
    asked = np.unique(np.concatenate([np.array(terms, np.int64) for _, terms in items]))
    found = cut_lineage(_asked_terms(documents, asked), "asked_terms")
    totals = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("documents")).toArrow()
    documents_with = np.zeros(len(asked))
    documents_with[held["term"].to_numpy()] = held["documents"].to_numpy()
    weights = np.floor(1000 * np.log((2 * totals.documents + 2) / (2 * documents_with + 1))).astype(np.int64)
    places = [(item, np.searchsorted(asked, np.array(terms, np.int64))) for item, terms in items]
    return _best_of_tasks(found, places, weights, totals.documents, max(totals.terms or 0, 1), k)


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best ``documents`` (``doc_id, text``) for each item (``item_id, text``).

    Terms are runs of digits, letters and characters outside ASCII; only A-Z count as a-z.  Rare terms
    weigh more, repeats of a term add less and less, and long documents need more of them.  Scores are whole
    numbers, so they are the same however the documents are spread; equal scores rank by ascending id.

    Documents that share no term with an item are not listed for it, nor are those with null or empty texts.
    Every row of ``documents`` ranks on its own, also repeated rows and those without an id, which come last
    among equals.  Rows of ``items`` with the same id count as one item with the terms of all of them; an
    item without terms gives no rows.  Other columns are ignored."""
    parts, held, size = [], [], 0
    for row in _item_terms(items).toLocalIterator():
        held.append((row.item_id, row.terms))
        size += len(row.terms)
        if size >= TERMS_AT_ONCE:
            parts.append(_search_block(documents, held, k))
            held, size = [], 0
    if held:
        parts.append(_search_block(documents, held, k))
    if not parts:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents most like each benchmark item, in which its text may have leaked into the corpus."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
