"""Joining documents whose word shingles have a high Jaccard similarity.

Documents with equal shingle sets are one to the join.  MinHash bands bring together those that may
be similar, with so many bands that a pair at the threshold is missed less than once in a
million; each resulting group then searches itself exactly.  The search counts in how many of a
document's inverted lists every other one occurs.  Few documents reach the overlap that the
threshold asks for, so only the short lists are merged, and the long ones are merely probed for
the candidates that come out (DivideSkip).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import words
from vitrine.llm.components import components
from vitrine.llm.tasks import map_batches, map_groups, numbered
from vitrine.session import cut_lineage

#: Minimum hashes in a band.
ROWS = 5
#: Documents whose inverted lists one task holds; larger groups are searched block against block.
BLOCK = 2_000


def band_count(percent: int) -> int:
    """Bands with which a pair at the threshold shares none at most once in a million."""
    return math.ceil(math.log(1e-6) / math.log(1 - (percent / 100) ** ROWS))


def _sets(documents: DataFrame, size: int, bands: int) -> DataFrame:
    """``doc_id, n_shingles, same, bands``: ``same`` is equal for equal shingle sets, null for empty ones."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            values, bounds = words.shingle_sets(*words.hash_words(part.column("text")), size)
            counts = np.diff(bounds)
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(words.mix(values + np.uint64(1)), out=sums[1:])
            same = words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts.astype(np.uint64)).view(np.int64)
            filled = np.flatnonzero(counts)
            keys = words.minhash_bands(values, np.append(bounds[filled], len(values)), bands, ROWS).view(np.int64)
            offsets = np.concatenate(([0], np.cumsum(np.where(counts > 0, bands, 0)))).astype(np.int32)
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(same, pa.int64(), mask=counts == 0),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                ],
                ["doc_id", "n_shingles", "same", "bands"],
            )

    return map_batches(documents, run, "doc_id long, n_shingles long, same long, bands array<long>")


def similar_pairs(sets: list[np.ndarray], asking: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets ``asking`` and ``asked`` with the wanted similarity, as many as connect all
    that are connected: a pair that earlier links already join is not looked at again."""
    sizes = np.array([len(s) for s in sets])
    holders = np.flatnonzero(asked)
    values = np.concatenate([sets[k] for k in holders])
    owners = np.repeat(holders, sizes[holders])
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    listed, begins = np.unique(values, return_index=True)
    ends = np.append(begins[1:], len(values))
    places = np.repeat(np.arange(len(listed)), ends - begins) * len(sets) + owners
    group = np.arange(len(sets))
    links = []
    for q in np.flatnonzero(asking):
        at = np.searchsorted(listed, sets[q])
        at = at[(at < len(listed)) & (listed[np.minimum(at, len(listed) - 1)] == sets[q])]
        needed = -(-percent * sizes[q] // 100)
        if len(at) < needed:
            continue
        at = at[np.argsort(begins[at] - ends[at], kind="stable")]  # longest lists first
        longest = ends[at[0]] - begins[at[0]]
        long_lists = min(needed - 1, int(needed / (0.01 * math.log2(longest + 1) + 1)))
        probed, merged = at[:long_lists], at[long_lists:]
        found, counts = np.unique(np.concatenate([owners[begins[k] : ends[k]] for k in merged]), return_counts=True)
        kept = (counts >= needed - long_lists) & (group[found] != group[q])
        kept &= (100 * sizes[found] >= percent * sizes[q]) & (percent * sizes[found] <= 100 * sizes[q])
        found, counts = found[kept], counts[kept]
        for start in range(0, len(found), 64):
            part = found[start : start + 64]
            part = part[group[part] != group[q]]
            if not len(part):
                continue
            wanted = (probed[:, None] * len(sets) + part[None, :]).ravel()
            spot = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            common = (places[spot] == wanted).reshape(len(probed), len(part)).sum(0) + counts[np.searchsorted(found, part)]
            for other in part[100 * common >= percent * (sizes[q] + sizes[part] - common)]:
                if group[other] != group[q]:
                    links.append((int(q), int(other)))
                    group[group == group[other]] = group[q]
    return links


def _search(grouped: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` inside the groups of ``grouped`` (``member, part, parts``)."""
    texts = documents.join(grouped, F.col("doc_id") == F.col("member")).select("doc_id", "text", "part", "blocks", "block")

    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            values, bounds = words.shingle_sets(*words.hash_words(part.column("text")), size)
            packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch(
                [part.column(c) for c in ("doc_id", "part", "blocks", "block")] + [pa.array(packed, pa.binary())],
                ["doc_id", "part", "blocks", "block", "shingles"],
            )

    held = map_batches(texts, sets, "doc_id long, part long, blocks long, block long, shingles binary")
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    met = held.withColumn("other", F.explode(others)).select(
        "doc_id", "part", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        ids, block = rows.column("doc_id").to_numpy(), rows.column("block").to_numpy()
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        links = similar_pairs([np.frombuffer(s.as_py(), np.uint64) for s in rows.column("shingles")], block == low, block == high, percent)
        a, b = (np.array([link[i] for link in links], int) for i in (0, 1))
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return map_groups(met, ["part", "low", "high"], search, "a long, b long")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents`` (``doc_id, text``).

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` percent; ``component_id`` is the smallest id reachable by links.  A text with fewer words
    is one shingle.  Null and empty texts have none and are linked with nothing.  Rows that repeat an id
    each appear with the component of their own text; rows without an id are linked with nothing."""
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = cut_lineage(_sets(documents, size, band_count(percent)), "sets")
    # One document stands for all with the same set; the struct's order makes it the smallest id.
    stands = cut_lineage(
        sets.where("same is not null and doc_id is not null").groupBy("same").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(
            "same", F.col("first.doc_id").alias("member"), F.col("first.bands").alias("bands")
        ),
        "stands",
    )
    banded = stands.select("member", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("member").alias("hub"), F.max("member").alias("last")).where("hub < last").select("band", "hub")
    meeting = banded.join(hubs, "band").where("member != hub").select(F.col("member").alias("a"), F.col("hub").alias("b"))
    groups = components(meeting)
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    grouped = groups.join(sizes, "component").select(
        F.col("node").alias("member"), F.col("component").alias("part"), "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    )
    linked = components(_search(cut_lineage(grouped, "groups"), documents, size, percent))
    classes = stands.select("same", "member").join(linked, F.col("member") == F.col("node"), "left").select(
        "same", F.coalesce("component", "member").alias("class")
    )
    return sets.select("doc_id", "n_shingles", "same").join(classes, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id")
    )


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of similar ones, the first as they are stored; all columns stay.

    Missing and repeated ids don't matter, and of repeated rows one stays.  Texts without words all stay.
    ``documents`` is a stored table, which is read twice."""
    rows = numbered(documents)
    similar = similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text"))
    others = cut_lineage(similar.where("component_id != doc_id").select(F.col("doc_id").alias("row")), "others")
    return rows.join(others, "row", "left_anti").select("document.*")
