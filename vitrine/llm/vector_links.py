"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Similar vectors lie close together on most random lines.  Vectors are sorted along many such
lines, every vector counts how often each other one falls into a window around it, and pairs with
enough collisions are compared exactly.  Window and count are set so that a pair at the threshold
passes 999 times in 1,000.  To keep this from comparing all with all, vectors first meet in cells, given by
the sides of a few random planes on which they lie, in as many rounds as the wanted recall takes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.tasks import map_batches, map_groups
from vitrine.session import cut_lineage

#: Projections on which collisions are counted.
LINES = 32
#: Vectors compared in one task; cells are made about as large, and larger ones are met block by block.
BLOCK = 2_000
#: Share of linked pairs at the threshold that meet in some cell.
RECALL = 1 - 1e-6


def window_and_count(least: float) -> tuple[float, int]:
    """Half the window's width, and the collisions out of ``LINES`` that a pair with cosine ``least`` reaches."""
    spread = math.sqrt(2 - 2 * least)  # of the difference of two such unit vectors' projections
    hit = math.erf(1.35 / math.sqrt(2))
    missed, count = 0.0, 0
    while (missed := missed + math.comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)) < 1e-3:
        count += 1
    return 1.35 * spread, count


def rounds_and_planes(vectors: int, least: float) -> tuple[int, int]:
    """Rounds of cells, and planes that part each round's cells."""
    planes = max(0, int(math.log2(max(1, vectors / BLOCK))))
    together = (1 - math.acos(least) / math.pi) ** planes
    return 1 if planes == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - together)), planes


def near_pairs(unit: np.ndarray, asking: np.ndarray, asked: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs between two sets of rows of ``unit``, given by place, with a cosine of ``least`` or more."""
    width, enough = window_and_count(least)
    lines = np.random.default_rng(8).standard_normal((unit.shape[1], LINES))
    there, here = unit[asked] @ lines, unit[asking] @ lines
    collisions = np.zeros((len(asking), len(asked)), np.uint8)
    for line in range(LINES):
        order = np.argsort(there[:, line])
        along = there[order, line]
        begins = np.searchsorted(along, here[:, line] - width)
        ends = np.searchsorted(along, here[:, line] + width, "right")
        for query, (begin, end) in enumerate(zip(begins, ends)):
            collisions[query, order[begin:end]] += 1
    a, b = np.nonzero(collisions >= enough)
    a, b = asking[a], asked[b]
    close = np.concatenate([np.einsum("ij,ij->i", unit[a[k : k + 50_000]], unit[b[k : k + 50_000]]) >= least for k in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
    return a[close], b[close]


def _units(embeddings: DataFrame) -> DataFrame:
    """``vec_id, same, unit``: the vector at length 1 in double precision, and a digest that equal ones share.
    Both are null for vectors that link with nothing."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        units = []
        for values in batch.column("embedding").to_pylist():
            vector = np.array([np.nan if v is None else v for v in values or [0.0]], float)
            length = math.sqrt(float(vector @ vector)) if np.isfinite(vector).all() else 0.0
            units.append((vector / length + 0.0).tobytes() if 0 < length < math.inf else None)
        same = [None if u is None else hashlib.blake2b(u, digest_size=16).digest() for u in units]
        yield pa.record_batch([batch.column("vec_id"), pa.array(same, pa.binary()), pa.array(units, pa.binary())], ["vec_id", "same", "unit"])

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return map_batches(rows, run, "vec_id long, same binary, unit binary")


def near_duplicates(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``embeddings`` (``vec_id, embedding``).

    Vectors with a cosine of ``least`` or more are linked; ``n_links`` counts the other rows so linked.
    Vectors that are null or zero, or hold null or non-finite components, are linked with nothing, as
    are vectors of different dimensions.  Equal vectors are compared once for all."""
    rows = cut_lineage(_units(embeddings), "units")
    distinct = cut_lineage(
        rows.where("same is not null and vec_id is not null").groupBy("same").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")),
        "distinct",
    )
    rounds, planes = rounds_and_planes(distinct.count(), least)

    def cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes = []
        for unit in batch.column("unit"):
            vector = np.frombuffer(unit.as_py())
            sides = np.random.default_rng([3, len(vector)]).standard_normal((rounds * planes, len(vector))) @ vector > 0
            codes.append([int("0" + "".join("01"[int(x)] for x in sides[r * planes : (r + 1) * planes]), 2) for r in range(rounds)])
        yield pa.record_batch([*(batch.column(c) for c in ("node", "copies", "unit")), pa.array(codes, pa.list_(pa.int64()))], ["node", "copies", "unit", "codes"])

    placed = cut_lineage(map_batches(distinct.drop("same"), cells, "node long, copies long, unit binary, codes array<long>"), "cells")
    spots = placed.select("*", F.posexplode("codes").alias("round", "cell"), F.octet_length("unit").alias("size"))
    cell = ["size", "round", "cell"]
    blocks = cut_lineage(spots.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("blocks")), "blocks")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = spots.join(blocks, cell).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes, copies, block = (rows.column(c).to_numpy() for c in ("node", "copies", "block"))
        unit = np.stack([np.frombuffer(u.as_py()) for u in rows.column("unit")])
        codes = np.array(rows.column("codes").to_pylist())
        this, low, high = (rows.column(c)[0].as_py() for c in ("round", "low", "high"))
        a, b = near_pairs(unit, np.flatnonzero(block == low), np.flatnonzero(block == high), least)
        once = (a < b) if low == high else np.ones(len(a), bool)
        a, b = a[once], b[once]
        fresh = (codes[a] == codes[b]).argmax(1) == this  # pairs that met in an earlier round are counted there
        a, b = a[fresh], b[fresh]
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        group = np.arange(len(nodes))
        while len(a):  # links to the group's first vector stand for all of the group's links
            least_of = np.minimum(group[a], group[b])
            before = group.copy()
            np.minimum.at(group, a, least_of)
            np.minimum.at(group, b, least_of)
            group = group[group]
            if (group == before).all():
                break
        linked = np.flatnonzero(links)
        return pa.table({"node": nodes[linked], "hub": nodes[group[linked]], "links": pa.array(links[linked].astype(np.int64))})

    found = cut_lineage(map_groups(met, [*cell, "low", "high"], compare, "node long, hub long, links long"), "found")
    groups = components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node")
    classes = distinct.select("same", "node", "copies").join(links, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("same")).alias("same")).join(classes, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
