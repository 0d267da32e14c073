"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source starts with the same inclusion probability.  Probabilities then
move along directions that change neither the expected number of documents nor that of
words, until they reach 0 or 1.  Each block of documents does so on its own and leaves at most
two undecided; those of all blocks go on together, so that in the end only two documents of a
source are settled by chance, and a few others are traded to make up for their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.llm.tasks import map_groups, numbered
from vitrine.session import cut_lineage

#: Documents that one task balances at a time.
BLOCK = 20_000
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0) -> DataFrame:
    """Words to take from each source: one row per source with ``source_size`` and ``target``.

    ``weights`` repeat over the sources in code-point order, a null source last.  Together the
    targets are ``share`` times all words; no target exceeds ``ceiling`` times its source's words, and
    what that cuts off goes to the others by weight.  The windows run over one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("weight", cycle[(F.row_number().over(place) - 1) % len(weights)]).withColumn(
        "limit", F.col("source_size") * ceiling
    )
    # Sources reach their limits in the order of limit per weight.  The level is the words for a weight
    # of 1 when all sources before this one stand at their limits and the rest share what is left.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    levelled = (
        weighted.withColumn("below", F.sum("limit").over(by_level) - F.col("limit"))
        .withColumn("rest", F.sum("weight").over(every) - F.sum("weight").over(by_level) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * share - F.col("below")) / F.col("rest"))
        .withColumn("final", F.max("level").over(every))  # it rises as long as a source stands at its limit in earnest
    )
    target = F.least(F.col("limit"), F.col("final") * F.col("weight"))
    return levelled.select("source", "source_size", "documents", target.cast("double").alias("target"))


def balance(sizes: np.ndarray, chances: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Move ``chances`` to 0 or 1, all but two at most, keeping their sum and their sum by size.

    Any three undecided documents have a direction that keeps both sums: the null space of two
    constraints on three numbers.  The step's side is drawn so that every chance keeps its mean."""
    chances = chances.astype(float).tolist()
    sizes = sizes.astype(float).tolist()
    held: list[int] = []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = (sizes[k] for k in held)
        direction = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        _step(chances, held, direction, draw)
        held = [k for k in held if 0 < chances[k] < 1]
    return np.array(chances)


def land(sizes: np.ndarray, chances: np.ndarray, words: float, draw: np.random.Generator) -> np.ndarray:
    """Settle the last few documents by chance, then trade documents until their ``words`` are right.

    What the last ones are off by, mostly because a very long document is among them, is made up by the
    document that comes nearest to it, and so on, until no document would bring the total closer."""
    taken = np.where((chances > 0) & (chances < 1), draw.random(len(chances)) < chances, chances > 0.5)
    while len(sizes):
        missing = words - sizes[taken].sum()
        fits = np.where((taken == (missing < 0)) & (sizes > 0), abs(abs(missing) - sizes), np.inf)
        best = int(np.argmin(fits))
        if fits[best] >= abs(missing):
            break
        taken[best] = not taken[best]
    return taken.astype(float)


def _step(chances: list[float], held: list[int], direction: tuple[float, ...], draw: np.random.Generator) -> None:
    reach = []
    for sign in (1, -1):
        room = [((1 - chances[k]) if sign * d > 0 else chances[k]) / abs(d) for k, d in zip(held, direction) if d]
        reach.append(min(room))
    forward = draw.random() * (reach[0] + reach[1]) < reach[1]
    step = reach[0] if forward else -reach[1]
    for k, d in zip(held, direction):
        moved = chances[k] + step * d
        chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0) -> DataFrame:
    """How often the mix takes each document, so that every source's words come near its target.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for every row of ``documents``
    (``doc_id, text, source``).  A source whose target exceeds its words takes all documents once and
    some twice.  Null and empty texts have size 0 and take no words; repeated rows count and are
    drawn separately; an empty table gives an empty result.  Draws depend only on the rows, so
    reruns agree."""
    sizes = cut_lineage(
        documents.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = cut_lineage(source_targets(sizes, weights, share, ceiling).coalesce(1), "targets")
    rate = F.least(F.lit(ceiling), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    units = (
        sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rate", rate)
        .select("doc_id", "source", "size", "source_size", "target", F.floor("rate").cast("long").alias("whole"), (F.col("rate") % 1).alias("chance"))
    )
    largest = targets.agg(F.max("documents")).first()[0] or 0
    settled: list[DataFrame] = []
    level = 0
    while True:
        blocks = -(-largest // BLOCK) or 1
        units = cut_lineage(_balanced(units, blocks, level), "balanced")
        settled.append(units.where("chance = 0 or chance = 1"))
        if blocks == 1:
            break
        units = units.where("chance > 0 and chance < 1")
        largest, level = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0, level + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = F.col("whole") + F.col("chance").cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _balanced(units: DataFrame, blocks: int, level: int) -> DataFrame:
    """Balance each source in ``blocks`` blocks of documents; in a single one, settle the last as well."""
    last = blocks == 1

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        draw = np.random.default_rng([level, rows.column("order")[0].as_py() & 0xFFFFFFFF])
        sizes, asked = rows.column("size").to_numpy(), rows.column("chance").to_numpy()
        chances = balance(sizes, asked, draw)
        if last:
            chances = land(sizes, chances, float(sizes @ asked), draw)
        return rows.select(columns[:-1]).append_column("chance", pa.array(chances, pa.float64()))

    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "chance"]
    order = F.xxhash64("doc_id", "size", F.lit(level))
    spread = units.select(*columns, order.alias("order")).withColumn("block", F.pmod("order", F.lit(blocks)))
    schema = "doc_id long, source string, size long, source_size long, target double, whole long, chance double"
    return map_groups(spread, ["source", "block"], run, schema)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of the corpus."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it does; missing and repeated ids don't matter.

    ``documents`` is a stored table, which is read twice."""
    rows = numbered(documents)
    mixed = mix_sources(rows.select(F.col("row").alias("doc_id"), "document.text", "document.source"))
    copies = mixed.where("copies > 0").select(F.col("doc_id").alias("row"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.join(copies, "row").select("document.*")
