"""Running Arrow functions over a DataFrame's rows inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import ship_package

#: Rows in an Arrow batch, at most.  Spark's own 10,000 suits numbers; whole texts of so many documents
#: would be held several times over, by the executor on their way out and back and by its Python workers.
BATCH_ROWS = 1_000


def prepare(spark: SparkSession) -> None:
    """Make ``spark`` ready for Python functions over texts: the workers get this package, and the session
    smaller Arrow batches, unless it has them already."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    forget: Callable[[], None] | None = None,
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it yields the batches of the result.

    Spark keeps Python workers for later tasks, so each task gives its memory back at its end;
    ``forget`` drops what ``function`` remembered between batches."""
    prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                yield from function(batch)
        finally:
            batch = None
            if forget:
                forget()
            gc.collect()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to all rows of each group; callers keep every group bounded."""
    prepare(df.sparkSession)

    def run(rows: pa.Table) -> pa.Table:
        result = function(rows)
        pa.default_memory_pool().release_unused()
        return result

    return df.groupBy(*keys).applyInArrow(run, schema)


def packed(documents: DataFrame, *needed: str) -> DataFrame:
    """All columns as the struct ``document``, beside the ``needed`` ones, so that no name can clash
    with those that a plan adds; ``select("document.*")`` gives the columns back."""
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    return documents.select(whole, *needed)


def numbered(documents: DataFrame) -> DataFrame:
    """All columns as the struct ``document``, and ``row``, a number of each row's own.

    Ids of documents can be missing or repeated.  The number is the row's place in the stored table, so
    ``documents`` must be read from files as they are: a shuffle could deal its rows otherwise the next time."""
    return packed(documents).withColumn("row", F.monotonically_increasing_id())
