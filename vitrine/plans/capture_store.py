"""A stored table of every capture's record, in which each page is extracted once.

The table has a partition for each day of arrival.  A capture is one narrow row that names the capture from
which its record comes; only that one's row holds the ten fields.  So a page that comes back unchanged, under
the same URL, costs a look at stored hashes instead of another extraction.  The days taken in are noted
once their rows are complete: rows of other days are ignored, and replaced when their day is taken in again.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.operators.product import DETAIL_TYPE, RECORD_FIELDS, REVIEW_TYPE, ProductRules, parse_product_pages
from vitrine.session import cut_lineage, work_path
from vitrine.sources.snapshots import capture_index

_TYPES = dict.fromkeys(("description", "images"), "array<string>") | {
    "technical_details": DETAIL_TYPE,
    "additional_details": DETAIL_TYPE,
    "reviews": REVIEW_TYPE,
}
ROWS = "snapshot_id bigint, url string, captured_at timestamp, html_sha256 string, extracted_from bigint, " + ", ".join(
    f"{field} {_TYPES.get(field, 'string')}" for field in RECORD_FIELDS
)


def days_taken_in(spark: SparkSession, table: str) -> list[date]:
    """The days of arrival whose captures are in the table at ``table``, in order."""
    try:
        days = spark.read.schema("day date").parquet(f"{table}/days")
        return sorted(r.day for r in days.distinct().collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _stored_rows(spark: SparkSession, table: str, days: list[date]) -> DataFrame:
    if not days:
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(f"{ROWS}, day date").parquet(f"{table}/records").where(F.col("day").isin(days))


def take_in(snapshots: DataFrame, table: str, days_at_once: int = 31, rules: ProductRules | None = None) -> None:
    """Extend the table by the captures of every day of arrival that it lacks, in the order of the days.

    Each day becomes a partition of its own; up to ``days_at_once`` waiting ones are extracted together.  Days that
    are in the table stay as they are, so taking in a day again changes nothing, and a stopped run goes on
    where it ended.  Captures without a page are left out, and repeated rows of a capture add nothing."""
    spark = snapshots.sparkSession
    arrived = snapshots.select(utc_day("received_at").alias("day")).where("day is not null").distinct()
    done = days_taken_in(spark, table)
    waiting = sorted({r.day for r in arrived.collect()} - set(done))
    captures = _sourced_captures(snapshots, table, done, waiting) if waiting else None
    for start in range(0, len(waiting), days_at_once):
        days = waiting[start : start + days_at_once]
        _extend(snapshots, table, done, days, rules, captures)
        spark.createDataFrame([(day,) for day in days], "day date").coalesce(1).write.mode("append").parquet(f"{table}/days")
        done += days


def _with_pages(snapshots: DataFrame, days: list[date]) -> DataFrame:
    # The range lets Spark skip most of a table that is stored by arrival.
    first, end = (datetime.combine(day, time(), timezone.utc) for day in (days[0], days[-1] + timedelta(1)))
    span = (F.col("received_at") >= first) & (F.col("received_at") < end)
    return snapshots.where(span & utc_day("received_at").isin(days) & F.col("html").isNotNull())


def _sourced_captures(snapshots: DataFrame, table: str, done: list[date], days: list[date]) -> DataFrame:
    """The captures of ``days`` and, for each, the one that its record comes from, written by day.

    However many days there are, their pages are hashed once and the stored hashes are read once."""
    spark = snapshots.sparkSession
    captures = capture_index(_with_pages(snapshots, days)).select("snapshot_id", "url", "captured_at", "html_sha256", "received_at")
    page = ["url", "html_sha256"]
    # captured_at never decides, as no id comes twice.  With it both sides of the join below need the same
    # columns of the captures, so that Spark hashes the pages for both at once.
    earliest = F.min(F.struct("received_at", "snapshot_id", "captured_at"))
    sources = captures.groupBy(*page).agg(earliest["snapshot_id"].alias("first"))
    stored = _stored_rows(spark, table, done).where("snapshot_id = extracted_from")
    known = stored.select(*page, F.col("snapshot_id").alias("known"))
    sources = sources.join(known, page, "left").select(*page, F.coalesce("known", "first").alias("extracted_from"))
    rows = captures.join(sources, page).withColumn("day", utc_day("received_at")).drop("received_at")
    path = work_path(spark, "captures")
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _extend(
    snapshots: DataFrame, table: str, done: list[date], days: list[date], rules: ProductRules | None, captures: DataFrame | None = None
) -> None:
    """Write the rows of ``days``; ``captures`` are their sourced captures, among any others, if these are there already."""
    captures = _sourced_captures(snapshots, table, done, days) if captures is None else captures.where(F.col("day").isin(days))
    # As a table of their own, the new ids are known to be few, and Spark sends them to the pages instead of moving the pages.
    new = cut_lineage(captures.where("snapshot_id = extracted_from").select("snapshot_id"), "new_captures")
    pages = _with_pages(snapshots, days).select("snapshot_id", "url", "html").join(new, "snapshot_id", "left_semi")
    fields = parse_product_pages(pages, rules, partitions_like=snapshots).dropDuplicates(["snapshot_id"]).select("snapshot_id", *RECORD_FIELDS)
    rows = captures.join(fields, "snapshot_id", "left")
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table}/records")


def stored_captures(spark: SparkSession, table: str) -> DataFrame:
    """``snapshot_id, url, captured_at, extracted_from`` of every capture with a page, without any fields."""
    rows = _stored_rows(spark, table, days_taken_in(spark, table))
    return rows.select("snapshot_id", "url", "captured_at", "extracted_from")


def with_fields(spark: SparkSession, table: str, captures: DataFrame) -> DataFrame:
    """``captures`` (with their ``extracted_from``) and the ten record fields of each."""
    rows = _stored_rows(spark, table, days_taken_in(spark, table))
    fields = rows.where("snapshot_id = extracted_from").select("extracted_from", *RECORD_FIELDS)
    return captures.join(fields, "extracted_from").select(*captures.columns, *RECORD_FIELDS)


def capture_records(spark: SparkSession, table: str) -> DataFrame:
    """``snapshot_id, url, captured_at, extracted_from`` and the ten record fields of every capture in the table."""
    return with_fields(spark, table, stored_captures(spark, table))
