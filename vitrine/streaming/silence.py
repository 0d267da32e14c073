"""Reports of products that have not been captured successfully for a while, kept right while captures arrive.

Of all a product's sightings only the spans matter in which none is far from the next.  Every micro-batch
stores the spans of its own captures; put together with those of earlier batches they show the silences
between them, however late a capture arrives.  What differs from the reports so far is reported: new silences,
those that have ended, and those that a late capture has filled, as withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.urls import product_id
from vitrine.streaming.sinks import latest_per_key, read_batches, run_available_now, write_batch

SPANS = "product_id string, first timestamp, last timestamp"
REPORTS = "product_id string, last_seen timestamp, seen_again timestamp, withdrawn boolean"
KEY = ["product_id", "last_seen"]


def _apart(earlier: Column | str, later: Column, days: float) -> Column:
    return later - F.unix_micros(earlier) > int(days * 86_400_000_000)


def joined_spans(spans: DataFrame, days: float) -> DataFrame:
    """``spans`` (``product_id, first, last``) with those put together that lie no more than ``days`` apart."""
    order = Window.partitionBy("product_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.coalesce(_apart(reached, F.unix_micros("first"), days), F.lit(True)).cast("int"))
    numbered = begins.withColumn("span", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("product_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def sightings(captures: DataFrame, days: float) -> DataFrame:
    """The spans in which products were captured successfully; a product's captures of one day are put together first."""
    seen = captures.where(F.col("html").isNotNull() & (F.col("http_status") == 200)).select(product_id("url").alias("product_id"), "captured_at")
    daily = seen.where("product_id is not null").groupBy("product_id", utc_day("captured_at").alias("day"))
    return joined_spans(daily.agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last")).drop("day"), days)


def silences(spans: DataFrame, now: int | None, days: float) -> DataFrame:
    """``product_id, last_seen, seen_again`` between the spans, and after the last if that is long before ``now`` (in microseconds)."""
    following = F.lead("first").over(Window.partitionBy("product_id").orderBy("first"))
    after = joined_spans(spans, days).select("product_id", F.col("last").alias("last_seen"), following.alias("seen_again"))
    return after.where(F.col("seen_again").isNotNull() | _apart("last_seen", F.lit(now), days))


def run_silent_products(spark: SparkSession, source: str, schema, out: str, checkpoint: str, days: float = 30) -> None:
    """Take in the captures that have arrived in ``source`` and report under ``out`` what has changed.

    A micro-batch that runs again after a failure replaces its own spans and reports, and computes the latter
    from earlier batches alone, so none is lost or repeated."""
    captures = spark.readStream.schema(schema).parquet(source).select("url", "captured_at", "http_status", "html")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(sightings(batch, days), f"{out}/spans", batch_id)
        write_batch(batch.agg(F.max(F.unix_micros("captured_at")).alias("now")), f"{out}/clock", batch_id)
        upto = F.col("batch_id") <= batch_id
        now = read_batches(spark, f"{out}/clock", "now long").where(upto).agg(F.max("now")).first()[0]
        found = silences(read_batches(spark, f"{out}/spans", SPANS).where(upto).drop("batch_id"), now, days)
        earlier = read_batches(spark, f"{out}/reports", REPORTS).where(F.col("batch_id") < batch_id)
        known = latest_per_key(earlier, KEY).where("not withdrawn").withColumnRenamed("seen_again", "known_again")
        both = found.withColumn("found", F.lit(True)).join(known, KEY, "full")
        changed = F.col("found").isNull() | F.col("withdrawn").isNull() | ~F.col("seen_again").eqNullSafe(F.col("known_again"))
        write_batch(both.where(changed).select(*KEY, "seen_again", F.col("found").isNull().alias("withdrawn")), f"{out}/reports", batch_id)

    run_available_now(captures, process, checkpoint)


def read_silent_products(spark: SparkSession, out: str) -> DataFrame:
    """``product_id, last_seen, seen_again`` of every silence as it stands now; ``seen_again`` is NULL while it lasts."""
    return latest_per_key(read_batches(spark, f"{out}/reports", REPORTS), KEY).where("not withdrawn").drop("withdrawn")
