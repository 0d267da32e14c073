"""Captured pages: picking current captures and checking usability.

Captures are re-delivered (identical copies share a ``snapshot_id``) and one
URL can hold a large share of all captures, so every "latest per key" here is
a grouped ``max`` over a ``(captured_at, snapshot_id)`` struct: the hash
aggregate combines map-side first, which keeps a hot URL from landing whole in
one task, and copies cannot change a maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.urls import product_id


def latest_key(ts: str = "captured_at", sid: str = "snapshot_id") -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(sid).alias("s"))


def latest_usable_per_url(snapshots: DataFrame) -> DataFrame:
    """``url, snapshot_id, captured_at`` of the latest capture with HTML of each exact url.

    ``snapshots`` may also be their :func:`capture_index`, which tells the same without the pages."""
    return (
        snapshots.where("has_html" if "has_html" in snapshots.columns else F.col("html").isNotNull())
        .groupBy("url")
        .agg(F.max(latest_key()).alias("k"))
        .select("url", F.col("k.s").alias("snapshot_id"), F.col("k.t").alias("captured_at"))
    )


def latest_capture_per_url(snapshots: DataFrame) -> DataFrame:
    """One current usable capture per URL with the URL's number of distinct captures."""
    agg = snapshots.groupBy("url").agg(
        F.max(F.when(F.col("html").isNotNull(), latest_key())).alias("k"),
        F.count_distinct("snapshot_id").alias("n_captures"),
    )
    return agg.where(F.col("k").isNotNull()).select(
        "url",
        F.col("k.s").alias("snapshot_id"),
        F.col("k.t").alias("captured_at"),
        "n_captures",
    )


def distinct_captures(snapshots: DataFrame, cols) -> DataFrame:
    """One row per snapshot_id over the narrow ``cols`` (copies are identical)."""
    return snapshots.select(*cols).dropDuplicates(["snapshot_id"])


def capture_index(snapshots: DataFrame) -> DataFrame:
    """One narrow row per capture with its page's size and hash in place of the page.

    Choosing current captures and spotting unchanged pages then never reads HTML."""
    html = F.col("html")
    return snapshots.select(
        "snapshot_id",
        "url",
        "captured_at",
        "received_at",
        "http_status",
        html.isNotNull().alias("has_html"),
        F.octet_length(html).cast("bigint").alias("html_bytes"),
        F.sha2(html.cast("binary"), 256).alias("html_sha256"),
    ).dropDuplicates(["snapshot_id"])


def with_product_id(df: DataFrame, url_col: str = "url") -> DataFrame:
    return df.withColumn("product_id", product_id(url_col))


# Shape of a usable product URL on the shop.
def product_url_pattern(origin: str) -> str:
    return "^" + origin.replace(".", r"\.") + r"/[^/?#]+/dp/[0-9A-Z]{10}(/|$)"


def snapshot_checks(parsed: DataFrame, origin: str) -> Column:
    """Reason a capture is unusable, first match wins; NULL for a usable one.

    Needs ``html_present``, ``http_status``, ``html_tail`` (the page end),
    ``has_product_markup`` and ``url``."""
    tail = F.col("html_tail")
    return (
        F.when(~F.col("html_present"), F.lit("no_response"))
        .when(F.col("http_status").isNotNull() & (F.col("http_status") != 200), F.lit("http_error"))
        .when(~tail.endswith("</html>"), F.lit("truncated"))
        .when(~F.col("has_product_markup"), F.lit("no_product"))
        .when(~F.col("url").rlike(product_url_pattern(origin)), F.lit("bad_url"))
    )
