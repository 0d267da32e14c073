"""Jobs over captured product pages that need no field extraction, or only marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import captures as C
from vitrine.plans import lists as L
from vitrine.plans.capture_store import capture_records as stored_records
from vitrine.plans.capture_store import take_in
from vitrine.plans.catalog import attach_pages as _attach
from vitrine.session import work_path
from vitrine.sources.snapshots import capture_index as _index
from vitrine.sources.snapshots import latest_capture_per_url as _latest
from vitrine.sources.tables import read_table
from vitrine.jobs.lists import FRONTIER_CTE, frontier, ingest_url_lists


def shop_origin(profiles: DataFrame) -> str:
    """The one site origin of the profile table (a small configuration table)."""
    origins = [r.origin for r in profiles.select("origin").distinct().limit(2).collect()]
    if len(origins) != 1:
        raise ValueError(f"expected one shop origin in the profiles, found {origins}")
    return origins[0]


def shop_host(origin: str) -> str:
    return origin.split("://", 1)[-1].split("/", 1)[0].lower()


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_snapshots")


def latest_capture_per_url(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(snapshots(spark, folder).select("url", "snapshot_id", "captured_at", "html"))


def capture_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the narrow index of all captures as a table of its own, and return it."""
    out = out or work_path(spark, "capture_index")
    _index(snapshots(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def capture_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the table of extracted records at ``out`` up to date, and return the record of every capture.

    A run on an ``out`` of an earlier one reads only the days that have arrived since."""
    out = out or work_path(spark, "capture_records")
    take_in(snapshots(spark, folder), out)
    return stored_records(spark, out)


def attach_pages(spark: SparkSession, folder: str) -> DataFrame:
    a = _attach(ingest_url_lists(spark, folder), snapshots(spark, folder))
    return a.select("file_id", "position", "url", "snapshot_id", "captured_at")


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    origin = shop_origin(read_table(spark, folder, "shop_profiles"))
    return C.validate_snapshots(snapshots(spark, folder), origin).select(
        "snapshot_id", "url", "usable", "reason", "copies"
    )


def validate_and_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write usable captures (one per snapshot_id) to ``out/clean`` and the others,
    with their reason, to ``out/quarantine``; return the checks."""
    out = out or work_path(spark, "validated")
    snaps = snapshots(spark, folder)
    origin = shop_origin(read_table(spark, folder, "shop_profiles"))
    checks = C.validate_snapshots(snaps, origin)
    checks.write.mode("overwrite").parquet(f"{out}/checks")
    stored = spark.read.parquet(f"{out}/checks")
    C.write_validated(snaps, stored, f"{out}/clean", f"{out}/quarantine")
    return stored.select("snapshot_id", "url", "usable", "reason", "copies")


def capture_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    origin = shop_origin(read_table(spark, folder, "shop_profiles"))
    return C.capture_failure_rates(C.validate_snapshots(snapshots(spark, folder), origin))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return C.late_arrivals_report(snapshots(spark, folder))


def hot_urls(spark: SparkSession, folder: str) -> DataFrame:
    return C.hot_urls(snapshots(spark, folder).select("url", "snapshot_id"))


def html_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.html_size_quantiles(snapshots(spark, folder))


def canonical_product_urls(spark: SparkSession, folder: str) -> DataFrame:
    origin = shop_origin(read_table(spark, folder, "shop_profiles"))
    return L.canonical_product_urls(
        ingest_url_lists(spark, folder), snapshots(spark, folder), origin
    )


def capture_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return L.capture_coverage(ingest_url_lists(spark, folder), snapshots(spark, folder)).select(
        "category", "n_urls", "n_captured", "n_failed_only", "n_never", "coverage"
    )


def capture_freshness(spark: SparkSession, folder: str) -> DataFrame:
    f = frontier(spark, folder)
    a = _attach(f.drop("path", "written_at"), snapshots(spark, folder))
    return L.capture_freshness(
        a, read_table(spark, folder, "url_list_files"), read_table(spark, folder, "shop_profiles")
    )


def recapture_queue(spark: SparkSession, folder: str) -> DataFrame:
    return L.recapture_queue(
        ingest_url_lists(spark, folder),
        read_table(spark, folder, "url_list_files"),
        read_table(spark, folder, "shop_profiles"),
        snapshots(spark, folder),
    )


def write_recapture_queue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the recapture queue as a Parquet table for the capture service, and return it."""
    out = out or work_path(spark, "recapture_queue")
    recapture_queue(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -- reference SQL (DuckDB, tables registered as views under their names) -------------


CAPTURE_INDEX_SQL = """
SELECT DISTINCT snapshot_id, url, captured_at, received_at, http_status, html IS NOT NULL AS has_html,
       strlen(html)::BIGINT AS html_bytes, sha256(html) AS html_sha256
FROM product_snapshots
"""

LATEST_CAPTURE_PER_URL_SQL = """
WITH d AS (SELECT DISTINCT snapshot_id, url, captured_at, html IS NOT NULL AS has_html FROM product_snapshots),
n AS (SELECT url, count(DISTINCT snapshot_id)::BIGINT AS n_captures FROM d GROUP BY url),
best AS (
  SELECT url, arg_max(snapshot_id, (captured_at, snapshot_id)) AS snapshot_id, max(captured_at) AS captured_at
  FROM d WHERE has_html GROUP BY url
)
SELECT b.url, b.snapshot_id, b.captured_at, n.n_captures FROM best b JOIN n USING (url)
"""

ATTACH_PAGES_SQL = f"""
WITH {FRONTIER_CTE},
best AS (
  SELECT url, arg_max(snapshot_id, (captured_at, snapshot_id)) AS snapshot_id, max(captured_at) AS captured_at
  FROM product_snapshots WHERE html IS NOT NULL GROUP BY url
)
SELECT f.file_id, f.position, f.url, b.snapshot_id, b.captured_at
FROM frontier f LEFT JOIN best b ON b.url = f.url
"""

HOT_URLS_SQL = """
WITH per AS (SELECT url, count(DISTINCT snapshot_id)::BIGINT AS n_captures FROM product_snapshots GROUP BY url),
tot AS (SELECT count(DISTINCT snapshot_id) AS t FROM product_snapshots),
ranked AS (
  SELECT url, n_captures, n_captures / t AS share,
         row_number() OVER (ORDER BY n_captures DESC, url)::INTEGER AS rank
  FROM per, tot
)
SELECT * FROM ranked WHERE rank <= 20
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT snapshot_id, captured_at, received_at FROM product_snapshots),
o AS (
  SELECT *, epoch_us(received_at) - epoch_us(captured_at) AS lag_us,
         max(captured_at) OVER (ORDER BY received_at, snapshot_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM d
)
SELECT CAST(captured_at AS DATE) AS day, count(*)::BIGINT AS n_captures,
       count(*) FILTER (WHERE lag_us / 1e6 > 3600)::BIGINT AS n_late,
       max(lag_us) / 1e6 / 3600.0 AS max_lag_hours,
       count(*) FILTER (WHERE captured_at < newest_before)::BIGINT AS out_of_order
FROM o GROUP BY 1
"""

CANONICAL_PRODUCT_URLS_SQL = f"""
WITH {FRONTIER_CTE},
l AS (SELECT DISTINCT url FROM frontier WHERE url IS NOT NULL),
c AS (SELECT DISTINCT url FROM product_snapshots),
u AS (
  SELECT coalesce(l.url, c.url) AS url,
         CASE WHEN l.url IS NOT NULL AND c.url IS NOT NULL THEN 'both'
              WHEN l.url IS NOT NULL THEN 'list' ELSE 'capture' END AS source
  FROM l FULL OUTER JOIN c ON l.url = c.url
),
p AS (
  SELECT url, source, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)) AS host,
         CASE WHEN strpos(url, '/dp/') > 0
               AND regexp_matches(substr(url, strpos(url, '/dp/') + 4, 10), '^[0-9A-Z]{{10}}$')
              THEN substr(url, strpos(url, '/dp/') + 4, 10) END AS pid
  FROM u
)
SELECT url, CASE WHEN host = 'shop.example' AND pid IS NOT NULL THEN 'https://shop.example/dp/' || pid END AS canonical,
       source
FROM p
"""

CAPTURE_COVERAGE_SQL = f"""
WITH {FRONTIER_CTE},
u AS (SELECT DISTINCT category, url FROM frontier WHERE url IS NOT NULL),
s AS (SELECT url, bool_or(html IS NOT NULL) AS usable FROM product_snapshots GROUP BY url)
SELECT category, count(*)::BIGINT AS n_urls,
       count(*) FILTER (WHERE s.usable)::BIGINT AS n_captured,
       count(*) FILTER (WHERE NOT s.usable)::BIGINT AS n_failed_only,
       count(*) FILTER (WHERE s.url IS NULL)::BIGINT AS n_never,
       (count(*) FILTER (WHERE s.usable)) / count(*) AS coverage
FROM u LEFT JOIN s USING (url) GROUP BY category
"""

CAPTURE_FRESHNESS_SQL = f"""
WITH {FRONTIER_CTE},
best AS (
  SELECT url, arg_max(snapshot_id, (captured_at, snapshot_id)) AS snapshot_id, max(captured_at) AS captured_at
  FROM product_snapshots WHERE html IS NOT NULL GROUP BY url
)
SELECT f.file_id, f.position, b.snapshot_id,
       (epoch_us(f.written_at) - epoch_us(b.captured_at)) / 3.6e9 AS age_hours,
       (epoch_us(f.written_at) - epoch_us(b.captured_at)) / 3.6e9 > 168 AS stale
FROM frontier f JOIN best b ON b.url = f.url
"""

RECAPTURE_QUEUE_SQL = f"""
WITH {FRONTIER_CTE},
n AS (SELECT url, max(written_at) AS newest_list_at FROM frontier WHERE url IS NOT NULL GROUP BY url),
u AS (SELECT url, max(captured_at) AS last_usable_at FROM product_snapshots
      WHERE html IS NOT NULL AND http_status = 200 GROUP BY url),
j AS (
  SELECT n.url, n.newest_list_at, u.last_usable_at,
         CASE WHEN u.last_usable_at IS NULL THEN 'never'
              WHEN u.last_usable_at < n.newest_list_at - INTERVAL 7 DAY THEN 'stale' END AS reason
  FROM n LEFT JOIN u USING (url)
)
SELECT * FROM j WHERE reason IS NOT NULL
"""
