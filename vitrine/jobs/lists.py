"""Jobs over uploaded URL list files and the frontier parsed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import lists as L
from vitrine.plans.catalog import file_keys
from vitrine.session import work_path
from vitrine.sources.tables import read_table
from vitrine.sources.url_lists import frontier_with_files, list_bodies, write_url_lists
from vitrine.sources.url_lists import ingest_url_lists as _ingest

# Window of list positions kept by the slicing job: 0-based, half-open.
SLICE_START, SLICE_END = 16, 48


def frontier(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, position, category, url, path, written_at`` of every valid list."""
    return frontier_with_files(
        read_table(spark, folder, "url_list_files"), read_table(spark, folder, "shop_profiles")
    )


def ingest_url_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered frontier of every valid list file; invalid files are set aside."""
    f, _ = _ingest(read_table(spark, folder, "url_list_files"), read_table(spark, folder, "shop_profiles"))
    return f


def ingest_and_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the lists and write ``out/frontier`` and ``out/lists_quarantine``
    (``file_id, path, reason``: bad_json or unknown_list).  Returns the stored frontier."""
    out = out or work_path(spark, "ingested_lists")
    f, bad = _ingest(read_table(spark, folder, "url_list_files"), read_table(spark, folder, "shop_profiles"))
    bad.write.mode("overwrite").parquet(f"{out}/lists_quarantine")
    f.write.mode("overwrite").parquet(f"{out}/frontier")
    return spark.read.parquet(f"{out}/frontier")


def export_url_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write the frontier back as one JSON array file per list and return the bodies.

    Files go under the shared work folder, partitioned by category and list,
    each named by its profile's list name."""
    f = ingest_url_lists(spark, folder)
    out = work_path(spark, "url_lists")
    write_url_lists(f, read_table(spark, folder, "shop_profiles"), out)
    return list_bodies(f).select("file_id", "category", "n_entries", "body")


def product_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    keyed = file_keys(frontier(spark, folder), read_table(spark, folder, "shop_profiles"))
    return keyed.select("file_id", "position", "file_key")


def slice_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return L.slice_frontier(ingest_url_lists(spark, folder), SLICE_START, SLICE_END)


def product_id_and_rank(spark: SparkSession, folder: str) -> DataFrame:
    return L.product_id_and_rank(ingest_url_lists(spark, folder))


def dedupe_frontier_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return L.dedupe_frontier_by_product(ingest_url_lists(spark, folder))


def cross_category_products(spark: SparkSession, folder: str) -> DataFrame:
    return L.cross_category_products(ingest_url_lists(spark, folder)).select(
        "product_id", "categories", "n_entries"
    )


def repeated_listings(spark: SparkSession, folder: str) -> DataFrame:
    return L.repeated_listings(ingest_url_lists(spark, folder))


def url_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.url_list_profile(
        read_table(spark, folder, "url_list_files"),
        read_table(spark, folder, "shop_profiles"),
        ingest_url_lists(spark, folder),
    )


def frontier_diff(spark: SparkSession, folder: str) -> DataFrame:
    return L.frontier_diff(
        ingest_url_lists(spark, folder),
        read_table(spark, folder, "url_list_files"),
        read_table(spark, folder, "shop_profiles"),
    ).select("category", "file_id", "previous_file_id", "product_id", "change")


def repeated_page_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return L.repeated_page_blocks(ingest_url_lists(spark, folder))


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_distinct_products(
        ingest_url_lists(spark, folder),
        read_table(spark, folder, "url_list_files"),
        read_table(spark, folder, "shop_profiles"),
    )


def listed_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``product_id, category`` of the list entries naming a product."""
    f = L.with_ids(ingest_url_lists(spark, folder))
    return f.where(F.col("product_id").isNotNull()).select("product_id", "category").distinct()


# -- reference SQL (DuckDB, tables registered as views under their names) -------------

# The frontier: every element of every valid list file, as a WITH clause named ``frontier``.
FRONTIER_CTE = """
files AS (
  SELECT DISTINCT file_id, path, body, written_at FROM url_list_files
),
named AS (
  SELECT f.*, p.category FROM files f
  LEFT JOIN shop_profiles p ON regexp_extract(f.path, '[^/]*$') = p.list_name
),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                 THEN json_extract(body::JSON, '$[*]') END AS elems
  FROM named
),
checked AS (
  SELECT *, elems IS NOT NULL
            AND coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true)
            AS good_json
  FROM parsed
),
valid_files AS (
  SELECT * FROM checked WHERE good_json AND category IS NOT NULL
),
frontier AS (
  SELECT file_id, category, path, written_at,
         unnest(range(1, len(elems) + 1))::BIGINT AS position,
         json_extract_string(unnest(elems), '$') AS url
  FROM valid_files
)
"""

INGEST_URL_LISTS_SQL = f"""
WITH {FRONTIER_CTE}
SELECT file_id, position, category, url FROM frontier
"""

PRODUCT_FILE_KEYS_SQL = f"""
WITH {FRONTIER_CTE}
SELECT f.file_id, f.position,
       regexp_extract(f.path, '^(.*)/[^/]*$', 1) || '/' || p.out_dir || '/' || p.file_prefix
         || '-' || CAST(f.position AS VARCHAR) || '.json' AS file_key
FROM frontier f JOIN shop_profiles p USING (category)
"""

SLICE_FRONTIER_SQL = f"""
WITH {FRONTIER_CTE}
SELECT file_id, position - {SLICE_START} AS position, url
FROM frontier WHERE position > {SLICE_START} AND position <= {SLICE_END}
"""

# Product id, slug and rank of a list entry's URL.
PRODUCT_URL_RE = r"^https?://[^/]+/([^/?#]+)/dp/([0-9A-Z]{10})(/ref=sr_1_([0-9]+))?"

IDS_CTE = f"""
ids AS (
  SELECT file_id, position, category, url, path, written_at,
         CASE WHEN regexp_matches(url, '{PRODUCT_URL_RE}') THEN regexp_extract(url, '{PRODUCT_URL_RE}', 1) END AS slug,
         CASE WHEN regexp_matches(url, '{PRODUCT_URL_RE}') THEN regexp_extract(url, '{PRODUCT_URL_RE}', 2) END AS product_id,
         CASE WHEN regexp_matches(url, '{PRODUCT_URL_RE}') THEN TRY_CAST(nullif(regexp_extract(url, '{PRODUCT_URL_RE}', 4), '') AS INTEGER) END AS rank
  FROM frontier
)
"""

PRODUCT_ID_AND_RANK_SQL = f"""
WITH {FRONTIER_CTE}, {IDS_CTE}
SELECT file_id, position, slug, product_id, rank FROM ids
"""

DEDUPE_FRONTIER_BY_PRODUCT_SQL = f"""
WITH {FRONTIER_CTE}, {IDS_CTE}
SELECT file_id, product_id, min(position) AS position, arg_min(url, position) AS url,
       count(*)::BIGINT AS n_entries
FROM ids WHERE product_id IS NOT NULL GROUP BY file_id, product_id
"""

CROSS_CATEGORY_PRODUCTS_SQL = f"""
WITH {FRONTIER_CTE}, {IDS_CTE}
SELECT product_id, list_sort(list(DISTINCT category)) AS categories, count(*)::BIGINT AS n_entries
FROM ids WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT category) >= 2
"""

REPEATED_LISTINGS_SQL = f"""
WITH {FRONTIER_CTE},
seq AS (
  SELECT file_id, position, url,
         min(position) OVER (PARTITION BY file_id, url) AS first_position,
         row_number() OVER (PARTITION BY file_id, url ORDER BY position)::INTEGER AS occurrence
  FROM frontier WHERE url IS NOT NULL
)
SELECT * FROM seq WHERE occurrence >= 2
"""

URL_LIST_PROFILE_SQL = f"""
WITH {FRONTIER_CTE}, {IDS_CTE},
stats AS (
  SELECT file_id, count(*)::BIGINT AS n_entries, count(*) FILTER (WHERE url IS NULL)::BIGINT AS n_null,
         count(DISTINCT url)::BIGINT AS n_distinct_urls, count(DISTINCT product_id)::BIGINT AS n_distinct_products,
         min(rank) AS min_rank, max(rank) AS max_rank
  FROM ids GROUP BY file_id
)
SELECT c.file_id, c.category, (c.good_json AND c.category IS NOT NULL) AS valid,
       CASE WHEN c.good_json AND c.category IS NOT NULL THEN coalesce(s.n_entries, 0) END AS n_entries,
       CASE WHEN c.good_json AND c.category IS NOT NULL THEN coalesce(s.n_null, 0) END AS n_null,
       CASE WHEN c.good_json AND c.category IS NOT NULL THEN coalesce(s.n_distinct_urls, 0) END AS n_distinct_urls,
       CASE WHEN c.good_json AND c.category IS NOT NULL THEN coalesce(s.n_distinct_products, 0) END AS n_distinct_products,
       CASE WHEN c.good_json AND c.category IS NOT NULL THEN s.min_rank END AS min_rank,
       CASE WHEN c.good_json AND c.category IS NOT NULL THEN s.max_rank END AS max_rank,
       CASE WHEN c.good_json AND c.category IS NOT NULL THEN NOT contains(c.body, chr(10)) END AS one_line
FROM checked c LEFT JOIN stats s USING (file_id)
"""

FRONTIER_DIFF_SQL = f"""
WITH {FRONTIER_CTE}, {IDS_CTE},
lists AS (
  SELECT DISTINCT file_id, category, written_at FROM frontier
),
ordered AS (
  SELECT category, file_id,
         lag(file_id) OVER (PARTITION BY category ORDER BY written_at, file_id) AS previous_file_id
  FROM lists
),
prods AS (SELECT DISTINCT file_id, product_id FROM ids WHERE product_id IS NOT NULL),
cur AS (SELECT o.category, o.file_id, o.previous_file_id, p.product_id FROM ordered o JOIN prods p ON p.file_id = o.file_id
        WHERE o.previous_file_id IS NOT NULL),
prev AS (SELECT o.category, o.file_id, o.previous_file_id, p.product_id FROM ordered o JOIN prods p ON p.file_id = o.previous_file_id
         WHERE o.previous_file_id IS NOT NULL)
SELECT category, file_id, previous_file_id, product_id, 'added' AS change FROM cur
WHERE NOT EXISTS (SELECT 1 FROM prev WHERE prev.file_id = cur.file_id AND prev.product_id = cur.product_id)
UNION ALL
SELECT category, file_id, previous_file_id, product_id, 'dropped' AS change FROM prev
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.file_id = prev.file_id AND cur.product_id = prev.product_id)
"""

REPEATED_PAGE_BLOCKS_SQL = f"""
WITH {FRONTIER_CTE},
sizes AS (SELECT file_id, max(position) AS n FROM frontier GROUP BY file_id),
pairs AS (
  SELECT a.file_id, ((a.position - 1) // 16 + 1)::INTEGER AS block,
         count(*) AS m, count(*) FILTER (WHERE a.url IS NOT DISTINCT FROM b.url) AS e
  FROM frontier a JOIN frontier b ON a.file_id = b.file_id AND b.position = a.position - 16
  GROUP BY 1, 2
),
rep AS (
  SELECT p.file_id, p.block FROM pairs p JOIN sizes s USING (file_id)
  WHERE p.block * 16 <= s.n AND p.m = 16 AND p.e = 16
),
isl AS (SELECT file_id, block, block - row_number() OVER (PARTITION BY file_id ORDER BY block) AS island FROM rep)
SELECT file_id, block, (block - min(block) OVER (PARTITION BY file_id, island) + 2)::INTEGER AS run_length FROM isl
"""
