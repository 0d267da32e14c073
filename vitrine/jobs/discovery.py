"""Discovery jobs over captured search result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import discovery as D
from vitrine.session import cut_lineage, work_path
from vitrine.sources.tables import read_table
from vitrine.jobs.captures import shop_host, shop_origin


def _search(spark, folder):
    return read_table(spark, folder, "search_snapshots")


def _profiles(spark, folder):
    return read_table(spark, folder, "shop_profiles")


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return D.search_requests(_profiles(spark, folder))


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    return D.listing_links(_search(spark, folder))


def product_urls(spark: SparkSession, folder: str) -> DataFrame:
    return D.product_urls(_search(spark, folder), _profiles(spark, folder))


def daily_listings(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_listings(_search(spark, folder), _profiles(spark, folder))


def link_counts(spark: SparkSession, folder: str) -> DataFrame:
    return D.link_counts(_search(spark, folder), _profiles(spark, folder))


def discover_products(spark: SparkSession, folder: str) -> DataFrame:
    return D.discover_products(_search(spark, folder), _profiles(spark, folder))


def discover_and_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Discover every category's list, write it as one JSON array per category, and return the entries."""
    out = out or work_path(spark, "discovered_lists")
    found = cut_lineage(discover_products(spark, folder), "discovered")
    D.write_discovered_lists(found, _profiles(spark, folder), out)
    return found


def offsite_links(spark: SparkSession, folder: str) -> DataFrame:
    host = shop_host(shop_origin(_profiles(spark, folder)))
    return D.offsite_links(_search(spark, folder), host)


def search_rank_stats(spark: SparkSession, folder: str) -> DataFrame:
    return D.search_rank_stats(_search(spark, folder), _profiles(spark, folder))


# -- reference SQL (DuckDB, tables registered as views under their names) -------------

SEARCH_REQUESTS_SQL = """
SELECT category, page_no::INTEGER AS page_no,
       origin || '/s?k=' || replace(url_encode(keyword), '%20', '+') || '&page=' || CAST(page_no AS VARCHAR)
         || CASE WHEN extra_params IS NULL THEN '' ELSE '&' || extra_params END AS url
FROM (SELECT *, unnest(range(1, n_pages + 1)) AS page_no FROM shop_profiles WHERE keyword IS NOT NULL)
"""
