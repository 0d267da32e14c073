"""The catalog run and the jobs built on its records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.quality import first_missing_required
from vitrine.plans import captures as C
from vitrine.plans import catalog as K
from vitrine.plans import products as P
from vitrine.plans.capture_store import take_in
from vitrine.plans.catalog_diff import changed_records, write_changes
from vitrine.session import cut_lineage, work_path
from vitrine.sources.tables import read_table
from vitrine.sources.url_lists import read_list_files
from vitrine.jobs.captures import shop_origin
from vitrine.jobs.discovery import discover_and_write
from vitrine.jobs.lists import frontier


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Gated records of every entry, with the extra report columns."""
    return K.catalog_records(
        frontier(spark, folder),
        read_table(spark, folder, "product_snapshots"),
        read_table(spark, folder, "shop_profiles"),
    )


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).select(*K.RECORD_COLUMNS)


def run_catalog(spark: SparkSession, folder: str, out: str | None = None, index: str | None = None) -> DataFrame:
    """The full catalog run with all its outputs under ``out`` (see
    :func:`vitrine.plans.catalog.run_catalog`); returns the records.

    ``index`` names the table that the ``capture_index`` job has written for these captures, if there is one."""
    out = out or work_path(spark, "catalog")
    return K.run_catalog(
        spark,
        read_table(spark, folder, "url_list_files"),
        read_table(spark, folder, "product_snapshots"),
        read_table(spark, folder, "shop_profiles"),
        out,
        index=spark.read.parquet(index) if index else None,
    )


def incremental_catalog(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The catalog from the stored capture records at ``table``, after they are brought up to date.

    Run on the same ``table`` each day, it extracts only that day's new pages."""
    table = table or work_path(spark, "capture_records")
    take_in(read_table(spark, folder, "product_snapshots"), table)
    return K.stored_catalog(frontier(spark, folder), read_table(spark, folder, "shop_profiles"), table)


def catalog_from_search(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From search keywords to product records: write each category's discovered list under ``out/lists``,
    and publish the catalog of the files that stand there under ``out``."""
    out = out or work_path(spark, "search_catalog")
    discover_and_write(spark, folder, f"{out}/lists")
    profiles = read_table(spark, folder, "shop_profiles")
    snapshots = read_table(spark, folder, "product_snapshots")
    records = K.run_search_catalog(read_list_files(spark, f"{out}/lists"), snapshots, profiles, shop_origin(profiles), out)
    return records.drop("file_id")


def catalog_diff(spark: SparkSession, folder: str, out: str | None = None, since: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc)) -> DataFrame:
    """What has changed in the catalog since a run at ``since``; the records to publish go to ``out``."""
    out = out or work_path(spark, "catalog_diff")
    lists, snapshots, profiles = (read_table(spark, folder, t) for t in ("url_list_files", "product_snapshots", "shop_profiles"))
    changes = cut_lineage(changed_records(lists, snapshots, profiles, since), "changes")
    write_changes(changes, out)
    return changes.select("category", "file_id", "position", "file_key", "change", "fields", "previous_snapshot_id", "snapshot_id")


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    r = records(spark, folder).where(F.col("snapshot_id").isNotNull())
    prof = read_table(spark, folder, "shop_profiles").select("category", "required")
    g = r.join(prof, "category").withColumn("reason", first_missing_required("required"))
    return g.select("file_id", "position", F.col("reason").isNull().alias("passed"), "reason")


def split_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return K.outcome_sides(records(spark, folder))


def store_outcomes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compute the records once, write accepted ones to ``out/accepted`` and the others, with
    status and reason, to ``out/quarantine``, and return the side of every entry."""
    out = out or work_path(spark, "outcomes")
    rec = cut_lineage(records(spark, folder).select(*K.RECORD_COLUMNS))
    accepted, quarantine = K.split_outcomes(rec)
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    quarantine.select(
        "file_id", "position", "category", "url", "snapshot_id", "file_key", "status", "reason"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    return K.outcome_sides(rec)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    return K.run_report(records(spark, folder))


def write_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accepted records as JSON lines and read back their keys."""
    out = work_path(spark, "products")
    K.write_products(records(spark, folder).select(*K.RECORD_COLUMNS), out)
    return K.read_written_keys(spark, out).select("file_id", "position", "category", "keys")


def resume_catalog_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Restart the catalog run in ``out`` (a fresh folder when not given) and
    return its whole output: one row per entry with status and reason."""
    out = out or work_path(spark, "resumable_catalog")
    K.resume_catalog(
        spark,
        frontier(spark, folder),
        read_table(spark, folder, "product_snapshots"),
        read_table(spark, folder, "shop_profiles"),
        out,
    )
    return K.read_outcomes(spark, out)


def cheapest_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return P.cheapest_per_category(records(spark, folder))


def best_buys(spark: SparkSession, folder: str) -> DataFrame:
    return P.best_buys(records(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_price_quantiles(records(spark, folder))


def spec_key_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return P.spec_key_frequencies(records(spark, folder))


def merge_current_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge arriving captures into the current-products table day by day."""
    out = out or work_path(spark, "current_products")
    p = cut_lineage(
        C.parsed_captures(read_table(spark, folder, "product_snapshots")).select(
            "snapshot_id", "url", "captured_at", "received_at", "full_name", "final_price"
        )
    )
    return C.merge_current_products(spark, p, out)
