"""What changes in the catalog from one run to the next, so that only this needs publishing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.product import RECORD_FIELDS
from vitrine.plans.catalog import categories_of, chosen_fields, gated_records, json_record_columns, replace_categories
from vitrine.session import cut_lineage
from vitrine.sources.snapshots import latest_key
from vitrine.sources.url_lists import frontier_with_files

KEY = ["file_id", "position"]


def changed_records(url_list_files: DataFrame, snapshots: DataFrame, profiles: DataFrame, since: datetime) -> DataFrame:
    """The accepted records that a run at ``since`` lacked, had otherwise, or had and the run of today lacks.

    That run saw only lists written and captures received before ``since``.  ``change`` is added, changed or
    removed, and ``fields`` names the fields that differ; the ten fields are those of today's record.  An entry
    whose list and capture are the same in both runs has the same record, so only pages of the others are parsed."""
    usable = snapshots.where(F.col("html").isNotNull())
    latest = usable.groupBy("url").agg(
        F.max(latest_key())["s"].alias("now"), F.max(F.when(F.col("received_at") < since, latest_key()))["s"].alias("then")
    )
    entries = frontier_with_files(url_list_files, profiles).withColumn("listed_then", F.col("written_at") < since)
    entries = entries.join(latest, "url", "left").where(~F.col("listed_then") | ~F.col("now").eqNullSafe(F.col("then")))
    entries = cut_lineage(entries.withColumn("captured_at", F.lit(None).cast("timestamp")), "entries")
    now = entries.withColumn("snapshot_id", F.col("now"))
    then = entries.where("listed_then").withColumn("snapshot_id", F.col("then"))
    fields = cut_lineage(chosen_fields(now.select("snapshot_id").unionByName(then.select("snapshot_id")), snapshots), "fields")

    def accepted(attached: DataFrame) -> DataFrame:
        records = gated_records(attached, fields, profiles).where("status = 'ok'")
        return records.select(*KEY, F.struct("category", "file_key", "snapshot_id", *RECORD_FIELDS).alias("record"))

    both = accepted(now).join(accepted(then).withColumnRenamed("record", "old"), KEY, "full")
    differing = F.array(*[F.when(~F.col(f"record.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in RECORD_FIELDS])
    change = F.when(F.col("old").isNull(), "added").when(F.col("record").isNull(), "removed").otherwise("changed")
    named = both.withColumn("change", change).withColumn("fields", F.when(F.col("change") == "changed", F.array_compact(differing)).otherwise(F.array().cast("array<string>")))
    return named.where("change != 'changed' or size(fields) > 0").select(
        F.coalesce("record.category", "old.category").alias("category"),
        *KEY,
        F.coalesce("record.file_key", "old.file_key").alias("file_key"),
        "change",
        "fields",
        F.col("old.snapshot_id").alias("previous_snapshot_id"),
        F.col("record.snapshot_id").alias("snapshot_id"),
        *[F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS],
    )


def write_changes(changes: DataFrame, path: str) -> None:
    """Added and changed records as JSON lines under ``path/records``, and the file keys of removed ones under
    ``path/removed``, both by category and in place of an earlier feed of the same categories."""
    categories = categories_of(changes)
    current = changes.where("change != 'removed'")
    replace_categories(current.select(*json_record_columns(current), "category"), categories, f"{path}/records", "json")
    replace_categories(changes.where("change = 'removed'").select("file_key", "category"), categories, f"{path}/removed")


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """The accepted ``records`` of the earlier run brought up to date with the ``changes`` since."""
    kept = records.join(changes.select(*KEY), KEY, "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").select(*records.columns))
