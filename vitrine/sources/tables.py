"""Reading the catalog's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import ship_package

# Input tables of a catalog run, each stored as <folder>/<name>.parquet.
TABLES = (
    "shop_profiles",
    "field_rules",
    "url_list_files",
    "search_snapshots",
    "product_snapshots",
    "pages",
    "part",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)  # jobs run some of its functions in tasks
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
