"""Review jobs: flat rows, own dates, identities and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import reviews as R
from vitrine.jobs.fields import parsed
from vitrine.jobs.lists import listed_product_categories


def review_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.review_rows(parsed(spark, folder))


def review_dates(spark: SparkSession, folder: str) -> DataFrame:
    return R.review_dates(parsed(spark, folder))


def review_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return R.review_duplicates(parsed(spark, folder))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.reviewer_activity(review_duplicates(spark, folder))


def review_stats_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return R.review_stats_per_product(review_duplicates(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_histogram(review_duplicates(spark, folder), listed_product_categories(spark, folder))
