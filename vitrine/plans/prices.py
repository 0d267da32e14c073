"""Prices over time: what a product cost at a given moment, and the spread of prices in a category."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.prices import AMOUNT_TYPE
from vitrine.session import ship_package

#: Size parameter of the price sketches: ranks are off by about 0.3 percent at most, in some 20 kB.
SKETCH_K = 1_000


def price_when_listed(entries: DataFrame, priced: DataFrame) -> DataFrame:
    """``file_id, position, category, product_id`` and the ``snapshot_id, captured_at, amount`` of the latest
    capture with a price that was taken when the entry's list was written, or before.

    ``entries`` also has ``written_at``; ``priced`` has a row per capture.  Each moment asked about is placed
    among its product's captures of the same day, and the days before pass on their latest capture, so that
    a product with very many captures is spread over as many tasks as it has days."""
    capture = F.struct("captured_at", "snapshot_id", F.col("amount").cast(AMOUNT_TYPE).alias("amount"))
    taken = priced.select("product_id", F.col("captured_at").alias("at"), capture.alias("capture"), F.lit(False).alias("asked"))
    asked = entries.where("product_id is not null").select("product_id", F.col("written_at").alias("at")).distinct()
    moments = taken.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).withColumn("day", utc_day("at"))
    so_far = F.max("capture").over(Window.partitionBy("product_id", "day").orderBy("at", "asked"))
    days = moments.groupBy("product_id", "day").agg(F.max("capture").alias("latest"))
    before = F.max("latest").over(Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    answers = moments.withColumn("same_day", so_far).where("asked").join(days.select("product_id", "day", before.alias("before")), ["product_id", "day"])
    answers = answers.select("product_id", F.col("at").alias("written_at"), F.coalesce("same_day", "before").alias("capture"))
    found = entries.join(answers, ["product_id", "written_at"], "left")
    return found.select("file_id", "position", "category", "product_id", "capture.snapshot_id", "capture.captured_at", "capture.amount")


def store_daily_prices(history: DataFrame, categories: DataFrame, table: str) -> None:
    """Store a sketch of each category's prices for every day of ``history`` (``product_id, day, last_amount``).

    ``categories`` names the categories of each product.  The days of ``history`` replace those stored before;
    other days stay as they are."""
    cents = (F.col("last_amount") * 100).cast("long")
    daily = history.join(categories, "product_id").groupBy("category", "day")
    sketches = daily.agg(F.count("last_amount").alias("n"), F.kll_sketch_agg_bigint(cents, SKETCH_K).alias("prices")).where("n > 0")
    sketches.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def price_bands(spark: SparkSession, table: str) -> DataFrame:
    """``category, period, period_start, n, p10, p50, p90`` for every day, week (from Monday) and month in the table.

    The stored daily sketches are merged, so no price is read again; ``n`` is exact, and the quantiles are
    prices that occur, exact up to about ``SKETCH_K`` prices and close to the asked rank beyond."""
    periods = F.explode(F.array(*map(F.lit, ("day", "week", "month")))).alias("period")
    daily = spark.read.schema("category string, n long, prices binary, day date").parquet(table).select("*", periods)
    start = F.when(F.col("period") == "day", F.col("day")).when(F.col("period") == "week", F.trunc("day", "week")).otherwise(F.trunc("day", "month"))
    merged = daily.groupBy("category", "period", start.alias("period_start")).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("prices", SKETCH_K).alias("prices"))
    bands = [(F.kll_sketch_get_quantile_bigint("prices", F.lit(q)) / 100).cast(AMOUNT_TYPE).alias(name) for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))]
    return merged.select("category", "period", "period_start", "n", *bands)


def price_index(history: DataFrame, categories: DataFrame) -> DataFrame:
    """``category, week, n_products, base_week, price_index``: price levels that a changing assortment doesn't move.

    Each product has a level of its own and each week one for its category, fitted by least squares to the
    logarithms of the products' mean weekly prices.  The index of a week compares its level with that of ``base_week``,
    the earliest week to which products priced in both lead, directly or over other weeks.

    Products enter the equations of the weeks only by sums over pairs of weeks, which Spark totals; what is
    solved for a category has the size of its calendar, however many products it lists."""
    ship_package(history.sparkSession)
    weekly = history.where("last_amount > 0").groupBy("product_id", F.trunc("day", "week").alias("week"))
    price = F.struct("week", F.ln(F.avg(F.col("last_amount").cast("double"))).alias("log"))
    own = weekly.agg(price.alias("price")).groupBy("product_id").agg(F.sort_array(F.collect_list("price")).alias("prices"))
    size = F.size("prices")
    mean = F.aggregate("prices", F.lit(0.0), lambda total, p: total + p["log"]) / size

    def sums(p, i):
        """A week's distance from the product's mean, then the product's share in linking it to each later week."""
        cell = lambda week, value: F.struct(p["week"].alias("week"), week.alias("other"), value.alias("value"))
        later = F.transform(F.slice("prices", i + 2, size), lambda q: cell(q["week"], 1.0 / size))
        return F.concat(F.array(cell(p["week"], p["log"] - F.col("mean"))), later)

    cells = own.withColumn("mean", mean).select("product_id", F.inline(F.flatten(F.transform("prices", sums))))
    totals = cells.join(categories, "product_id").groupBy("category", "week", "other").agg(F.sum("value").alias("value"), F.count("*").alias("n"))
    return totals.groupBy("category").applyInPandas(_week_levels, "category string, week date, n_products long, base_week date, price_index double")


def _week_levels(totals: pd.DataFrame) -> pd.DataFrame:
    """Solve one category's equations, a row for each week."""
    same = totals["week"] == totals["other"]
    weeks = totals[same].sort_values("week")
    place = pd.Series(range(len(weeks)), weeks["week"])
    links = np.zeros((len(weeks), len(weeks)))
    links[place[totals["week"][~same]], place[totals["other"][~same]]] = totals["value"][~same]
    links += links.T
    base = np.arange(len(weeks))
    while True:  # the earliest week among the linked ones, until none is earlier
        earlier = np.minimum(base, np.where(links > 0, base, len(base)).min(1))
        if (earlier == base).all():
            break
        base = earlier
    free = base != np.arange(len(weeks))
    equations = np.diag(links.sum(1)) - links
    level = np.zeros(len(weeks))
    level[free] = np.linalg.solve(equations[np.ix_(free, free)], weeks["value"].to_numpy()[free])
    days = weeks["week"].to_numpy()
    return pd.DataFrame({"category": totals["category"].iloc[0], "week": days, "n_products": weeks["n"].to_numpy(), "base_week": days[base], "price_index": 100 * np.exp(level)})
