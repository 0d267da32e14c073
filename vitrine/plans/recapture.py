"""How often to capture each product, given how often its price has changed.

Prices are taken to change at random, at a rate of each product's own.  Captures show only whether a price
differs at the two ends of an interval, so the rate is the one that makes the seen changes and the seen quiet
intervals most likely, held near one change a week while little is known.  Visits then go where they keep
the most stored prices right: a price that changes all the time is not worth chasing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.operators.sequence import previous_in_sequence
from vitrine.session import cut_lineage

#: Days between changes that are assumed before any are seen.
USUAL_DAYS = 7.0
#: Visit values tried in one pass over the products.
TRIED = 100


def price_intervals(priced: DataFrame) -> DataFrame:
    """``product_id, days, changed`` between neighbouring captures with a price; of those at the same time the last id counts."""
    moments = priced.groupBy("product_id", "captured_at").agg(F.max(F.struct("snapshot_id", "amount"))["amount"].alias("amount"))
    pairs = previous_in_sequence(moments, ["product_id"], ["captured_at"], ["amount"], utc_day("captured_at")).where("prev_captured_at is not null")
    days = (F.unix_micros("captured_at") - F.unix_micros("prev_captured_at")) / 86_400e6
    return pairs.select("product_id", days.alias("days"), (F.col("amount") != F.col("prev_amount")).alias("changed"))


def change_rates(products: DataFrame, intervals: DataFrame) -> DataFrame:
    """``product_id, n_intervals, n_changed, change_rate`` (per day) of every one of ``products``.

    The most likely rate is where a convex falling function crosses zero.  Newton's steps reach it from below; each
    step adds up all intervals with a change, so that a product with very many is spread over many tasks."""
    quiet = F.coalesce(F.sum(F.when(~F.col("changed"), F.col("days"))), F.lit(0.0))
    seen = intervals.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_intervals"), F.count_if("changed").alias("n_changed"), quiet.alias("quiet"))
    rates = products.join(seen, "product_id", "left").fillna(0, ["n_intervals", "n_changed", "quiet"])
    rates = cut_lineage(rates.withColumn("change_rate", 1 / (USUAL_DAYS + F.col("quiet"))), "rates")
    changed = cut_lineage(intervals.where("changed").select("product_id", "days"), "changed")
    moving = rates.where("n_changed > 0").select("product_id", "quiet", "change_rate")
    while True:
        x = F.col("change_rate") * F.col("days")
        # For long intervals both terms vanish; expm1 would overflow.
        share = F.when(x < 700, x / F.expm1(x)).otherwise(0.0)
        slope = F.when(x < 700, (1 - share * F.exp(x)) / F.expm1(x)).otherwise(0.0) * F.col("days")
        sums = changed.join(moving, "product_id").groupBy("product_id").agg(F.sum(share).alias("share"), F.sum(slope).alias("slope"))
        value = 1 - (USUAL_DAYS + F.col("quiet")) * F.col("change_rate") + F.col("share")
        step = value / (USUAL_DAYS + F.col("quiet") - F.col("slope"))
        moving = cut_lineage(moving.join(sums, "product_id").select("product_id", "quiet", (F.col("change_rate") + step).alias("change_rate"), (step / F.col("change_rate")).alias("step")), "moving")
        if (moving.agg(F.max("step")).first()[0] or 0) < 1e-12:
            break
        moving = moving.drop("step")
    settled = moving.select("product_id", F.col("change_rate").alias("settled"))
    return rates.join(settled, "product_id", "left").select("product_id", "n_intervals", "n_changed", F.coalesce("settled", "change_rate").alias("change_rate"))


def visits(rates: np.ndarray, value: np.ndarray | float) -> np.ndarray:
    """Visits a day at which one more would add ``value`` to the share of time that a price is right.

    With z changes between visits, a visit adds (1 - (1 + z) exp(-z)) / rate; a product with less to gain gets none."""
    asked = np.minimum(rates * value, 1.0)
    low, high = np.full(asked.shape, -40.0), np.full(asked.shape, 7.0)  # of ln z
    for _ in range(60):
        middle = (low + high) / 2
        z = np.exp(middle)
        gain = np.where(z < 1e-4, z * z / 2 - z**3 / 3, -np.expm1(-z) - z * np.exp(-z))
        low, high = np.where(gain < asked, middle, low), np.where(gain < asked, high, middle)
    return np.where(asked < 1, rates * np.exp(-high), 0.0)


def recapture_plan(rates: DataFrame, visits_per_product: float = 1 / 7) -> DataFrame:
    """``rates`` with ``visits_per_day``, which add up to ``visits_per_product`` for each product, and the ``freshness`` they give.

    Freshness is the expected share of time that the stored price is right; no other division of the visits has a
    greater sum.  The value of a visit at which the budget is spent is narrowed down in a few passes."""
    rates = cut_lineage(rates, "rates")
    total, slowest = rates.agg(F.count(F.lit(1)), F.min("change_rate")).first()
    if not total:
        return rates.withColumn("visits_per_day", F.lit(0.0)).withColumn("freshness", F.lit(0.0))
    low, high = -np.log(slowest) - 40, -np.log(slowest)  # of the logarithm of a visit's value
    while high - low > 1e-12 * max(1, abs(high)):
        tried = np.linspace(low, high, TRIED)

        def spend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            spent = np.zeros(TRIED)
            for batch in batches:
                own = batch.column(0).to_numpy()
                spent += np.array([visits(own, value).sum() for value in np.exp(tried)])
            yield pa.record_batch([pa.array(range(TRIED)), pa.array(spent)], ["tried", "spent"])

        sums = rates.select("change_rate").mapInArrow(spend, "tried long, spent double").groupBy("tried").agg(F.sum("spent").alias("spent"))
        over = sum(r.spent > total * visits_per_product for r in sums.collect())
        low, high = tried[max(over - 1, 0)], tried[min(over, TRIED - 1)]
    value = float(np.exp(high))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("visits_per_day", pa.array(visits(batch.column("change_rate").to_numpy(), value)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rates.schema) + ", visits_per_day double"
    per_change = F.col("visits_per_day") / F.col("change_rate")
    return rates.mapInArrow(plan, schema).withColumn("freshness", F.when(per_change > 0, -per_change * F.expm1(-1 / per_change)).otherwise(0.0))
