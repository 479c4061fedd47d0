"""What each customer will spend next: how often they order times what an order brings.

Both are estimated from the last year and pulled towards all customers' average,
the more so the fewer orders a customer has.  The number of orders follows a
Poisson distribution whose rate differs between customers by a gamma
distribution, fitted to the mean and variance of their counts.  The value of an
order counts as if each customer had placed ``PRIOR_ORDERS`` average ones more.

Lines dated by an empty spreadsheet cell are left out.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.marts import known_customers
from ledgerline.operators.models import dated
from ledgerline.schema import TOTAL_TYPE
from ledgerline.settings import ensure_checkpoint_dir

WINDOW_DAYS = 365
PRIOR_ORDERS = 5


def _day() -> Column:
    return F.to_date("invoice_date")


def expected_spend(lines: DataFrame, end: datetime.date, days: int = 90) -> DataFrame:
    """(customer_id, expected) for the ``days`` days after ``end``, from the lines up to it; never negative."""
    history = lines.where(_day() <= F.lit(end))
    recent = _day() > F.lit(end - datetime.timedelta(days=WINDOW_DAYS))
    customers = history.groupBy("customer_id").agg(
        F.count_distinct(F.when(recent, F.col("invoice_no"))).alias("orders"),
        F.coalesce(F.sum(F.when(recent, F.col("revenue"))), F.lit(0)).cast("double").alias("spend"),
        F.min(_day()).alias("first"),
    )
    of_all = customers.agg(F.avg("orders"), F.var_pop("orders"), F.sum("spend") / F.nullif(F.sum("orders"), F.lit(0)), F.min("first")).first()
    mean, variance, value, first = of_all
    if not mean:
        return customers.select("customer_id", F.lit(0.0).alias("expected"))
    seen = min(WINDOW_DAYS, (end - first).days + 1)
    # The less the counts vary beyond chance, the more the average says about each customer.
    shape = mean**2 / max(variance - mean, 1e-6 * mean)
    orders = (F.col("orders") + shape) / (1 + shape / mean)
    per_order = (F.col("spend") + PRIOR_ORDERS * value) / (F.col("orders") + PRIOR_ORDERS)
    return customers.select("customer_id", (orders * per_order * (days / seen)).alias("expected"))


def customer_lifetime_value(clean: DataFrame, days: int = 90) -> DataFrame:
    """Each known customer's expected spend, with what the same method said ``days`` days ago and what came true."""
    ensure_checkpoint_dir(clean.sparkSession)
    # Every estimate reads the orders again, so they are stored instead of derived from the lines each time.
    lines = known_customers(dated(clean)).groupBy("customer_id", "invoice_no", _day().alias("invoice_date")).agg(F.sum("revenue").alias("revenue")).checkpoint()
    end = lines.agg(F.max(_day())).first()[0]
    if end is None:
        return lines.select("customer_id", *[F.lit(None).cast(k).alias(c) for c, k in (("expected_spend", "double"), ("held_out_predicted", "double"), ("held_out_actual", TOTAL_TYPE))])
    before = end - datetime.timedelta(days=days)
    actual = lines.where(_day() > F.lit(before)).groupBy("customer_id").agg(F.sum("revenue").alias("actual"))
    checked = expected_spend(lines, before, days).withColumnRenamed("expected", "held_out_predicted")
    checked = checked.join(actual, "customer_id", "left").withColumn("held_out_actual", F.coalesce("actual", F.lit(0)).cast(TOTAL_TYPE))
    now = expected_spend(lines, end, days).withColumnRenamed("expected", "expected_spend")
    return now.join(checked, "customer_id", "left").select("customer_id", "expected_spend", "held_out_predicted", "held_out_actual")
