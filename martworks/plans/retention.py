"""How likely each customer is to order again, learnt from what earlier customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import days_between
from martworks.operators.derive import ntz_literal

HORIZON = dt.timedelta(days=90)
# Orders of the last so many days are counted apart.
RECENT_DAYS = (30, 90, 180, 365)
# Periods before the forecast that the model learns from.
PERIODS = 2


def order_habits(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per customer with an order before ``as_of``: what their orders until then look like."""
    ago = days_between(ntz_literal(as_of), F.col("order_date"))
    past = orders.filter(F.col("order_date") < ntz_literal(as_of)).select("user_id", ago.alias("ago"))
    recent = [F.log1p(F.sum((F.col("ago") <= n).cast("double"))).alias(f"recent_{n}") for n in RECENT_DAYS]
    habits = past.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("orders"), F.log1p(F.min("ago")).alias("last"), F.log1p(F.max("ago")).alias("first"), *recent)
    # orders a day since the first one
    return habits.withColumn("pace", F.col("orders") - F.col("first"))


def returns(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customers with an order in the ``HORIZON`` from ``as_of`` on."""
    within = (F.col("order_date") >= ntz_literal(as_of)) & (F.col("order_date") < ntz_literal(as_of + HORIZON))
    return orders.filter(within).select(F.col("user_id").alias("_back")).distinct()


def _labelled(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    known = order_habits(orders, as_of)
    return known.join(returns(orders, as_of), F.col("user_id") == F.col("_back"), "left").withColumn("returned", F.col("_back").isNotNull()).drop("_back")


def customer_return_forecast(orders: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Chance that each customer orders within ninety days of ``as_of``, and whether they did.

    A logistic regression learns from the two ninety-day periods before ``as_of``,
    each described by the orders before it; later orders only fill ``returned``.
    Where those periods show no difference between customers, all have the same
    chance: the share of them who came back, or a half if there were none.
    """
    orders = orders.join(users.select("user_id"), "user_id", "left_semi").filter(F.col("order_date").isNotNull()).select("user_id", "order_date")
    learnt = None
    for period in range(1, PERIODS + 1):
        rows = _labelled(orders, as_of - period * HORIZON)
        learnt = rows if learnt is None else learnt.unionByName(rows)
    inputs = [c for c in learnt.columns if c not in ("user_id", "returned")]
    learnt = VectorAssembler(inputCols=inputs, outputCol="habits").transform(learnt).select("habits", F.col("returned").cast("double").alias("label")).checkpoint()
    shares = learnt.agg(F.avg("label").alias("share")).first().share
    asked = _labelled(orders, as_of)
    if shares in (None, 0.0, 1.0):
        return asked.select("user_id", F.lit(0.5 if shares is None else shares).alias("probability"), "returned")
    model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=1e-4, maxIter=50).fit(learnt)
    odds = F.lit(model.intercept)
    for column, weight in zip(inputs, model.coefficients.toArray().tolist(), strict=True):
        odds = odds + F.col(column) * weight
    return asked.select("user_id", (1 / (1 + F.exp(-odds))).alias("probability"), "returned")
