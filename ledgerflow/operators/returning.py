"""How likely customers are to order again, learned from what they did before."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import strict_date
from ledgerflow.sources.workspace import materialize

#: Features of a customer's orders up to a day; all are counts, taken as logarithms.
FEATURES = ["orders", "orders_in_period", "orders_in_year", "days_since_first", "days_since_last"]


def order_habits(sales: DataFrame, as_of: date, days: int, periods: int) -> DataFrame:
    """Each customer's :data:`FEATURES` on ``as_of`` and on ``periods`` earlier days that are
    ``days`` apart (column ``on``), and whether the customer ``returned`` within the
    ``days`` after it. Features use only what had arrived by that day, and nothing that
    arrived or is dated from ``as_of`` on is used at all."""
    end = F.lit(as_of)
    known = (sales.select("customer_id", "order_id", strict_date("order_date").alias("day"), "ingested_at")
             .where(F.col("customer_id").isNotNull() & (F.col("day") < end) & (F.col("ingested_at") < end.cast("timestamp_ntz"))))
    orders = known.groupBy("customer_id", "order_id", "day").agg(F.min("ingested_at").alias("arrived"))
    # Each customer is one group with the figures of all days side by side; a group per day
    # would multiply the memory that a task needs.
    habits = [F.struct(on.alias("on"), *(f.alias(name) for name, f in _habits_on(on, days).items()))
              for on in (F.date_sub(end, days * i) for i in range(periods + 1))]
    return (orders.groupBy("customer_id").agg(F.array(*habits).alias("habits"))
            .select("customer_id", F.inline("habits")).where("orders > 0"))


def _habits_on(on: Column, days: int) -> dict[str, Column]:
    """Aggregates of one customer's orders: the :data:`FEATURES` on a day, and ``returned``."""
    before = (F.col("day") < on) & (F.col("arrived") < on.cast("timestamp_ntz"))
    age = F.datediff(on, "day")
    return {"orders": F.count_if(before),
            "orders_in_period": F.count_if(before & (age <= days)),
            "orders_in_year": F.count_if(before & (age <= 365)),
            "days_since_first": F.max(F.when(before, age)),
            "days_since_last": F.min(F.when(before, age)),
            "returned": F.max(F.when((age <= 0) & (age > -days), 1.0).otherwise(0.0))}


def return_probabilities(sales: DataFrame, as_of: date, days: int = 90, periods: int = 4) -> DataFrame:
    """For each customer known before ``as_of``, the ``probability`` of another order in the
    ``days`` from then on.

    A logistic regression learns from the last ``periods`` stretches of ``days`` before
    ``as_of``, whose outcome is known. Where all or none of those customers returned, or
    there are none, every customer gets the same share of returns, moved towards one half
    by one customer of each kind."""
    habits = materialize(order_habits(sales, as_of, days, periods))
    past = habits.where(F.col("on") < F.lit(as_of))
    now = habits.where(F.col("on") == F.lit(as_of))
    customers, returned = past.agg(F.count("*"), F.coalesce(F.sum("returned"), F.lit(0.0))).first()
    if returned in (0, customers):
        return now.select("customer_id", F.lit((returned + 1) / (customers + 2)).alias("probability"))
    logs = {f: F.log1p(F.col(f).cast("double")) for f in FEATURES}
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="returned", regParam=1e-4, maxIter=50),
    ]).fit(past.withColumns(logs))
    scored = model.transform(now.withColumns(logs))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"))
