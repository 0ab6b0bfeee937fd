"""Predictive models trained and applied with Spark ML.

Features are built with DataFrame aggregations and joins (customer and
product attributes are first reduced to one row per id so repeated ids do
not duplicate training rows); Spark ML fits and scores in parallel; fitted
pipelines are saved so scoring can rerun without training.

* cancellation: logistic regression on what is known when an order is
  placed; no order's status is among the features, neither its own nor that
  of the customer's other orders;
* repeat purchase: logistic regression on recency, frequency and spend,
  trained on an earlier cutoff whose outcome is known and applied at the
  requested cutoff;
* spend segments: k-means on standardised spend, frequency and recency;
* daily revenue forecast: per channel, a least-squares fit of trend and
  day-of-week effects, one small pandas task per channel series.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.time import days_between, timestamp_literal, utc_date, utc_datetime
from tallyspark.operators.marts import not_cancelled
from tallyspark.sinks.workspace import remove_own_path, run_directory

FINAL_STATUSES = ("delivered", "returned", "cancelled")
_MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts):
    """Hour of day in UTC (0-23), independent of the session time zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(24 * _MICROS_PER_HOUR)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def _customers_once(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.groupBy("customer_nk_id").agg(
        F.max("subscription_plan").alias("plan"),
        F.max("country_code").alias("country"),
        F.min("created_at").alias("signed_up_at"),
    )


def _products_once(stg_products: DataFrame) -> DataFrame:
    return stg_products.groupBy("product_nk_id").agg(
        F.max("product_category").alias("category"),
        F.max("unit_price_cents").alias("unit_price_cents"),
        F.max(F.col("is_active").cast("int")).alias("product_active"),
    )


def _probability(df: DataFrame) -> DataFrame:
    return df.withColumn("p", vector_to_array(F.col("probability"))[1])


# ---------------------------------------------------------------------------
# Cancellation
# ---------------------------------------------------------------------------

_CANCEL_CATEGORICAL = ["acquisition_channel", "plan", "category"]
_CANCEL_NUMERIC = [
    "log_amount",
    "discount_share",
    "has_discount",
    "price_ratio",
    "product_active",
    "tenure_days",
    "log_customer_orders",
    "hour",
    "weekday",
]


def _order_features(orders: DataFrame, customers: DataFrame, products: DataFrame, history: DataFrame, training: bool) -> DataFrame:
    """Order-time features; ``history`` holds each customer's number of orders in the training period."""
    o = orders.join(customers, "customer_nk_id", "left").join(history, "customer_nk_id", "left")  # one shuffle serves both
    o = o.join(products, "product_nk_id", "left")
    n = F.coalesce(F.col("hist_n"), F.lit(0))
    if training:  # a scored order is not among its customer's counted ones either
        n = n - 1
    amount = F.col("amount_cents").cast("double")
    return o.select(
        "*",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("discount_cents").cast("double") / F.when(amount > 0, amount), F.lit(0.0)).alias("discount_share"),
        (F.col("discount_cents") > 0).cast("double").alias("has_discount"),
        F.coalesce(amount / F.when(F.col("unit_price_cents") > 0, F.col("unit_price_cents").cast("double")), F.lit(1.0)).alias("price_ratio"),
        F.coalesce(F.col("product_active").cast("double"), F.lit(1.0)).alias("product_active_f"),
        F.coalesce(days_between(utc_date("created_at"), utc_date("signed_up_at")).cast("double"), F.lit(0.0)).alias("tenure_days"),
        F.log1p(F.greatest(n, F.lit(0)).cast("double")).alias("log_customer_orders"),
        utc_hour(F.col("created_at")).cast("double").alias("hour"),
        F.dayofweek(utc_date("created_at")).cast("double").alias("weekday"),
    ).drop("product_active").withColumnRenamed("product_active_f", "product_active")


def _classifier(categorical: list[str], numeric: list[str], label: str = "label") -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical])
    raw = VectorAssembler(inputCols=numeric, outputCol="numeric_raw", handleInvalid="keep")
    scaled = StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True)
    feats = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + ["numeric_scaled"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    return Pipeline(stages=[*idx, enc, raw, scaled, feats, lr])


def train_cancellation_model(
    stg_orders: DataFrame, stg_customers: DataFrame, stg_products: DataFrame, train_before: datetime, model_path: str
) -> PipelineModel:
    """Fit on orders placed before ``train_before`` with a final status; saves the pipeline.

    Fitting reads the features many times, so they are computed once and staged.
    """
    cut = timestamp_literal(utc_datetime(train_before))
    train = stg_orders.where((F.col("created_at") < cut) & F.col("order_status").isin(*FINAL_STATUSES)).withColumn(
        "label", (F.col("order_status") == "cancelled").cast("double")
    )
    history = _order_history(stg_orders, cut)
    feats = _order_features(train, _customers_once(stg_customers), _products_once(stg_products), history, True)
    spark, staged = stg_orders.sparkSession, run_directory(stg_orders.sparkSession, "cancellation-features")
    try:
        feats.select("label", *_CANCEL_CATEGORICAL, *_CANCEL_NUMERIC).write.parquet(staged)
        model = _classifier(_CANCEL_CATEGORICAL, _CANCEL_NUMERIC).fit(spark.read.parquet(staged))
    finally:
        remove_own_path(spark, staged)
    model.write().overwrite().save(model_path)
    return model


def _order_history(stg_orders: DataFrame, cut) -> DataFrame:
    return stg_orders.where(F.col("created_at") < cut).groupBy("customer_nk_id").agg(F.count(F.lit(1)).alias("hist_n"))


def score_cancellations(
    model_path: str,
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_products: DataFrame,
    train_before: datetime,
    score_from: datetime,
    score_until: datetime,
) -> DataFrame:
    """One cancellation probability per order id placed in ``[score_from, score_until)``."""
    model = PipelineModel.load(model_path)
    lo, hi = timestamp_literal(utc_datetime(score_from)), timestamp_literal(utc_datetime(score_until))
    recent = stg_orders.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    history = _order_history(stg_orders, timestamp_literal(utc_datetime(train_before)))
    feats = _order_features(recent, _customers_once(stg_customers), _products_once(stg_products), history, False)
    scored = _probability(model.transform(feats))
    return scored.groupBy("order_nk_id").agg(F.avg("p").alias("cancel_probability")).select(
        "order_nk_id", F.col("cancel_probability").cast("double").alias("cancel_probability")
    )


# ---------------------------------------------------------------------------
# Repeat purchase
# ---------------------------------------------------------------------------

_RFM = ["recency_days", "log_orders", "log_spend", "tenure_days", "orders_90d", "cancel_share"]


def rfm_features(stg_orders: DataFrame, stg_customers: DataFrame, cutoff: datetime) -> DataFrame:
    """Per customer with a non-cancelled order before ``cutoff``: recency, frequency, spend and more."""
    cut = timestamp_literal(utc_datetime(cutoff))
    before = stg_orders.where(F.col("created_at") < cut)
    kept = not_cancelled(F.col("order_status"))
    net = (F.col("amount_cents") - F.col("discount_cents")).cast("double")
    recent = F.col("created_at") >= timestamp_literal(utc_datetime(cutoff) - timedelta(days=90))
    agg = before.groupBy("customer_nk_id").agg(
        F.count_if(kept).alias("n_kept"),
        F.count(F.lit(1)).alias("n_all"),
        F.sum(F.when(kept, net)).alias("spend"),
        F.max(F.when(kept, F.col("created_at"))).alias("last_at"),
        F.min("created_at").alias("first_at"),
        F.count_if(kept & recent).alias("orders_90d"),
    ).where(F.col("n_kept") > 0)
    known = stg_customers.select("customer_nk_id").distinct()
    cut_day = utc_date(cut)
    return agg.join(known, "customer_nk_id", "left_semi").select(
        "customer_nk_id",
        days_between(cut_day, utc_date("last_at")).cast("double").alias("recency_days"),
        F.log1p(F.col("n_kept").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.coalesce(F.col("spend"), F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        days_between(cut_day, utc_date("first_at")).cast("double").alias("tenure_days"),
        F.col("orders_90d").cast("double").alias("orders_90d"),
        (1.0 - F.col("n_kept") / F.col("n_all")).cast("double").alias("cancel_share"),
    )


def purchase_labels(stg_orders: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Customers with a non-cancelled order placed in ``[start, end)``."""
    lo, hi = timestamp_literal(utc_datetime(start)), timestamp_literal(utc_datetime(end))
    w = stg_orders.where((F.col("created_at") >= lo) & (F.col("created_at") < hi) & not_cancelled(F.col("order_status")))
    return w.select("customer_nk_id").distinct().withColumn("label", F.lit(1.0))


def repeat_purchase_scores(
    stg_orders: DataFrame, stg_customers: DataFrame, cutoff: datetime, horizon: timedelta, model_path: str
) -> DataFrame:
    """Probability that each customer active before ``cutoff`` buys again within ``horizon``.

    Trained on the window ending at ``cutoff`` (features before
    ``cutoff - horizon``, outcome in the window), then applied to features
    before ``cutoff``; no outcome after ``cutoff`` is read.
    """
    cutoff = utc_datetime(cutoff)
    train_cut = cutoff - horizon
    train = rfm_features(stg_orders, stg_customers, train_cut).join(
        purchase_labels(stg_orders, train_cut, cutoff), "customer_nk_id", "left"
    ).fillna({"label": 0.0})
    model = _classifier([], _RFM).fit(train)
    model.write().overwrite().save(model_path)
    current = rfm_features(stg_orders, stg_customers, cutoff)
    scored = _probability(PipelineModel.load(model_path).transform(current))
    return scored.select("customer_nk_id", F.col("p").cast("double").alias("purchase_probability"))


# ---------------------------------------------------------------------------
# Segments
# ---------------------------------------------------------------------------


def spend_segments(customer_value: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments of customers by spend, order count and recency (customers with orders).

    ``customer_value`` has ``customer_id``, ``total_orders``,
    ``total_spend_usd`` and ``days_since_last_order``. Segments are numbered
    by decreasing mean spend (0 = highest spenders). Clustering reads the
    customers many times, so they are computed once and checkpointed.
    """
    c = customer_value.where(F.col("days_since_last_order").isNotNull()).select(
        "customer_id",
        "total_orders",
        "total_spend_usd",
        "days_since_last_order",
        F.log1p(F.greatest(F.col("total_spend_usd").cast("double"), F.lit(0.0))).alias("f_spend"),
        F.log1p(F.col("total_orders").cast("double")).alias("f_orders"),
        F.col("days_since_last_order").cast("double").alias("f_recency"),
    ).checkpoint()
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_spend", "f_orders", "f_recency"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster"),
        ]
    )
    clustered = pipe.fit(c).transform(c)
    order = clustered.groupBy("cluster").agg(F.avg("f_spend").alias("m")).select(
        "cluster", F.row_number().over(Window.orderBy(F.col("m").desc())).alias("r")
    )
    return clustered.join(F.broadcast(order), "cluster").select(
        "customer_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "total_spend_usd",
        "days_since_last_order",
        (F.col("r") - 1).cast("int").alias("segment"),
    )


# ---------------------------------------------------------------------------
# Forecast
# ---------------------------------------------------------------------------


def _fit_and_forecast(start, until, days_ahead: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        revenue = pdf.set_index(pd.to_datetime(pdf["date_day"]))["revenue"].astype(float)
        t0 = revenue.index.min()
        days = pd.date_range(t0, max(revenue.index.max(), pd.Timestamp(until)), freq="D")
        y = revenue.reindex(days, fill_value=0.0).to_numpy()  # a day without sales earned nothing
        d = pd.Series(days)

        def design(dates: pd.Series) -> np.ndarray:
            t = (dates - t0).dt.days.to_numpy(dtype=float)
            dow = np.eye(7)[dates.dt.dayofweek.to_numpy()][:, 1:]
            return np.column_stack([np.ones(len(t)), t / 365.0, dow])

        x = design(d)
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        sigma = float(np.std(y - x @ coef, ddof=min(len(y) - 1, x.shape[1]))) if len(y) > x.shape[1] else 0.0
        future = pd.Series(pd.date_range(pd.Timestamp(start), periods=days_ahead, freq="D"))
        f = design(future) @ coef
        return pd.DataFrame(
            {
                "channel": pdf["channel"].iloc[0],
                "date_day": future.dt.date,
                "forecast_revenue_usd": f,
                "lower_usd": f - 1.96 * sigma,
                "upper_usd": f + 1.96 * sigma,
            }
        )

    return fit


def forecast_daily_revenue(mart_daily_revenue: DataFrame, history_until: datetime, days_ahead: int | None = None) -> DataFrame:
    """Forecast each channel's daily revenue for the month after ``history_until``'s month.

    The history is every day before the first day of that next month; the
    daily series of a channel (summed over countries) has one value per day,
    so each channel is one small group and each fit a single pandas task.
    """
    end = utc_datetime(history_until).date()
    first_next = (end.replace(day=1) + timedelta(days=32)).replace(day=1)
    horizon = days_ahead or ((first_next + timedelta(days=32)).replace(day=1) - first_next).days
    series = (
        mart_daily_revenue.where(F.col("date_day") < F.lit(first_next))
        .groupBy("channel", "date_day")
        .agg(F.coalesce(F.sum("total_revenue_usd"), F.lit(0)).cast("double").alias("revenue"))
    )
    schema = "channel string, date_day date, forecast_revenue_usd double, lower_usd double, upper_usd double"
    return series.groupBy("channel").applyInPandas(_fit_and_forecast(first_next, min(end, first_next - timedelta(days=1)), horizon), schema)
