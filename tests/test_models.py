"""Model quality on held-out periods, and the shape of segments and forecasts."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallyspark.operators import models
from tallyspark.operators.models import purchase_labels
from tallyspark.plans import jobs


def test_cancellation_model_quality(spark, sf01):
    m = jobs.shop_models(spark, sf01)
    scores = jobs.order_cancellation_model(spark, sf01)
    lo = datetime(2025, 1, 1, tzinfo=timezone.utc)
    hi = datetime(2025, 6, 1, tzinfo=timezone.utc)
    recent = m.stg_orders.where((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi)))
    assert scores.count() == recent.select("order_nk_id").distinct().count()
    per_id = recent.groupBy("order_nk_id").agg(
        F.count_distinct("order_status").alias("k"),
        F.count_if(F.col("order_status").isNull()).alias("nulls"),
        F.max("order_status").alias("status"),
    )
    final = per_id.where("k = 1 and nulls = 0 and status in ('delivered', 'returned', 'cancelled')")
    ev = final.join(scores, "order_nk_id").withColumn("label", (F.col("status") == "cancelled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(ev)
    assert auc >= 0.62
    r = ev.agg(F.avg("cancel_probability").alias("p"), F.avg("label").alias("y")).first()
    assert abs(r.p - r.y) <= 0.03
    assert scores.where("cancel_probability < 0 or cancel_probability > 1").count() == 0


def test_no_status_is_among_the_cancellation_features(spark, sf001):
    m = jobs.shop_models(spark, sf001)
    cut = F.lit(datetime(2025, 1, 1, tzinfo=timezone.utc))

    def features(status):
        orders = m.stg_orders.withColumn("order_status", F.lit(status)).withColumn("label", F.lit(float(status == "cancelled")))
        tables = models._customers_once(m.stg_customers), models._products_once(m.stg_products), models._order_history(orders, cut)
        return models._order_features(orders.where(F.col("created_at") < cut), *tables, True).select("order_nk_id", *models._CANCEL_CATEGORICAL, *models._CANCEL_NUMERIC)

    assert sorted(map(str, features("cancelled").collect())) == sorted(map(str, features("delivered").collect()))


def test_repeat_purchase_model_quality(spark, sf01):
    m = jobs.shop_models(spark, sf01)
    scores = jobs.customer_repeat_purchase_model(spark, sf01)
    labels = purchase_labels(m.stg_orders, datetime(2025, 4, 1, tzinfo=timezone.utc), datetime(2025, 7, 1, tzinfo=timezone.utc))
    ev = scores.join(labels, "customer_nk_id", "left").fillna({"label": 0.0})
    auc = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", labelCol="label").evaluate(ev)
    assert auc >= 0.75
    assert scores.select("customer_nk_id").distinct().count() == scores.count()


def test_segments_and_forecast_shapes(spark, sf001):
    seg = jobs.customer_spend_segments(spark, sf001)
    clv = jobs.shop_models(spark, sf001).mart_customer_lifetime_value
    assert seg.count() == clv.where("days_since_last_order is not null").count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg(F.log1p(F.col("total_spend_usd").cast("double"))).alias("m")).collect()}
    assert [s for s, _ in sorted(means.items(), key=lambda kv: -kv[1])] == sorted(means)
    fc = jobs.daily_revenue_forecast(spark, sf001)
    days = {r.date_day for r in fc.select("date_day").distinct().collect()}
    assert days == {date(2025, 7, d) for d in range(1, 32)}
    per_channel = fc.groupBy("channel").count().collect()
    assert all(r["count"] == 31 for r in per_channel)
    assert fc.where("lower_usd > forecast_revenue_usd or upper_usd < forecast_revenue_usd").count() == 0


def test_models_are_fitted_on_stored_rows(spark, sf001, monkeypatch):
    """Fitting makes many passes, which must not compute the joins again."""
    seen, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, df: seen.append(df._jdf.queryExecution().optimizedPlan().toString()) or fit(self, df))
    jobs.customer_spend_segments(spark, sf001)
    jobs.order_cancellation_model(spark, sf001)
    assert len(seen) == 2 and not any("Join" in plan for plan in seen)
