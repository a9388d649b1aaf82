"""Demand labels and a forecast model over the canton-by-day panel.

``high_demand_label`` marks a canton-day whose volume 3 and 7 days later
exceeds the 90th percentile of that canton and weekday, learned only from
days up to a cut-off, so days after it never move a threshold (no leakage).
``demand_forecast`` trains a logistic regression (Spark ML) on panel features
up to the cut-off and scores the later days; both steps are distributed Spark
jobs over the panel, whose size is cantons x days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import iso_weekday
from tidemark.operators.series import lag_columns
from tidemark.plans.incident_jobs import IncidentBuild

CUTOFF = dt.date(2025, 6, 30)
HORIZONS = (3, 7)


def weekday_thresholds(panel: DataFrame, cutoff: dt.date, q: float = 0.9) -> DataFrame:
    """Per (canton, weekday): the q-th percentile of daily volume over days up
    to ``cutoff``, interpolated linearly between closest ranks. Each group is
    bounded by the number of days, not by the event volume."""
    training = panel.where(F.col("fecha") <= F.lit(cutoff))
    return training.groupBy("canton_codigo", "dia_semana").agg(
        F.percentile(F.col("n_emergencias").cast("double"), q).alias("umbral"))


def high_demand_label(panel: DataFrame, cutoff: dt.date = CUTOFF, horizons=HORIZONS) -> DataFrame:
    thresholds = weekday_thresholds(panel, cutoff)
    out = panel.select("canton_codigo", "fecha", *[f"n_t_mas_{h}" for h in horizons])
    for h in horizons:
        t = thresholds.select("canton_codigo", F.col("dia_semana").alias(f"_dow_{h}"),
                              F.col("umbral").alias(f"umbral_{h}"))
        out = out.withColumn(f"_dow_{h}", iso_weekday(F.date_add("fecha", h))).join(
            t, ["canton_codigo", f"_dow_{h}"], "left")
        lead, thr = F.col(f"n_t_mas_{h}"), F.col(f"umbral_{h}")
        out = out.withColumn(f"y_{h}", F.when(lead.isNotNull() & thr.isNotNull(), (lead > thr).cast("int")))
    cols = ["canton_codigo", "fecha"]
    for h in horizons:
        cols += [f"umbral_{h}", f"y_{h}"]
    return out.select(*cols)


TRAINING_COLUMNS = [
    "canton_codigo", "fecha", "split", "dia_semana", "mes", "es_fin_de_semana", "es_feriado", "es_vispera_feriado", "es_post_feriado",
    "n_emergencias", "n_lag_1", "n_lag_7", "n_lag_14", "n_lag_28", "n_media_7d", "n_media_28d", "y_3", "y_7"]


def last_training_day(cutoff: dt.date, horizons=HORIZONS) -> dt.date:
    """The last day whose labels look no further than ``cutoff``."""
    return cutoff - dt.timedelta(days=max(horizons))


def demand_training_set(panel: DataFrame, cutoff: dt.date = CUTOFF, horizons=HORIZONS) -> DataFrame:
    """Past-only features and labels, split by time into ``train``, ``test`` and ``score`` (days whose outcome is not known yet).

    The days between the last training day and the cut-off belong to no split,
    as their labels look past it. Undelimited zones and days without a full
    history are left out, and so are training days of badly covered months.
    """
    day, outcome = F.col("fecha"), F.col(f"n_t_mas_{max(horizons)}")
    split = (F.when(day <= F.lit(last_training_day(cutoff, horizons)), F.when(~F.col("mes_cobertura_sospechosa"), "train"))
             .when(day > F.lit(cutoff), F.when(outcome.isNotNull(), "test").otherwise("score")))
    labels = high_demand_label(panel, cutoff, horizons).select("canton_codigo", "fecha", *[f"y_{h}" for h in horizons])
    usable = panel.withColumn("split", split).where(
        "split is not null and not es_zona_no_delimitada and n_lag_28 is not null and n_media_28d is not null")
    return usable.join(labels, ["canton_codigo", "fecha"]).select(*TRAINING_COLUMNS)


FEATURES = ["n_emergencias", "n_lag_1", "n_lag_7", "n_lag_14", "n_lag_28", "n_media_7d", "n_media_28d",
            "dia_semana", "mes", "f_feriado", "f_fin_de_semana", "f_vispera", "f_post", "tasa_100k"]


def feature_frame(panel: DataFrame, labels: DataFrame) -> DataFrame:
    df = panel.join(labels, ["canton_codigo", "fecha"], "inner")
    df = df.select(
        "*",
        F.col("es_feriado").cast("double").alias("f_feriado"),
        F.col("es_fin_de_semana").cast("double").alias("f_fin_de_semana"),
        F.col("es_vispera_feriado").cast("double").alias("f_vispera"),
        F.col("es_post_feriado").cast("double").alias("f_post"),
    )
    return df.fillna(0.0, [c for c in FEATURES if c not in ("dia_semana", "mes")])


def demand_forecast(panel: DataFrame, cutoff: dt.date = CUTOFF, horizons=HORIZONS) -> DataFrame:
    """Train on days whose labels are known by ``cutoff``; score every later day.

    Returns (canton_codigo, fecha, horizon, probability, predicted, actual).
    """
    labels = high_demand_label(panel, cutoff, horizons)
    data = feature_frame(panel, labels)
    scored = []
    for h in horizons:
        label = f"y_{h}"
        train = data.where((F.col("fecha") <= F.lit(last_training_day(cutoff, horizons))) & F.col(label).isNotNull()).withColumn(
            "label", F.col(label).cast("double"))
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0),
        ]).fit(train)
        recent = data.where(F.col("fecha") > F.lit(cutoff))
        scored.append(model.transform(recent).select(
            "canton_codigo", "fecha", F.lit(h).alias("horizon"),
            vector_to_array("probability")[1].alias("probability"),
            F.col("prediction").cast("int").alias("predicted"), F.col(label).alias("actual")))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Held-out accuracy and base rate per horizon, over days with a known label."""
    known = scored.where(F.col("actual").isNotNull())
    return known.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg(F.col("actual").cast("double")).alias("positive_rate"))


def monthly_thresholds(panel: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Per test month, canton and weekday: the 90th percentile of daily volume over all days before the month.

    Equal volumes are counted first, and each count serves every later month.
    Nine tenths of a rank step leave whole tenths, so ``tenths`` is exact.
    """
    volumes = panel.groupBy("canton_codigo", "dia_semana", F.trunc("fecha", "month").alias("month"), "n_emergencias").agg(
        F.count(F.lit(1)).alias("days"))
    start = F.greatest(F.add_months("month", 1), F.lit(first_month))
    later = F.when(start <= F.lit(last_month), F.sequence(start, F.lit(last_month), F.expr("interval 1 month")))
    return volumes.withColumn("test_month", F.explode(later)).groupBy("test_month", "canton_codigo", "dia_semana").agg(
        F.round(F.percentile(F.col("n_emergencias").cast("double"), 0.9, F.col("days")) * 10).cast("long").alias("tenths"))


def high_demand_backtest(panel: DataFrame, horizons=HORIZONS, min_history: int = 365) -> DataFrame:
    """How well "as last week" predicts high demand, per month and horizon: the bar for a trained forecast.

    A month is tested once ``min_history`` days lie before it, against
    thresholds learned from those days alone. Horizons reach up to 7 days.
    """
    first_day, last_day = panel.agg(F.min("fecha"), F.max("fecha")).first()
    enough = (first_day or dt.date.max - dt.timedelta(min_history + 31)) + dt.timedelta(min_history)
    first_month = enough if enough.day == 1 else (enough.replace(day=1) + dt.timedelta(31)).replace(day=1)
    thresholds = monthly_thresholds(panel, first_month, (last_day or first_month).replace(day=1))
    week_ago = lag_columns("n_emergencias", "canton_codigo", "fecha", [7 - h for h in horizons], "_back_")
    days = panel.select("canton_codigo", "fecha", F.trunc("fecha", "month").alias("test_month"),
                        *[f"n_t_mas_{h}" for h in horizons], *week_ago).where(F.col("test_month") >= F.lit(first_month))
    cases = days.select("canton_codigo", "test_month", F.explode(F.array(*[F.struct(
        F.lit(h).alias("horizon_days"), iso_weekday(F.date_add("fecha", h)).alias("dia_semana"),
        F.col(f"n_t_mas_{h}").alias("volume"), F.col(f"_back_{7 - h}").alias("week_before")) for h in horizons])).alias("case"))
    cases = cases.select("canton_codigo", "test_month", "case.*").where("volume is not null")
    judged = cases.join(thresholds, ["test_month", "canton_codigo", "dia_semana"], "left")
    positive, predicted = (F.col(c) * 10 > F.col("tenths") for c in ("volume", "week_before"))
    counts = judged.groupBy("test_month", "horizon_days").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(positive).alias("positives"), F.count_if(predicted).alias("predicted"),
        F.count_if(positive & predicted).alias("hits"))
    return counts.withColumns({"precision": F.try_divide(F.col("hits").cast("double"), "predicted"),
                               "recall": F.try_divide(F.col("hits").cast("double"), "positives")})


def high_demand_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_demand_backtest(IncidentBuild(spark, tables_dir).panel)


def high_demand_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_demand_label(IncidentBuild(spark, tables_dir).panel)


def demand_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_training_set(IncidentBuild(spark, tables_dir).panel)


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast(IncidentBuild(spark, tables_dir).panel)
