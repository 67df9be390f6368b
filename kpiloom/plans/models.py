"""Model-based reports: recommendation propensity, respondent segments and
next-quarter forecasts. Training and scoring run as distributed Spark ML
pipelines or plain aggregations; nothing is collected to the driver except the
fitted model's few coefficients."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.plans import _inputs as I
from kpiloom.plans.satisfaction import SCORES
from kpiloom.session import work_dir

MISSING = [f"{s}_missing" for s in SCORES]
IMPUTED = [f"{s}_filled" for s in SCORES]


def _features(df: DataFrame) -> DataFrame:
    """Score columns plus one missing-value indicator per score."""
    return df.withColumns({m: F.col(s).isNull().cast("double") for s, m in zip(SCORES, MISSING)})


def recommend_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """Mean imputation of the six scores, missing flags, and a logistic regression."""
    return Pipeline(
        stages=[
            Imputer(inputCols=list(SCORES), outputCols=IMPUTED, strategy="mean"),
            VectorAssembler(inputCols=IMPUTED + MISSING, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )


def labelled_surveys(surveys: DataFrame) -> DataFrame:
    s = surveys.filter(F.col("survey_id").isNotNull() & F.col("would_recommend_flag").isNotNull())
    s = s.withColumn("label", F.col("would_recommend_flag").cast("double"))
    return _features(s).withColumn("_test", (F.col("survey_id").cast("bigint") % 5) == 0)


def train_recommend(surveys: DataFrame) -> PipelineModel:
    train = labelled_surveys(surveys).filter(~F.col("_test"))
    return recommend_pipeline().fit(train)


def score_recommend(model: PipelineModel, surveys: DataFrame) -> DataFrame:
    scored = model.transform(_features(surveys))
    return scored.withColumn("p_recommend", vector_to_array("probability")[1])


def predict_would_recommend(surveys: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on surveys whose id is not divisible by 5; score the held-out rest."""
    model = train_recommend(surveys)
    if model_path:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    test = labelled_surveys(surveys).filter(F.col("_test"))
    return score_recommend(model, test.drop(*MISSING)).select("survey_id", "would_recommend_flag", "p_recommend")


def satisfaction_segments(surveys: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of respondents by their six clamped scores (missing scores
    imputed with the mean), with each segment's size and average profile."""
    s = _features(surveys.filter(F.col("survey_id").isNotNull()))
    pipe = Pipeline(
        stages=[
            Imputer(inputCols=list(SCORES), outputCols=IMPUTED, strategy="mean"),
            VectorAssembler(inputCols=IMPUTED, outputCol="features"),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30),
        ]
    )
    assigned = pipe.fit(s).transform(s)
    profile = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_size"), *[F.avg(c).alias(f"segment_avg_{c}") for c in IMPUTED]
    )
    out = assigned.select("survey_id", "entity_id", "service_category", F.col("segment").cast("int"))
    return out.join(profile.withColumn("segment", F.col("segment").cast("int")), "segment")


def quarter_index(year, month):
    return year * 4 + F.floor((month - 1) / 3)


def quarter_label(index):
    return F.format_string("%d-Q%d", F.floor(index / 4).cast("int"), (index % 4 + 1).cast("int"))


def forecast_next_quarter(measurements: DataFrame) -> DataFrame:
    """Least-squares linear trend over each (entity, indicator) quarterly mean,
    extended one quarter past the last observed one. A single observed quarter
    forecasts its own mean. Every step is an aggregation; no series is gathered."""
    m = measurements.filter(
        F.col("entity_id").isNotNull() & F.col("indicator_id").isNotNull() & F.col("actual_value").isNotNull()
        & F.col("year").isNotNull()
    )
    q = m.groupBy("entity_id", "indicator_id", quarter_index(F.col("year"), F.col("month")).alias("q")).agg(
        F.avg("actual_value").alias("y")
    )
    s = q.groupBy("entity_id", "indicator_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("q").alias("q0"),
        F.max("q").alias("q_last"),
        F.avg("q").alias("mq"),
        F.avg("y").alias("my"),
        F.covar_pop("q", "y").alias("cov"),
        F.var_pop("q").alias("var"),
    )
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0))
    nxt = F.col("q_last") + 1
    return s.select(
        "entity_id",
        "indicator_id",
        F.col("n").alias("quarters_observed"),
        quarter_label(F.col("q_last")).alias("last_quarter"),
        quarter_label(nxt).alias("forecast_quarter"),
        slope.alias("trend_per_quarter"),
        (F.col("my") + slope * (nxt - F.col("mq"))).alias("forecast_actual"),
    )


def predict_would_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_would_recommend(I.surveys(spark, data_dir), f"{work_dir(spark, 'recommend_model')}/model")


def satisfaction_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_segments(I.surveys(spark, data_dir))


def forecast_indicator_actuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_next_quarter(I.measurements(spark, data_dir))
