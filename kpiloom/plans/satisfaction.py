"""Beneficiary-satisfaction analytics over clean survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions.standardize import strip_white
from kpiloom.plans import _inputs as I

SCORES = (
    "overall_satisfaction_score",
    "service_quality_score",
    "ease_of_access_score",
    "response_time_score",
    "communication_score",
    "digital_experience_score",
)

# Response channels reported as their own column, with the channel text they count.
CHANNELS = (
    ("web", "web"),
    ("mobile_app", "mobile app"),
    ("phone", "phone"),
    ("kiosk", "kiosk"),
    ("email", "email"),
    ("in_person", "in person"),
)


def satisfaction_entity_month(surveys: DataFrame) -> DataFrame:
    names = ("avg_overall", "avg_service_quality", "avg_ease_of_access", "avg_response_time", "avg_communication",
             "avg_digital_experience")
    return surveys.groupBy("entity_id", "yyyymm").agg(
        F.count(F.lit(1)).alias("responses"), *[F.avg(s).alias(n) for s, n in zip(SCORES, names)]
    )


def recommend_rate_service(surveys: DataFrame) -> DataFrame:
    s = surveys.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    quarter = F.format_string("%d-Q%d", F.col("year"), F.floor((F.col("month") + 2) / 3).cast("int"))
    flag = F.col("would_recommend_flag")
    out = s.groupBy("service_category", quarter.alias("quarter")).agg(
        F.count(flag).alias("answered"),
        F.count_if(flag).alias("yes"),
        F.count_if(~flag).alias("no"),
        F.count_if(flag.isNull()).alias("unanswered"),
    )
    return out.withColumn("recommend_rate", F.when(F.col("answered") > 0, F.col("yes") / F.col("answered")))


def score_histogram(surveys: DataFrame) -> DataFrame:
    s = surveys.filter(F.col("entity_id").isNotNull() & F.col("overall_satisfaction_score").isNotNull())
    binned = s.groupBy("entity_id", F.floor("overall_satisfaction_score").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("responses")
    )
    w = Window.partitionBy("entity_id")
    return binned.withColumn("share", F.col("responses") / F.sum("responses").over(w))


def channel_pivot(surveys: DataFrame) -> DataFrame:
    s = surveys.filter(F.col("yyyymm").isNotNull())
    channel = F.lower(strip_white("response_channel"))
    known = [text for _, text in CHANNELS]
    counts = [F.count_if(channel == text).alias(name) for name, text in CHANNELS]
    other = F.count_if(channel.isNull() | ~channel.isin(*known)).alias("other")
    return s.groupBy("yyyymm").agg(*counts, other, F.count(F.lit(1)).alias("total"))


def comment_terms(surveys: DataFrame, k: int = 20) -> DataFrame:
    """Top-k words per service category by the number of comments containing them.

    Each comment contributes its words twice to one aggregation: every occurrence
    (for ``occurrences``) and each distinct word once (for ``comments``); partial
    aggregation collapses them before the shuffle. The ranking window then holds
    one row per distinct term of a category, ties kept.
    """
    s = surveys.filter(F.col("additional_comments").isNotNull())
    words = F.transform(F.regexp_extract_all("additional_comments", F.lit(r"[\p{L}\p{N}]+"), 0), lambda w: F.lower(w))
    words = F.filter(words, lambda w: F.length(w) >= 3)
    s = s.select("service_category", words.alias("_w"))
    tagged = F.concat(
        F.transform("_w", lambda w: F.struct(w.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("_w"), lambda w: F.struct(w.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))),
    )
    pairs = s.select("service_category", F.explode(tagged).alias("t")).select("service_category", "t.*")
    per_term = pairs.groupBy("service_category", "term").agg(
        F.sum("doc").cast("bigint").alias("comments"), F.sum("occ").cast("bigint").alias("occurrences")
    )
    w = Window.partitionBy("service_category").orderBy(F.col("comments").desc())
    ranked = per_term.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    return ranked.select("service_category", "term", "comments", "occurrences", F.col("rank").cast("int"))


def approx_distinct_beneficiaries(surveys: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate per (entity_id, yyyymm), capped by the exact response count.

    A DataSketches HLL sketch keeps a list of hashed ids while a group is small,
    so small groups are counted exactly; large ones use lg_k=14 registers
    (about 0.8% standard error) and merge across tasks without a second pass.
    """
    s = surveys.filter(
        F.col("entity_id").isNotNull() & F.col("yyyymm").isNotNull() & F.col("beneficiary_id").isNotNull()
    )
    out = s.groupBy("entity_id", "yyyymm").agg(
        F.count(F.lit(1)).alias("responses"), F.hll_sketch_agg("beneficiary_id", lg_k).alias("_sketch")
    )
    est = F.hll_sketch_estimate("_sketch")
    return out.select("entity_id", "yyyymm", "responses", F.least(est, F.col("responses")).alias("beneficiaries"))


def approx_score_quantiles(surveys: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = surveys.filter(
        F.col("entity_id").isNotNull() & F.col("year").isNotNull() & F.col("overall_satisfaction_score").isNotNull()
    )
    out = s.groupBy("entity_id", "year").agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx("overall_satisfaction_score", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("entity_id", "year", "responses", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def survey_drivers(surveys: DataFrame) -> DataFrame:
    """Pearson correlation of each clamped score with the recommend flag (1/0),
    per service category, from one pass of sums (partial aggregation). Scores that a
    category never gave stay, with n = 0 and no correlation."""
    s = surveys.filter(F.col("would_recommend_flag").isNotNull()).withColumn(
        "_y", F.col("would_recommend_flag").cast("double")
    )
    long = s.select(
        "service_category",
        "_y",
        F.explode(F.array(*[F.struct(F.lit(c).alias("score_name"), F.col(c).alias("x")) for c in SCORES])).alias("p"),
    ).select("service_category", "_y", "p.score_name", "p.x")
    long = long.withColumn("_y", F.when(F.col("x").isNotNull(), F.col("_y")))
    agg = long.groupBy("service_category", "score_name").agg(
        F.count("x").alias("n"),
        F.covar_pop("x", "_y").alias("_cov"),
        (F.stddev_pop("x") * F.stddev_pop("_y")).alias("_sd"),
    )
    # zero variance on either side leaves the correlation undefined (NULL)
    corr = F.when((F.col("n") >= 2) & (F.col("_sd") > 0), F.try_divide(F.col("_cov"), F.col("_sd")))
    return agg.select("service_category", "score_name", "n", corr.alias("correlation"))


# Jobs over the raw tables of a data folder.


def satisfaction_entity_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_entity_month(I.surveys(spark, data_dir))


def recommend_rate_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_rate_service(I.surveys(spark, data_dir))


def satisfaction_score_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_histogram(I.surveys(spark, data_dir))


def survey_channel_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_pivot(I.surveys(spark, data_dir))


def comment_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_terms(I.surveys(spark, data_dir))


def approx_distinct_beneficiaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_beneficiaries(I.surveys(spark, data_dir))


def approx_score_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_score_quantiles(I.surveys(spark, data_dir))


def survey_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_drivers(I.surveys(spark, data_dir))
