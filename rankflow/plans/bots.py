"""Scoring every account's likelihood of being a bot.

Features come from the account profile and from its follow behaviour in
``follow_edges`` (volume, repetition, spread over days, load origins,
reciprocity).  A gradient-boosted tree model from Spark MLlib is trained on
the manually labelled accounts, except a held-out set (ids ending in 0 or 1)
kept for evaluation; the model is saved and every account is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.events import utc_day
from rankflow.sources import tables as S
from rankflow.workspace import new_job_dir

FEATURES = [
    "out_edges",
    "out_distinct",
    "out_repeat_share",
    "active_days",
    "follows_per_day",
    "api_share",
    "import_share",
    "in_edges",
    "in_distinct",
    "reciprocal_share",
    "verified",
    "active",
    "bio_length",
    "has_bio",
    "name_length",
    "handle_length",
    "handle_digits",
    "has_country",
    "account_age_days",
]


def held_out(account_id) -> F.Column:
    """Accounts kept out of training for evaluation: ids ending in digit 0 or 1."""
    return account_id.rlike("[01]$")


def account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per account (``account_id``, features..., ``is_bot``)."""
    edges = S.follow_edges(spark, tables_dir, "followed_at", "origin")
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    reverse = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    out_pairs = (
        pairs.join(reverse, ["src", "dst"], "left")
        .groupBy(F.col("src").alias("account_id"))
        .agg(
            F.count(F.lit(1)).alias("out_distinct"),
            (F.count("back") / F.count(F.lit(1))).alias("reciprocal_share"),
        )
    )
    out_rows = edges.groupBy(F.col("src").alias("account_id")).agg(
        F.count(F.lit(1)).alias("out_edges"),
        F.count_distinct(utc_day(F.col("followed_at"))).alias("active_days"),
        F.avg((F.col("origin") == "api").cast("double")).alias("api_share"),
        F.avg((F.col("origin") == "import").cast("double")).alias("import_share"),
        F.min("followed_at").alias("first_follow"),
    )
    in_rows = pairs.groupBy(F.col("dst").alias("account_id")).agg(
        F.sum("n").alias("in_edges"), F.count(F.lit(1)).alias("in_distinct")
    )
    accounts = S.accounts(spark, tables_dir)
    joined = accounts.join(out_rows, "account_id", "left").join(out_pairs, "account_id", "left").join(in_rows, "account_id", "left")
    zero = F.lit(0.0)
    return joined.select(
        "account_id",
        F.coalesce(F.col("out_edges").cast("double"), zero).alias("out_edges"),
        F.coalesce(F.col("out_distinct").cast("double"), zero).alias("out_distinct"),
        F.coalesce(1 - F.col("out_distinct") / F.col("out_edges"), zero).alias("out_repeat_share"),
        F.coalesce(F.col("active_days").cast("double"), zero).alias("active_days"),
        F.coalesce(F.col("out_edges") / F.greatest(F.col("active_days"), F.lit(1)), zero).alias("follows_per_day"),
        F.coalesce("api_share", zero).alias("api_share"),
        F.coalesce("import_share", zero).alias("import_share"),
        F.coalesce(F.col("in_edges").cast("double"), zero).alias("in_edges"),
        F.coalesce(F.col("in_distinct").cast("double"), zero).alias("in_distinct"),
        F.coalesce("reciprocal_share", zero).alias("reciprocal_share"),
        F.coalesce(F.col("verified").cast("double"), zero).alias("verified"),
        (F.lower(F.trim("status")) == "active").cast("double").alias("active"),
        F.coalesce(F.length("bio").cast("double"), zero).alias("bio_length"),
        F.col("bio").isNotNull().cast("double").alias("has_bio"),
        F.coalesce(F.length("display_name").cast("double"), zero).alias("name_length"),
        F.coalesce(F.length("handle").cast("double"), zero).alias("handle_length"),
        F.coalesce(F.length(F.regexp_replace("handle", "[^0-9]", "")).cast("double"), zero).alias("handle_digits"),
        F.col("country").isNotNull().cast("double").alias("has_country"),
        F.coalesce(
            (F.unix_seconds("first_follow") - F.unix_seconds("created_at")) / F.lit(86400.0), F.lit(-1.0)
        ).alias("account_age_days"),
        "is_bot",
    )


def train(features: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the scoring pipeline on labelled, non-held-out accounts."""
    training = features.where(F.col("is_bot").isNotNull() & ~held_out(F.col("account_id"))).withColumn(
        "label", F.col("is_bot").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
        ]
    )
    return pipeline.fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(account_id, bot_score)`` with the model's bot probability."""
    scored = model.transform(features)
    return scored.select("account_id", vector_to_array("probability").getItem(1).alias("bot_score"))


def held_out_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on the labelled held-out accounts."""
    test = features.where(F.col("is_bot").isNotNull() & held_out(F.col("account_id"))).withColumn(
        "label", F.col("is_bot").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def bot_account_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, save the model to ``<out>/model`` and write ``<out>/scores``."""
    out = (out_dir or new_job_dir(spark, "bot_account_classifier")).rstrip("/")
    features = account_features(spark, tables_dir).persist()
    model = train(features)
    model.write().overwrite().save(f"{out}/model")
    score(model, features).write.mode("overwrite").parquet(f"{out}/scores")
    features.unpersist()
    return spark.read.parquet(f"{out}/scores")
