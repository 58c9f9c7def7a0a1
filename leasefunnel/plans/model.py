"""Chance that a deal is won, learned from its lead's profile and its team.

A logistic regression over one-hot encoded lead codes and deal team (NULL is
a category of its own) is trained on the closed deals outside the holdout
(``deal_id % 5 != 0``) and scores the closed deals inside it.  Training and
scoring run as Spark ML stages over the distributed deals.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.operators.location import LEAD_CODE_COLUMNS
from leasefunnel.plans.reports import deal_outcomes
from leasefunnel.session import tune_session
from leasefunnel.sources.snapshot import Snapshot, load_snapshot

log = logging.getLogger(__name__)

FEATURES = (*LEAD_CODE_COLUMNS, "group_id")
MISSING = "∅"
HOLDOUT_MODULUS = 5


def labelled_deals(s: Snapshot) -> DataFrame:
    """Closed deals with ``label`` (1 win, 0 lose) and their categorical features as strings."""
    outcomes = deal_outcomes(s).where(F.col("close_status").isin("win", "lose"))
    lead = s.lead.select(F.col("id").alias("l_id"), *LEAD_CODE_COLUMNS)
    deal = s.deal.select(F.col("id").alias("d_id"), "group_id")
    rows = outcomes.join(lead, F.col("lead_id") == F.col("l_id")).join(deal, F.col("deal_id") == F.col("d_id"))
    return rows.select(
        "deal_id",
        (F.col("close_status") == "win").cast("int").alias("label"),
        # Values are prefixed so that an empty string is a category name too.
        *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(MISSING)).alias(c) for c in FEATURES],
    )


def outcome_pipeline(reg_param: float = 0.05) -> Pipeline:
    indexed = [f"{c}_ix" for c in FEATURES]
    encoded = [f"{c}_oh" for c in FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(FEATURES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0),
        ]
    )


def score_holdout(s: Snapshot) -> DataFrame:
    """Train outside the holdout and return ``deal_id``, ``label``, ``win_probability`` for holdout deals."""
    deals = labelled_deals(s)
    in_holdout = F.col("deal_id") % HOLDOUT_MODULUS == 0
    train = deals.where(~in_holdout).withColumn("label", F.col("label").cast("double"))
    model = outcome_pipeline().fit(train)
    scored = model.transform(deals.where(in_holdout))
    return scored.select(
        "deal_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("win_probability")
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``win_probability`` against ``label``."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="win_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored.withColumn("label", F.col("label").cast("double")))


def run_deal_outcome_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score held-out closed deals with a model trained on the others; logs the holdout AUC."""
    scored = score_holdout(load_snapshot(tune_session(spark), source_dir))
    log.info("deal outcome model holdout AUC %.4f", holdout_auc(scored))
    return scored


def outcome_model_quality(scored: DataFrame) -> DataFrame:
    """One row: scored deals, holdout AUC, mean predicted win probability and observed win rate."""
    auc = holdout_auc(scored)
    return scored.agg(
        F.count(F.lit(1)).alias("scored_deals"),
        F.lit(auc).alias("holdout_auc"),
        F.avg("win_probability").alias("mean_win_probability"),
        F.avg("label").alias("win_rate"),
    )


def run_deal_outcome_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout quality of the deal outcome model: AUC and calibration over the scored deals."""
    return outcome_model_quality(score_holdout(load_snapshot(tune_session(spark), source_dir)))
