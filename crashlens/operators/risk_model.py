"""Fatality risk model: the probability that a primary person is killed,
learned from person and vehicle attributes with Spark ML.

Training is distributed (logistic regression fitted with L-BFGS over
``treeAggregate``); the category vocabularies are learned by
``StringIndexer`` and one-hot encoded, so the feature vector is bounded by
the label vocabularies. The outcome columns and the death and injury
counters are never used as features: they record the outcome itself.

Rows are split into training and held-out parts by a hash of the person
key, so the split does not depend on partitioning and a person stays on
the same side across runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.versions import PERSON_KEY, UNIT_KEY, current_persons, current_units

PERSON_CATEGORIES = (
    "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_AIRBAG_ID", "DRVR_LIC_TYPE_ID",
)
VEHICLE_CATEGORIES = ("UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "FIN_RESP_TYPE_ID")
# Injury outcomes that say nothing about whether the person died.
UNKNOWN_OUTCOMES = ("UNKNOWN", "NA")


def features(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Current persons with their own current vehicle's attributes, the
    modelling columns and the outcome ``killed`` (NULL when unknown)."""
    p = current_persons(persons)
    u = current_units(units).select(*UNIT_KEY, *VEHICLE_CATEGORIES, "VEH_MOD_YEAR", "CRASH_TS")
    sev = F.col("PRSN_INJRY_SEV_ID")
    cats = [F.coalesce(F.col(c), F.lit("<missing>")).alias(c) for c in PERSON_CATEGORIES + VEHICLE_CATEGORIES]
    return p.join(u, list(UNIT_KEY), "left").select(
        *PERSON_KEY,
        *cats,
        F.coalesce(L.alcohol_result(), F.lit("<missing>")).alias("alcohol"),
        F.coalesce(F.col("PRSN_AGE") / 10.0, F.lit(0.0)).alias("age10"),
        F.col("PRSN_AGE").isNull().cast("double").alias("age_missing"),
        F.coalesce((F.year(L.utc_date("CRASH_TS")) - F.col("VEH_MOD_YEAR")) / 10.0, F.lit(0.0)).alias("vehicle_age10"),
        F.col("VEH_MOD_YEAR").isNull().cast("double").alias("vehicle_age_missing"),
        F.when(sev.isNull() | sev.isin(*UNKNOWN_OUTCOMES), None)
        .otherwise((sev == "KILLED").cast("double")).alias("killed"),
        (F.pmod(F.xxhash64(*PERSON_KEY), F.lit(10)) < 8).alias("in_training"),
    )


def _pipeline(categories: tuple[str, ...], numeric: tuple[str, ...], reg: float) -> Pipeline:
    idx = [f"{c}_idx" for c in categories]
    vec = [f"{c}_vec" for c in categories]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(categories), outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + list(numeric), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="killed", regParam=reg, maxIter=100),
    ])


CATEGORIES = PERSON_CATEGORIES + VEHICLE_CATEGORIES + ("alcohol",)
NUMERIC = ("age10", "age_missing", "vehicle_age10", "vehicle_age_missing")


def fit(frame: DataFrame, categories: tuple[str, ...] = CATEGORIES, numeric: tuple[str, ...] = NUMERIC,
        reg: float = 0.001) -> PipelineModel:
    """Fit on the training part of rows with a known outcome."""
    train = frame.where(F.col("in_training") & F.col("killed").isNotNull())
    return _pipeline(categories, numeric, reg).fit(train)


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Every row with its predicted probability of being killed."""
    scored = model.transform(frame)
    return scored.select(
        *PERSON_KEY,
        vector_to_array("probability")[1].alias("risk"),
        F.col("killed").cast("boolean").alias("killed"),
        "in_training",
    )


def held_out_auc(model: PipelineModel, frame: DataFrame) -> float:
    """Area under the ROC curve on held-out rows with a known outcome."""
    test = frame.where(~F.col("in_training") & F.col("killed").isNotNull())
    ev = BinaryClassificationEvaluator(labelCol="killed", rawPredictionCol="rawPrediction")
    return ev.evaluate(model.transform(test))


def quality(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row describing the model on these extracts: training and
    held-out rows with a known outcome, the share killed in each, and the
    held-out area under the ROC curve (0.5 is no better than chance)."""
    frame = features(persons, units).checkpoint()
    model = fit(frame)
    auc = held_out_auc(model, frame)
    known = frame.where(F.col("killed").isNotNull())
    return known.agg(
        F.count(F.when(F.col("in_training"), 1)).alias("training_rows"),
        F.count(F.when(~F.col("in_training"), 1)).alias("held_out_rows"),
        F.avg(F.when(F.col("in_training"), F.col("killed"))).alias("training_killed_share"),
        F.avg(F.when(~F.col("in_training"), F.col("killed"))).alias("held_out_killed_share"),
    ).withColumn("held_out_auc", F.lit(float(auc)))


def fatality_risk(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Fit the model on the extracts and score every current person."""
    frame = features(persons, units).checkpoint()
    return score(fit(frame), frame)
