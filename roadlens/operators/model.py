"""Fatality risk: the chance that a person in a crash is killed, learned from unit, person and
charge attributes with Spark ML logistic regression.

Each (crash, unit, person) key of the unit-person join is one example.  Its label is whether any
of its joined rows records the person as killed.  Injury severity and the death and injury counts
are outcomes, not causes, so they never enter the features.  Training and scoring are
distributed: categorical columns are indexed and one-hot encoded (the vector width is the number
of distinct labels), and the optimiser aggregates gradients across partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.functions import predicates as P
from roadlens.sources.tables import PERSON_KEY, UNIT_KEY

# Attributes used as categories: the unit's kind, damage and flags, the person's role and
# protection.  Outcome columns (injury severity, death and injury counts) are deliberately absent.
UNIT_CATEGORIES = ("veh_body_styl_id", "veh_hnr_fl", "veh_dmag_scl_1_id", "veh_dmag_scl_2_id",
                   "unit_desc_id")
PERSON_CATEGORIES = ("prsn_type_id", "prsn_occpnt_pos_id", "prsn_airbag_id", "prsn_helmet_id",
                     "prsn_alc_rslt_id", "prsn_gndr_id", "drvr_lic_type_id")
CATEGORIES = UNIT_CATEGORIES + PERSON_CATEGORIES
NUMERIC = ("age", "age_known", "age_70_plus", "alcohol", "n_charges", "speed_charge")
OUTCOME_COLUMNS = ("prsn_injry_sev_id", "death_cnt", "tot_injry_cnt")


def person_examples(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per distinct (crash, unit, person) key of the unit-person join, with features
    and the label ``killed`` (1.0 or 0.0).

    Repeated rows of a key collapse by taking the smallest value of each attribute, which is
    deterministic.  Units, persons and charges are each reduced to one row per key before they are
    joined, so a crash number shared by very many person rows is summed up map-side.
    """
    per_charge = (charges.groupBy(*PERSON_KEY)
                  .agg(F.count(F.lit(1)).alias("n_charges"),
                       F.max(F.coalesce(P.mentions("charge"), F.lit(False)).cast("int"))
                       .alias("speed_charge")))
    u = units.groupBy(*UNIT_KEY).agg(
        *[F.min(c).alias(c) for c in UNIT_CATEGORIES],
        F.max(F.coalesce(P.has_alcohol_factor().cast("int"), F.lit(0))).alias("alcohol"))
    killed = F.coalesce((F.col("prsn_injry_sev_id") == L.KILLED).cast("int"), F.lit(0))
    p = persons.groupBy(*PERSON_KEY).agg(
        *[F.min(c).alias(c) for c in PERSON_CATEGORIES], F.min("prsn_age").alias("prsn_age"),
        F.max(killed).cast("double").alias("killed"))
    per_key = u.join(p, on=list(UNIT_KEY), how="inner")
    with_charges = per_key.join(per_charge, on=list(PERSON_KEY), how="left")
    age_ok = F.col("prsn_age").isNotNull() & F.col("prsn_age").between(0, 120)
    return with_charges.select(
        *PERSON_KEY, *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORIES],
        F.when(age_ok, F.col("prsn_age")).otherwise(F.lit(40)).cast("double").alias("age"),
        age_ok.cast("double").alias("age_known"),
        (age_ok & (F.col("prsn_age") >= 70)).cast("double").alias("age_70_plus"),
        F.col("alcohol").cast("double").alias("alcohol"),
        F.coalesce("n_charges", F.lit(0)).cast("double").alias("n_charges"),
        F.coalesce("speed_charge", F.lit(0)).cast("double").alias("speed_charge"),
        "killed")


def fatality_pipeline(reg_param: float = 0.001, max_iter: int = 100) -> Pipeline:
    """Index and one-hot encode categories, assemble features, fit logistic regression."""
    indexed = [f"{c}__idx" for c in CATEGORIES]
    encoded = [f"{c}__vec" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(NUMERIC), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="killed", regParam=reg_param,
                           maxIter=max_iter),
    ])


def fit_fatality_model(examples: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    return fatality_pipeline(reg_param).fit(examples)


def score_persons(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``score``: the model's probability that the person was killed."""
    scored = model.transform(examples)
    return scored.select(*PERSON_KEY, vector_to_array("probability")[1].alias("score"))


def fatality_risk_scores(units: DataFrame, persons: DataFrame, charges: DataFrame,
                         model_path: str | None = None) -> DataFrame:
    """Fit the model on every person of the unit-person join, store it at ``model_path`` (when
    given; the folder must not exist yet) for scoring new persons, and score every person."""
    examples = person_examples(units, persons, charges).persist()
    model = fit_fatality_model(examples)
    if model_path:
        model.write().save(model_path)
    return score_persons(model, examples)
