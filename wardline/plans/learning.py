"""Learned scores with Spark ML: encounter duration, admission chance and
procedure risk from its name.

Features are built with DataFrame expressions and per-encounter aggregates;
models train with Spark ML's distributed estimators on the training split
only (ids not divisible by 5) and score every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, OneHotEncoder, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.blocks import distinct_procedure_rows
from wardline.session import scratch_root

#: Encounters in one partition of the features, at about a kilobyte each while trees are fitted.
PARTITION_ROWS = 100_000


def held_out(id_col: str) -> F.Column:
    """Rows kept out of training: id divisible by 5."""
    return (F.col(id_col) % 5) == 0


def encounter_features(encounter: DataFrame, procedure_rows: DataFrame, med_procedure: DataFrame) -> DataFrame:
    """Per-encounter features: unit, arrival calendar and procedure mix.

    Never uses duration, admission or discharge.
    """
    risk = F.when(F.col("risk") == "HIGH", 3).when(F.col("risk") == "MEDIUM", 2).otherwise(1)
    rows = distinct_procedure_rows(procedure_rows).join(
        med_procedure.select("procedure_id", F.col("typical_min").alias("__typ"), risk.alias("__risk")),
        "procedure_id", "left")
    per_enc = rows.groupBy("encounter_id").agg(
        F.count_distinct("procedure_id").alias("f_n_proc"),
        F.coalesce(F.sum("__typ"), F.lit(0)).cast("double").alias("f_typical_sum"),
        F.coalesce(F.max("__typ"), F.lit(0)).cast("double").alias("f_typical_max"),
        F.coalesce(F.max("__risk"), F.lit(0)).cast("double").alias("f_max_risk"),
        F.count_if(F.col("__risk") == 3).cast("double").alias("f_n_high"),
        F.coalesce(F.sum("actual_min"), F.lit(0)).cast("double").alias("f_actual_sum"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("f_qty"))
    e = encounter.join(per_enc, "encounter_id", "left").na.fill(0.0, [
        "f_n_proc", "f_typical_sum", "f_typical_max", "f_max_risk", "f_n_high", "f_actual_sum", "f_qty"])
    return e.select("*", F.hour("arrived_at").cast("double").alias("f_hour"),
                    F.dayofweek("arrived_at").cast("double").alias("f_dow"),
                    F.month("arrived_at").cast("double").alias("f_month"),
                    F.coalesce(F.col("unit_id"), F.lit(0)).cast("double").alias("f_unit"))


def _materialized_features(encounter: DataFrame, procedure_rows: DataFrame, med_procedure: DataFrame) -> DataFrame:
    """Features checkpointed once: fitting makes several passes and scoring one
    more, and none of them should redo the per-encounter joins.

    Fitting keeps each partition's rows in a form many times larger than what was
    shuffled, so large tables are dealt by row count and not by shuffled bytes.
    """
    spark = encounter.sparkSession
    scratch_root(spark)
    feats = encounter_features(encounter, procedure_rows, med_procedure)
    feats = feats.select("encounter_id", "duration_min", "admitted_at", *[c for c in feats.columns if c.startswith("f_")])
    parts = -(-encounter.count() // PARTITION_ROWS)
    if parts > 1:
        feats = feats.repartition(max(parts, spark.sparkContext.defaultParallelism), "encounter_id")
    return feats.checkpoint(eager=True)


_NUMERIC = ["f_n_proc", "f_typical_sum", "f_typical_max", "f_max_risk", "f_n_high", "f_actual_sum", "f_qty",
            "f_hour", "f_dow", "f_month"]


def _assembler_stages():
    onehot = OneHotEncoder(inputCols=["f_unit", "f_hour", "f_dow"], outputCols=["v_unit", "v_hour", "v_dow"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["v_unit", "v_hour", "v_dow"] + _NUMERIC, outputCol="features")
    return [onehot, assemble]


def duration_prediction(encounter: DataFrame, procedure_rows: DataFrame, med_procedure: DataFrame) -> DataFrame:
    """Predicted encounter duration (minutes, > 0) for every encounter.

    Gradient-boosted trees fitted to the logarithm of the duration, trained on
    labelled encounters outside the held-out set. Durations are right-skewed,
    so the back-transformed prediction sits near the conditional median, which
    is what a small mean absolute error asks for.
    """
    feats = _materialized_features(encounter, procedure_rows, med_procedure)
    labelled = feats.where(F.col("duration_min").isNotNull() & (F.col("duration_min") > 0))
    train = labelled.where(~held_out("encounter_id")).withColumn("label", F.log(F.col("duration_min")))
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="squared", maxIter=20, maxDepth=5,
                       stepSize=0.2, seed=11)
    model = Pipeline(stages=_assembler_stages() + [gbt]).fit(train)
    scored = model.transform(feats)
    return scored.select("encounter_id", F.exp(F.col("prediction")).alias("predicted_min"))


def admission_prediction(encounter: DataFrame, procedure_rows: DataFrame, med_procedure: DataFrame) -> DataFrame:
    """Chance in [0, 1] that an encounter leads to admission, for every encounter.

    Logistic regression on unit, hour, weekday and procedure-mix features,
    trained outside the held-out set; admission and discharge times are only
    used as the training label.
    """
    feats = _materialized_features(encounter, procedure_rows, med_procedure)
    train = feats.where(~held_out("encounter_id")).withColumn(
        "label", F.col("admitted_at").isNotNull().cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.001)
    model = Pipeline(stages=_assembler_stages() + [lr]).fit(train)
    scored = model.transform(feats)
    return scored.select("encounter_id", vector_to_array("probability")[1].alias("p_admit"))


RISK_LABELS = ["LOW", "MEDIUM", "HIGH"]


def procedure_risk_classifier(med_procedure: DataFrame) -> DataFrame:
    """Predicted risk level of every catalog procedure from its name only.

    Names are lower-cased and trimmed; features are hashed word tokens and
    character trigrams weighted by IDF; a multinomial logistic regression is
    trained on procedures whose id is not divisible by 5.
    """
    base = med_procedure.select("procedure_id", F.lower(F.trim("name")).alias("text"), "risk")
    base = base.withColumn("label", F.array_position(F.array(*[F.lit(x) for x in RISK_LABELS]), F.col("risk"))
                           .cast("double") - 1.0)
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+")
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=1 << 12)
    tf_c = HashingTF(inputCol="trigrams", outputCol="tf_c", numFeatures=1 << 12)
    assemble = VectorAssembler(inputCols=["tf_w", "tf_c"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=30,
                            regParam=0.01)
    train = base.where(~held_out("procedure_id") & (F.col("label") >= 0))
    model = Pipeline(stages=[words, chars, trigrams, tf_w, tf_c, assemble, idf, lr]).fit(train)
    scored = model.transform(base)
    labels = F.array(*[F.lit(x) for x in RISK_LABELS])
    return scored.select("procedure_id", F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_risk"))
