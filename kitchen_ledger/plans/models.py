"""Learned estimates: course fill and certificate completion.

Features are built with DataFrame joins and aggregates; the models are
Spark ML estimators, trained on executors.  Rows are split into training
and held-out parts by a hash of their key, so the split does not depend on
partitioning and every row gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Dataset = dict[str, DataFrame]

HELD_OUT_SHARE = 0.2


def held_out(key: Column, seed: int = 17) -> Column:
    """True for about one row in five, by a hash of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1000)) < int(HELD_OUT_SHARE * 1000)


def course_fill_features(ds: Dataset) -> DataFrame:
    studios = ds["studios"].select("place_id", "capacity")
    return ds["courses"].join(studios, "place_id", "left").select(
        "course_id",
        F.col("type_id").cast("string").alias("type_key"),
        F.coalesce(F.col("capacity"), F.lit(0)).cast("double").alias("capacity"),
        F.col("place_id").isNotNull().cast("double").alias("placed"),
        F.log1p(F.col("course_cost").cast("double")).alias("log_cost"),
        F.month("course_start_date").cast("double").alias("start_month"),
        F.col("number_of_members").cast("double").alias("label"),
    )


def predict_course_fill(ds: Dataset, seed: int = 17) -> DataFrame:
    """Predicted stored member count of every course.

    A ridge-regularised linear regression on course type (one-hot),
    studio capacity (0 when unplaced), placement, log cost and start month
    (one-hot), trained on the rows not held out.  The penalty keeps the
    model near the mean where the features carry no signal.  Returns ``course_id, number_of_members, predicted_members,
    held_out``.
    """
    rows = course_fill_features(ds).withColumn("held_out", held_out(F.col("course_id"), seed))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="type_key", outputCol="type_index", handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["type_index", "start_month"],
                outputCols=["type_vec", "month_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=["type_vec", "capacity", "placed", "log_cost", "month_vec"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", regParam=1.0, maxIter=50),
        ]
    )
    model = pipeline.fit(rows.where(~F.col("held_out")))
    return model.transform(rows).select(
        "course_id",
        F.col("label").cast("int").alias("number_of_members"),
        F.col("prediction").alias("predicted_members"),
        "held_out",
    )


def completion_features(ds: Dataset) -> DataFrame:
    """One row per enrolment with its label and learner-history features.

    The label is whether the learner holds a certificate for the course.
    History counts the learner's other enrolments and certificates of other
    courses, so the row's own outcome does not leak into its features.
    """
    enrol = ds["enrolments"].select("registration_id", "course_id", "client_id")
    certs = ds["certificates"].select("client_id", "course_id").distinct().withColumn("label", F.lit(1.0))
    per_learner = enrol.groupBy("client_id").agg(F.count(F.lit(1)).alias("learner_enrolments"))
    cert_learner = certs.groupBy("client_id").agg(F.count(F.lit(1)).alias("learner_certs"))
    courses = ds["courses"].select(
        "course_id",
        F.col("type_id").cast("string").alias("type_key"),
        F.log1p(F.col("course_cost").cast("double")).alias("log_cost"),
        F.col("number_of_members").cast("double").alias("members"),
    )
    return (
        enrol.join(certs, ["client_id", "course_id"], "left")
        .join(per_learner, "client_id")
        .join(cert_learner, "client_id", "left")
        .join(courses, "course_id", "left")
        .select(
            "registration_id",
            F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
            F.coalesce(F.col("type_key"), F.lit("unknown")).alias("type_key"),
            F.coalesce(F.col("log_cost"), F.lit(0.0)).alias("log_cost"),
            F.coalesce(F.col("members"), F.lit(0.0)).alias("members"),
            (F.col("learner_enrolments") - 1).cast("double").alias("other_enrolments"),
            (F.coalesce(F.col("learner_certs"), F.lit(0)) - F.coalesce(F.col("label"), F.lit(0.0)))
            .cast("double")
            .alias("other_certificates"),
        )
    )


def certificate_completion_model(ds: Dataset, seed: int = 17) -> DataFrame:
    """Probability that each enrolment ends in a certificate.

    Logistic regression on course type, log cost, stored members and the
    learner's other enrolments and certificates.  Returns
    ``registration_id, completed, probability, held_out``.
    """
    rows = completion_features(ds).withColumn("held_out", held_out(F.col("registration_id"), seed))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="type_key", outputCol="type_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_index"], outputCols=["type_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["type_vec", "log_cost", "members", "other_enrolments", "other_certificates"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.05),
        ]
    )
    model = pipeline.fit(rows.where(~F.col("held_out")))
    return model.transform(rows).select(
        "registration_id",
        F.col("label").cast("boolean").alias("completed"),
        vector_to_array("probability")[1].alias("probability"),
        "held_out",
    )
