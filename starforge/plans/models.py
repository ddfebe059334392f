"""Learned models over the arrivals fact, trained and applied with Spark ML.

Training runs distributed over the whole training set (the feature vectors
are persisted while the optimizer passes over them), and scoring is a
row-wise transform, so every record is scored without leaving the executors.
Seeds and fixed label orders make the same input give the same output.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import VISA_LABELS
from starforge.operators.dimensional import with_scalars
from starforge.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

SEED = 7
# Visa categories the classifier predicts, in label-index order.
VISA_CLASSES = [VISA_LABELS[k] for k in sorted(VISA_LABELS)]
HOLDOUT_MODULUS = 10
FORECAST_MONTHS = 12
SEGMENTS = 6


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for c in columns]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in columns],
                            outputCols=[f"{c}_vec" for c in columns], handleInvalid="keep")
    return [*indexers, encoder], [f"{c}_vec" for c in columns]


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


# Visa category ------------------------------------------------------------------------

VISA_CATEGORICAL = ["visa_type", "arrive_by", "pers_gender", "visa_issued"]
VISA_NUMERIC = ["pers_age"]


def _holdout() -> Column:
    return F.pmod(F.col("i94_id"), F.lit(HOLDOUT_MODULUS)) == 0


def visa_features(fact: DataFrame) -> DataFrame:
    label = F.array_position(F.array(*[F.lit(v) for v in VISA_CLASSES]), F.col("visa")) - 1
    return _as_text(fact, VISA_CATEGORICAL).withColumns({
        "label": F.when(label >= 0, label.cast("double")),
        "pers_age": F.col("pers_age").cast("double"),
    })


def train_visa_model(features: DataFrame) -> PipelineModel:
    """Multinomial logistic regression on one-hot categories and imputed age."""
    cat_stages, cat_cols = _categorical_stages(VISA_CATEGORICAL)
    imputer = Imputer(inputCols=VISA_NUMERIC, outputCols=[f"{c}_f" for c in VISA_NUMERIC],
                      strategy="median")
    assembler = VectorAssembler(inputCols=[*cat_cols, *[f"{c}_f" for c in VISA_NUMERIC]],
                                outputCol="features", handleInvalid="keep")
    classifier = LogisticRegression(family="multinomial", maxIter=200, tol=1e-5, regParam=1e-4,
                                    labelCol="label", featuresCol="features")
    training = features.where(F.col("label").isNotNull() & ~_holdout()).persist()
    try:
        return Pipeline(stages=[*cat_stages, imputer, assembler, classifier]).fit(training)
    finally:
        training.unpersist()


def predict_visa(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    names = F.array(*[F.lit(v) for v in VISA_CLASSES])
    return scored.select("i94_id", "label",
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))


def visa_predictions(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions for holdout and unknown-category records, holdout accuracy as one row)."""
    features = visa_features(fact)
    model = train_visa_model(features)
    targets = features.where(_holdout() | F.col("label").isNull())
    scored = predict_visa(model, targets)
    known = scored.where(_holdout() & F.col("label").isNotNull())
    accuracy = known.agg(
        F.avg((F.col("predicted") == F.element_at(
            F.array(*[F.lit(v) for v in VISA_CLASSES]), F.col("label").cast("int") + 1))
            .cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("holdout_records"))
    return scored.select("i94_id", "predicted"), accuracy


# Length of stay -----------------------------------------------------------------------

STAY_CATEGORICAL = ["visa", "visa_type", "pers_country_resid", "arrive_port"]


def stay_features(fact: DataFrame) -> DataFrame:
    stay = F.datediff("depart_date", "arrive_date")
    return _as_text(fact, STAY_CATEGORICAL).withColumns({
        "stay_days": stay,
        "label": F.when(stay >= 0, F.log1p(stay.cast("double"))),
        "pers_age": F.col("pers_age").cast("double"),
    })


def train_stay_model(features: DataFrame) -> PipelineModel:
    """Linear model of log(1 + stay days) on visa, class of admission, country, port and age."""
    cat_stages, cat_cols = _categorical_stages(STAY_CATEGORICAL)
    imputer = Imputer(inputCols=["pers_age"], outputCols=["pers_age_f"], strategy="median")
    assembler = VectorAssembler(inputCols=[*cat_cols, "pers_age_f"], outputCol="features",
                                handleInvalid="keep")
    regression = LinearRegression(labelCol="label", featuresCol="features", maxIter=50,
                                  regParam=1e-3, elasticNetParam=0.0)
    training = features.where(F.col("label").isNotNull()).persist()
    try:
        return Pipeline(stages=[*cat_stages, imputer, assembler, regression]).fit(training)
    finally:
        training.unpersist()


def score_open_stays(fact: DataFrame) -> DataFrame:
    """Expected stay and departure of every record that has an arrival but no departure."""
    features = stay_features(fact)
    model = train_stay_model(features)
    open_stays = features.where(F.col("arrive_date").isNotNull() & F.col("depart_date").isNull())
    scored = model.transform(open_stays)
    days = F.greatest(F.lit(0.0), F.expm1(F.col("prediction")))
    return scored.select(
        "i94_id", "arrive_date", days.alias("expected_stay_days"),
        F.date_add("arrive_date", F.round(days).cast("int")).alias("expected_departure"))


# Monthly forecast ---------------------------------------------------------------------

def seasonal_forecast(fact: DataFrame, horizon: int = FORECAST_MONTHS,
                      prior_arrivals: float = 20.0) -> DataFrame:
    """Monthly arrivals per (residence country, port) for the `horizon` months after the data.

    Seasonal naive with a level adjustment: the same calendar month a year
    earlier, scaled by the series' last twelve months over the twelve before.
    A small series says little about its own growth, so both years get
    `prior_arrivals` more arrivals that grow like all series together.
    """
    keys = ["pers_country_resid", "arrive_port"]
    index = F.col("arrive_year") * 12 + F.col("arrive_month") - 1
    counts = fact.groupBy(*keys, "arrive_year", "arrive_month").agg(
        F.count(F.lit(1)).alias("n")).withColumn("_i", index)
    last = counts.agg(F.max("_i").alias("_last"))
    rel = with_scalars(counts, last).withColumn("_age", F.col("_last") - F.col("_i"))
    series = rel.groupBy(*keys).agg(
        F.sum(F.when(F.col("_age") < 12, F.col("n")).otherwise(0)).alias("_recent"),
        F.sum(F.when((F.col("_age") >= 12) & (F.col("_age") < 24), F.col("n")).otherwise(0))
        .alias("_earlier"))
    overall = series.agg(F.coalesce(F.sum("_recent") / F.nullif(F.sum("_earlier"), F.lit(0)),
                                    F.lit(1.0)).alias("_overall"))
    series = with_scalars(series, overall)
    growth = ((F.col("_recent") + prior_arrivals * F.col("_overall"))
              / (F.col("_earlier") + prior_arrivals))
    season = (rel.where(F.col("_age") < 12)
              .select(*keys, F.col("arrive_month").alias("_cal"), F.col("n").alias("_same")))
    future = (with_scalars(series, last)
              .select(*keys, growth.alias("_growth"),
                      F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("_i")))
    future = future.select(*keys, "_growth", "_i",
                           (F.floor(F.col("_i") / 12)).cast("int").alias("arrive_year"),
                           (F.pmod(F.col("_i"), F.lit(12)) + 1).cast("int").alias("arrive_month"))
    joined = future.join(season, (future["arrive_month"] == season["_cal"])
                         & future["pers_country_resid"].eqNullSafe(season["pers_country_resid"])
                         & (future["arrive_port"] == season["arrive_port"]), "left")
    return joined.select(
        future["pers_country_resid"], future["arrive_port"], "arrive_year", "arrive_month",
        (F.coalesce(F.col("_same"), F.lit(0)) * F.col("_growth")).alias("forecast"))


# Traveler segments --------------------------------------------------------------------

SEGMENT_CATEGORICAL = ["visa", "arrive_by", "resid_region"]


def segment_features(fact: DataFrame) -> DataFrame:
    stay = F.datediff("depart_date", "arrive_date")
    return fact.select(
        "i94_id",
        F.col("pers_age").cast("double").alias("age"),
        # An unknown stay stays null and is imputed; greatest() alone would make it zero days.
        F.when(stay.isNotNull(), F.log1p(F.greatest(F.lit(0), stay).cast("double"))).alias("log_stay"),
        "visa", "arrive_by",
        # Country codes come in blocks of a hundred by region of the world.
        F.floor(F.col("pers_country_resid") / 100).cast("string").alias("resid_region"))


def traveler_clusters(fact: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """i94_id, segment: k-means over scaled age, log stay, and one-hot visa, mode and region."""
    features = segment_features(fact)
    cat_stages, cat_cols = _categorical_stages(SEGMENT_CATEGORICAL)
    imputer = Imputer(inputCols=["age", "log_stay"], outputCols=["age_f", "log_stay_f"],
                      strategy="median")
    assembler = VectorAssembler(inputCols=["age_f", "log_stay_f", *cat_cols],
                                outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    kmeans = KMeans(k=k, seed=SEED, maxIter=30, featuresCol="features", predictionCol="segment")
    training = features.persist()
    try:
        model = Pipeline(stages=[*cat_stages, imputer, assembler, scaler, kmeans]).fit(training)
    finally:
        training.unpersist()
    return model.transform(features).select("i94_id", F.col("segment").cast("int"))


def segment_profiles(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Size, mean age, mean stay and most common visa category of each segment."""
    joined = segment_features(fact).join(segments, "i94_id")
    visa_rank = Window.partitionBy("segment").orderBy(F.col("n").desc(), F.col("visa"))
    top_visa = (joined.groupBy("segment", "visa").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("_r", F.row_number().over(visa_rank)).where("_r = 1")
                .select("segment", F.col("visa").alias("main_visa")))
    return (joined.groupBy("segment").agg(F.count(F.lit(1)).alias("records"),
                                          F.avg("age").alias("mean_age"),
                                          F.avg(F.expm1("log_stay")).alias("mean_stay_days"))
            .join(top_visa, "segment"))


# Queries over a folder of raw inputs -------------------------------------------------------

def visa_category_model(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("i94_id", "visa", *VISA_CATEGORICAL, *VISA_NUMERIC)
    predictions, accuracy = visa_predictions(fact)
    held_out = accuracy.first()
    log.info("visa category: %.4f of %d holdout records right", held_out.accuracy or 0.0, held_out.holdout_records)
    return predictions


def stay_length_model(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("i94_id", "arrive_date", "depart_date", "pers_age",
                                            *STAY_CATEGORICAL)
    return score_open_stays(fact)


def arrivals_forecast(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("pers_country_resid", "arrive_port", "arrive_year",
                                            "arrive_month")
    return seasonal_forecast(fact)


def traveler_segments(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("i94_id", "pers_age", "arrive_date", "depart_date",
                                            "visa", "arrive_by", "pers_country_resid")
    return traveler_clusters(fact)

