"""Magnitude regression: features, split, random forest, metrics and stored predictions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Regression features, in model order.
FEATURES = ["depth_km", "gap", "rms", "nst", "sig", "latitude", "longitude", "tsunami_flag"]
# Model-input defaults for missing values (clean events already fill gap, rms and nst).
FEATURE_DEFAULTS = {"gap": 180.0, "rms": 0.5, "nst": 5, "sig": 0, "tsunami_flag": 0}
LABEL = "label"
SEED = 42
TEST_FRACTION = 0.2


def regression_features(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label (= mag) and the eight features, defaults filled; rows lacking label, depth or position dropped."""
    rows = clean.where(
        F.col("mag").isNotNull() & F.col("depth_km").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    rows = rows.select("event_id", F.col("mag").alias(LABEL), *FEATURES, *keep)
    return rows.na.fill(FEATURE_DEFAULTS)


def assembler(output: str = "raw_features", cols: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=output)


def assemble_features(df: DataFrame, cols: list[str] = FEATURES, output: str = "raw_features") -> DataFrame:
    """The feature columns as one vector column, in model order."""
    return assembler(output, cols).transform(df)


def standardized_features(rows: DataFrame) -> DataFrame:
    """Each feature centred and divided by its sample deviation (0 where the deviation is 0).

    Uses MLlib's StandardScaler, whose statistics are one distributed
    summary pass; the features come back as an array in model order.
    """
    vec = assemble_features(rows)
    scaler = StandardScaler(inputCol="raw_features", outputCol="std_features", withMean=True, withStd=True).fit(vec)
    return scaler.transform(vec).select("event_id", LABEL, vector_to_array("std_features").alias("features"))


def side(event_id: Column | str = "event_id", test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """'test' or 'train' from a seeded hash of the id: all rows of an id fall on one side,
    and the result does not depend on partitioning or row order."""
    e = F.col(event_id) if isinstance(event_id, str) else event_id
    bucket = F.pmod(F.xxhash64(F.lit(seed), e), F.lit(10_000))
    return F.when(bucket < int(round(test_fraction * 10_000)), F.lit("test")).otherwise(F.lit("train"))


def split_train_test(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Train and test rows, split by a seeded hash of ``event_id`` (an id never spans both)."""
    sided = df.withColumn("_side", side("event_id", test_fraction, seed))
    return (
        sided.where(F.col("_side") == "train").drop("_side"),
        sided.where(F.col("_side") == "test").drop("_side"),
    )


def magnitude_pipeline(
    num_trees: int = 100, max_depth: int = 8, seed: int = SEED, max_memory_mb: int = 1024, features: list[str] = FEATURES
) -> Pipeline:
    """Assembler, standard scaler (fitted on training rows) and random forest regressor.

    ``max_memory_mb`` bounds the split statistics gathered per pass; a
    larger budget grows more tree nodes per pass over the data without
    changing the fitted trees.  Each row's node in each tree is kept between
    passes, so that no pass walks the trees from their roots again.
    """
    return Pipeline(
        stages=[
            assembler(cols=features),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            RandomForestRegressor(
                featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                numTrees=num_trees, maxDepth=max_depth, seed=seed, maxMemoryInMB=max_memory_mb,
                cacheNodeIds=True,
            ),
        ]
    )


# Training rows in one partition; the number of partitions follows from the rows alone.
PARTITION_ROWS = 1_000_000
LEAST_PARTITIONS = 64


def fit_magnitude_model(train: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline; the training rows are cached for the forest's repeated passes.

    The forest samples rows by their place, so each row gets a fixed one: the
    same rows give the same model on any number of cores.
    """
    partitions = max(LEAST_PARTITIONS, -(-train.count() // PARTITION_ROWS))
    placed = train.repartition(partitions, "event_id").sortWithinPartitions(*train.columns)
    cached = placed.persist()
    try:
        return magnitude_pipeline(**params).fit(cached)
    finally:
        cached.unpersist()


def predict_magnitude(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` (the model's magnitude) to every row."""
    return model.transform(df)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def prediction_rows(
    scored: DataFrame, predicted_at: Column | str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of the predictions table: actual, predicted, absolute error and context columns."""
    if predicted_at is None:
        at = F.current_timestamp()
    elif isinstance(predicted_at, str):
        at = F.lit(predicted_at).cast("timestamp")
    else:
        at = predicted_at
    return scored.select(
        "event_id",
        F.col(LABEL).alias("actual_mag"),
        F.col("prediction").alias("predicted_mag"),
        F.abs(F.col(LABEL) - F.col("prediction")).alias("prediction_error"),
        "depth_km", "depth_band", "nst", "gap", "rms",
        at.alias("predicted_at"),
        *keep,
    )


def regression_metrics(scored: DataFrame, label: str = "actual_mag", prediction: str = "predicted_mag") -> DataFrame:
    """RMSE, R2 and MAE in one aggregate pass (rows with a null on either side are skipped)."""
    rows = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"),
    )


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Normalised impurity-decrease importance of each feature, largest first."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(FEATURES, values)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), F.asc("feature"))


def stand_in_prediction(sig: Column | str = "sig") -> Column:
    """A fixed magnitude guess from the significance score: sqrt(sig * 650) / 100."""
    s = F.col(sig) if isinstance(sig, str) else sig
    return F.sqrt(F.coalesce(s, F.lit(0)) * F.lit(650.0)) / F.lit(100.0)
