"""Models built on the feature table: two predictors evaluated on a time-based holdout, and k-means segmentation."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
)

from tidyward.operators.effects import EffectsModel
from tidyward.operators.skew import spread_join
from tidyward.plans.hospital import ORDER
from tidyward.plans.transform import AGE_EDGES, SCALED_COLUMNS, scale_features
from tidyward.plans.warehouse import ROW_KEY, Dataset, Warehouse
from tidyward.sources.scratch import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

N_SEGMENTS = 5
SEGMENT_MEANS = Dataset("visit_segments", "models")


@dataclass(frozen=True)
class PredictionTask:
    """Spec for predicting ``target`` as ``output``: the specialty mean, adjusted for age decade and ``traits``."""

    name: str
    target: str
    output: str
    traits: Sequence[str]
    bounds: tuple[float, float] = (-math.inf, math.inf)

    @property
    def inputs(self) -> list[str]:
        """The columns that the task reads from the visit feature table."""
        return [*ROW_KEY, "fecha", "especialidad", "edad", *self.traits, self.target]


VISIT_COST = PredictionTask(
    "visit_cost_model", "costo", "prediction", ("prevision", "genero")
)
ABNORMAL_RESULT = PredictionTask(
    "abnormal_result_model",
    "resultado_fuera_rango",
    "probability",
    ("n_examenes",),
    (0.0, 1.0),
)


def evaluate_holdout(
    predictions: DataFrame, target_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the holdout MSE of the model and of the baseline (the training mean per specialty)."""
    train_df = predictions.filter(~col("held_out"))
    means = train_df.groupBy("especialidad").agg(avg(target_col).alias("baseline"))
    test_df = spread_join(
        predictions.filter("held_out"),
        means,
        "especialidad",
        "left",
        spread_by=ORDER,
        null_safe=True,
    )
    with_baseline = test_df.withColumn(
        "baseline", coalesce("baseline", train_df.agg(avg(target_col)).scalar())
    )
    return with_baseline.agg(
        count("*").alias("n_held_out"),
        avg(F.pow(col(prediction_col) - col(target_col), 2)).alias("model_mse"),
        avg(F.pow(col("baseline") - col(target_col), 2)).alias("baseline_mse"),
    )


def _fit_and_score(
    task: PredictionTask, visits: DataFrame, split_date: date, warehouse: Warehouse
) -> DataFrame:
    df = materialize(visits.select(*task.inputs)).withColumns(
        {
            "held_out": coalesce(col("fecha") >= split_date, lit(False)),
            "decade": when(
                col("edad").between(AGE_EDGES[0], AGE_EDGES[-1]),
                floor(col("edad") / 10),
            ),
        }
    )
    model = EffectsModel.fit(
        df.filter(~col("held_out")),
        task.target,
        "especialidad",
        ["decade", *task.traits],
        ORDER,
    )
    loaded_model = replace(
        model, totals=warehouse.write(Dataset(task.name, "models"), model.totals)
    )
    prediction, (lower, upper) = col(task.output), task.bounds
    clipped = (
        when(prediction < lower, lower)
        .when(prediction > upper, upper)
        .otherwise(prediction)
        .alias(task.output)
    )
    return loaded_model.predict(df, task.output, ORDER).select(
        *ROW_KEY, "held_out", task.target, clipped, "especialidad"
    )


def _train_and_evaluate(
    task: PredictionTask, visits: DataFrame, split_date: date, warehouse: Warehouse
) -> DataFrame:
    """Train on visits before ``split_date``, save and reload the model, score all visits and write error metrics."""
    predictions = materialize_with_cleanup(
        warehouse.spark, lambda: _fit_and_score(task, visits, split_date, warehouse)
    )
    metrics = warehouse.write(
        Dataset(f"{task.name}_errors"),
        evaluate_holdout(predictions, task.target, task.output),
    )
    log.info("%s: %s", task.name, metrics.first().asDict())
    return predictions.drop("especialidad")


def visit_cost_model(
    features: DataFrame, split_date: date, warehouse: Warehouse
) -> DataFrame:
    """Predict a visit's cost from its specialty and its patient's age, insurer and gender."""
    return _train_and_evaluate(
        VISIT_COST, features.filter(isnotnull("costo")), split_date, warehouse
    )


def abnormal_result_model(
    features: DataFrame, split_date: date, warehouse: Warehouse
) -> DataFrame:
    """Predict the probability of a high-result flag for visits with exams, from specialty, age and exam count."""
    return _train_and_evaluate(
        ABNORMAL_RESULT, features.filter("n_examenes > 0"), split_date, warehouse
    )


def _fit_segments(scaled_df: DataFrame, n_segments: int) -> KMeansModel:
    kmeans = KMeans(k=n_segments, predictionCol="segment", seed=0, tol=1e-2)
    model = kmeans.fit(scaled_df)
    if len(model.clusterCenters()) == n_segments:
        return model
    # With few distinct points, the default two initialization steps can miss some, so retry with more steps.
    return kmeans.setInitSteps(2 * n_segments).fit(scaled_df)


def visit_segments(
    features: DataFrame, warehouse: Warehouse, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Cluster visits with k-means on their scaled features, and write each segment's centroid and size.

    Return each visit's ``segment`` and its ``squared_distance`` from that segment's centroid.
    """
    feature_cols = [f"{name}_scaled" for name in SCALED_COLUMNS]
    scaled_df = scale_features(
        materialize(features.select(*ROW_KEY, *SCALED_COLUMNS))
    ).fillna(0.0, feature_cols)
    scaled_df = scaled_df.withColumn("features", array_to_vector(array(*feature_cols)))
    # If all points are identical, scaling maps them to the origin, and k-means fails on a single point.
    if scaled_df.filter(greatest(*map(F.abs, feature_cols)) > 0).isEmpty():
        clustered_df = scaled_df.withColumn("segment", lit(0))
    else:
        clustered_df = _fit_segments(scaled_df, n_segments).transform(scaled_df)
    centroids = warehouse.write(
        SEGMENT_MEANS,
        clustered_df.groupBy("segment").agg(
            count("*").alias("n_rows"),
            *(avg(c).alias(f"mean_{c}") for c in feature_cols),
        ),
    )
    distance = sum(F.pow(col(c) - col(f"mean_{c}"), 2) for c in feature_cols)
    return clustered_df.join(broadcast(centroids), "segment").select(
        *ROW_KEY, "segment", distance.alias("squared_distance")
    )
