"""Test the models against simple baselines on held-out visits, and on degenerate training data."""

import os
from datetime import date
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows
from tidyward.plans import models, transform
from tidyward.plans.transform import SCALED_COLUMNS
from tidyward.plans.warehouse import ROW_KEY, Dataset, Warehouse
from tidyward.queries.inputs import load_visit_features
from tidyward.queries.models import TEST_FROM
from tidyward.sources.scratch import materialize

VISIT_SCHEMA = "fila int, fecha date, especialidad string, edad double, costo double, resultado_fuera_rango int"
EARLY, LATE = date(2024, 12, 31), date(2025, 1, 1)


@pytest.fixture(scope="module")
def features(spark):
    """Load the largest dataset, since distinguishing a model from its baseline takes thousands of held-out visits."""
    return materialize(
        load_visit_features(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def visits(table):
    null_columns = dict.fromkeys(
        ["prevision", "genero", "grupo_etario"], lit(None).cast("string")
    )
    default_columns = {"fila_paciente": lit(0), "n_examenes": lit(1), **null_columns}
    return lambda rows: table(VISIT_SCHEMA, rows).withColumns(default_columns)


@pytest.mark.parametrize(
    "learn, target, output",
    [
        (models.visit_cost_model, "costo", "prediction"),
        (models.abnormal_result_model, "resultado_fuera_rango", "probability"),
    ],
)
def test_model_outperforms_specialty_mean_baseline(
    features, warehouse, learn, target, output
):
    scored = learn(features, TEST_FROM, warehouse).join(
        features.select(*ROW_KEY, "especialidad"), list(ROW_KEY)
    )
    pdf = scored.fillna({"especialidad": ""}).toArrow().to_pandas()
    train = pdf[~pdf["held_out"]]
    test = pdf[pdf["held_out"]]
    specialty_means = train.groupby("especialidad")[target].mean()
    baseline_preds = (
        test["especialidad"].map(specialty_means).fillna(train[target].mean())
    )
    model_mse, baseline_mse = (
        ((preds - test[target]) ** 2).mean() for preds in (test[output], baseline_preds)
    )
    assert np.isfinite(pdf[output]).all()
    assert len(test) > 5000 and model_mse < baseline_mse
    assert_rows(
        warehouse.read(Dataset(f"{learn.__name__}_errors")),
        [(len(test), model_mse, baseline_mse)],
    )


@pytest.mark.parametrize("n_specialties", [10, 1_000])
@pytest.mark.parametrize(
    "learn", [models.visit_cost_model, models.abnormal_result_model]
)
def test_model_matches_baseline_when_only_specialty_is_predictive(
    visits, warehouse, learn, n_specialties
):
    rng = np.random.default_rng(n_specialties)
    n_rows = 40_000
    specialties = rng.integers(n_specialties, size=n_rows)
    ages = rng.uniform(0, 99, n_rows)
    effects = rng.random(n_specialties)[specialties]
    noise = rng.random(n_rows)
    rows = zip(
        range(n_rows),
        cycle([EARLY, EARLY, LATE]),
        map(str, specialties),
        ages,
        effects * 1e5 + noise * 2e3,
    )
    learn(
        visits([(*row, int(flag)) for row, flag in zip(rows, noise < effects)]),
        LATE,
        warehouse,
    )
    errors = warehouse.read(Dataset(f"{learn.__name__}_errors")).first()
    assert errors.model_mse == pytest.approx(errors.baseline_mse, rel=1e-9)


def test_no_leakage_from_held_out_costs_or_previous_model(
    visits, warehouse, either_size
):
    train_rows = [
        (0, EARLY, "a", 30.0, 10.0, 0),
        (1, None, "b", 30.0, 20.0, 0),
        (2, EARLY, "a", 30.0, None, 0),
    ]
    test_rows = [
        (3, LATE, "a", 30.0, 1e9, 0),
        (4, LATE, "unseen", None, 1e9, 0),
        (5, LATE, None, -3.0, 1e9, 0),
    ]
    models.visit_cost_model(visits(test_rows), date(2026, 1, 1), warehouse)
    scored = models.visit_cost_model(visits(train_rows + test_rows), LATE, warehouse)
    predictions = {row.fila: row.prediction for row in scored.collect()}
    assert predictions == pytest.approx({0: 10, 1: 20, 3: 10, 4: 15, 5: 15}, abs=0.01)


def test_prediction_is_null_without_training_rows(visits, warehouse):
    scored = models.visit_cost_model(
        visits([(0, LATE, "a", 30.0, 10.0, 0)]), LATE, warehouse
    )
    assert_rows(scored, [(0, 0, True, 10.0, None)])


@pytest.mark.parametrize("flag", [0, 1])
def test_single_class_training_data_predicts_that_class(visits, warehouse, flag):
    df = visits(
        [(0, EARLY, "a", 30.0, None, flag), (1, LATE, "b", None, None, 1 - flag)]
    )
    assert_rows(
        models.abnormal_result_model(df, LATE, warehouse).select("probability"),
        [(float(flag),)] * 2,
    )


def test_segments_have_lower_inertia_than_single_feature_quantile_bins(
    features, warehouse
):
    segments = models.visit_segments(features, warehouse).join(
        transform.scale_features(features), list(ROW_KEY)
    )
    feature_columns = [f"{name}_scaled" for name in SCALED_COLUMNS]
    pdf = (
        segments.select("segment", "squared_distance", *feature_columns)
        .fillna(0.0)
        .toArrow()
        .to_pandas()
    )
    points = pdf[feature_columns].to_numpy()
    labels = pdf["segment"].to_numpy()
    centroids = np.array(
        [points[labels == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(pdf["squared_distance"], distances[np.arange(len(pdf)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    for feature_values in points.T:
        buckets = np.array_split(points[np.argsort(feature_values)], 5)
        assert pdf["squared_distance"].sum() < sum(
            ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
        )
    assert_rows(
        warehouse.read(models.SEGMENT_MEANS),
        [(i, (labels == i).sum(), *centroids[i]) for i in range(5)],
    )


@pytest.mark.parametrize("costs", [[], [1.0, 1.0], [0.0] * 40 + [1e2, 1e3, 1e4, 1e5]])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    visits, warehouse, costs
):
    df = visits([(i, None, None, None, cost, 0) for i, cost in enumerate(costs)])
    points = df.withColumns(
        {name: lit(0.0) for name in SCALED_COLUMNS if name not in df.columns}
    )
    segments = models.visit_segments(points, warehouse).collect()
    assert (len(segments), len({row.segment for row in segments})) == (
        len(costs),
        len(set(costs)),
    )
