"""Magnitude model and zone jobs: expected-result SQL for fixed variants, invariants for learned ones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quakespark.models import magnitude as mm
from quakespark.plans import model_jobs
from tests.conftest import  scale_dir


def _brute_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
    out = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_split_is_stable_and_near_80_20(spark):
    src = scale_dir("sf0.1")
    sides = model_jobs.train_test_split(spark, src)
    counts = {r["side"]: r["count"] for r in sides.groupBy("side").count().collect()}
    n = sum(counts.values())
    assert sides.select("event_id").distinct().count() == n
    assert 0.18 <= counts["test"] / n <= 0.22
    again = model_jobs.train_test_split(spark, src).repartition(7)
    assert sorted(sides.collect()) == sorted(again.collect())


def test_standardized_features_have_unit_deviation(spark):
    src = scale_dir("sf0.01")
    df = model_jobs.standardized_features(spark, src).toPandas()
    mat = np.vstack(df["features"].to_numpy())
    assert mat.shape[1] == 8
    for j in range(8):
        col = mat[:, j]
        if np.allclose(col, 0):
            continue
        assert abs(col.mean()) < 1e-9 and abs(col.std(ddof=1) - 1) < 1e-9


def test_magnitude_model_meets_gates_and_reloads(spark):
    src = scale_dir("sf0.01")
    preds = model_jobs.magnitude_model_training(spark, src)
    metrics = model_jobs.magnitude_model_metrics(spark, src).first()
    assert metrics["rmse"] < 0.65 and metrics["r2"] > 0.70 and metrics["mae"] < 0.45
    stored = preds.toPandas()
    err = stored["actual_mag"] - stored["predicted_mag"]
    assert math.isclose(metrics["rmse"], float(np.sqrt((err ** 2).mean())), rel_tol=1e-9)
    assert metrics["test_rows"] == len(stored)
    labels = model_jobs.model_input(spark, src).toPandas()
    sides = {r["event_id"]: r["side"] for r in model_jobs.train_test_split(spark, src).collect()}
    train_labels = labels[labels["event_id"].map(sides) == "train"]["label"]
    assert stored["predicted_mag"].between(train_labels.min(), train_labels.max()).all()
    assert set(stored["event_id"]) == {e for e, s in sides.items() if s == "test"}

    importances = model_jobs.feature_importances(spark, src).collect()
    assert len(importances) == 8 and abs(sum(r["importance"] for r in importances) - 1) < 1e-6
    assert importances[0]["feature"] == "sig"

    reloaded = model_jobs.model_reload_scoring(spark, src).toPandas()
    assert len(reloaded) == 100
    assert list(reloaded["event_id"]) == sorted(labels["event_id"])[:100] or set(reloaded["event_id"]) == set(sorted(labels["event_id"])[:100])
    fresh = {r["event_id"]: r["predicted_mag"] for r in preds.collect()}
    for e, p in zip(reloaded["event_id"], reloaded["prediction"]):
        if e in fresh:
            assert math.isclose(p, fresh[e], rel_tol=1e-9)


def test_forest_keeps_the_nodes_of_rows_between_passes(spark):
    assert mm.magnitude_pipeline().getStages()[-1].getCacheNodeIds()
