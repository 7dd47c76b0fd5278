"""Clustering tests. Valid cluster assignments are not unique, so these tests check invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd

from demandloom.operators.clustering import cluster, compute_elbow_curve, fit_kmeans
from demandloom.operators.frames import create_literal_df
from demandloom.operators.profiles import VOLUME_FEATURES
from demandloom.plans.company.volumes import elbow_curve
from demandloom.plans.products.segments import (
    product_pattern_clusters,
    product_volume_clusters,
)
from demandloom.session import run_concurrently
from demandloom.sources.tables import read_table, get_table_path
from tests import brute_force
from tests.support import (
    assert_same_frame,
    run_sql_definition,
    to_sorted_pandas,
    collect_sorted_rows,
    parametrize_entry_points,
    write_inputs,
)


def assert_good_clusters(clustered: pd.DataFrame, feature_cols, k: int = 3) -> None:
    raw = clustered[list(feature_cols)].astype(float)
    labels = clustered.cluster_id.to_numpy()
    points = ((raw - raw.mean()) / raw.std(ddof=0)).fillna(0).to_numpy()
    assert sorted(set(labels)) == list(range(k))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(k)]
    )
    assert (np.diff(centroids[:, 0]) >= 0).all()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= 1.1 * brute_force.best_kmeans_inertia(points, k) + 1e-9
    )


def volumes(input_dir: str, entity: str) -> pd.DataFrame:
    return run_sql_definition(input_dir, "volume_features").loc[
        lambda pdf: pdf.entity == entity
    ]


@parametrize_entry_points("product_volume_clusters", "medium_dir")
def test_product_volume_clusters(found, input_dir):
    expected = volumes(input_dir, "codigo")[["entity_key", *VOLUME_FEATURES]]
    assert_same_frame(found.assign(entity_key=found.codigo.astype(str)), expected)
    assert_good_clusters(found, VOLUME_FEATURES)


def test_few_products_form_two_clusters_ordered_by_min_product_code(spark, tmp_path):
    sales = {1: [6.0, 0.0], 2: [3.0, 3.0], 3: [3.0, 3.0], 4: [0.0, 6.0]}
    rows = [
        (2020, i + 1, code, qty)
        for code, series in sales.items()
        for i, qty in enumerate(series)
    ]
    actual = product_pattern_clusters(spark, write_inputs(tmp_path, product_sales=rows))
    assert collect_sorted_rows(actual, "codigo", "cluster_id") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


@parametrize_entry_points("elbow_curve", "medium_dir")
def test_elbow_curve(found, input_dir):
    found = found.sort_values("k")
    assert set(found.entity) == {"codigo", "cod", "xfantemit"}
    for entity, curve in found.groupby("entity"):
        points = volumes(input_dir, entity)[["z_mean", "z_std", "z_count"]].to_numpy()
        assert curve.k.tolist() == list(range(1, 11)) and set(curve.n_points) == {
            len(points)
        }
        assert curve.inertia.iloc[0] == 3 * len(points)
        for k, inertia in zip(curve.k, curve.inertia):
            assert 0 < inertia <= 1.25 * brute_force.best_kmeans_inertia(points, k)


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    rows = [("two", 0.1 + 0.2), ("two", 0.3), ("two", 5.0), ("one", 0.7), ("one", 0.7)]
    points = create_literal_df(spark, rows, "entity string, x double")
    assert collect_sorted_rows(compute_elbow_curve(points, ["x"], "entity")) == [
        ("one", 1, 2, 0),
        ("two", 1, 3, 3),
        ("two", 2, 3, 0),
    ]
    clustered = cluster(points, ["x"], 3, by="entity")
    assert [row[-1] for row in collect_sorted_rows(clustered)] == [0, 0, 0, 0, 1]


def test_invariants_hold_for_large_input_regardless_of_partitioning(spark, tmp_path):
    rng = np.random.default_rng(4)
    levels = rng.lognormal(3, 0.7, 21_000)
    levels[:4] += 30_000
    rows = [
        (2020, month, code, level * rng.gamma(8))
        for code, level in enumerate(levels)
        for month in range(1, 3 + code % 4)
    ]
    single_file_dir = write_inputs(tmp_path / "whole", product_sales=rows)
    repartitioned_dir = tmp_path / "dealt"
    read_table(spark, single_file_dir, "product_sales").repartition(7).write.parquet(
        get_table_path(repartitioned_dir, "product_sales")
    )
    actual, repartitioned, curve = run_concurrently(
        spark,
        lambda: to_sorted_pandas(
            product_volume_clusters(spark, single_file_dir), "codigo"
        ),
        lambda: to_sorted_pandas(
            product_volume_clusters(spark, repartitioned_dir), "codigo"
        ),
        lambda: dict(
            collect_sorted_rows(elbow_curve(spark, single_file_dir), "k", "inertia")
        ),
    )
    assert (
        actual.cluster_id.equals(repartitioned.cluster_id)
        and actual.y_mean.nunique() > 20_000
    )
    assert_good_clusters(actual, VOLUME_FEATURES)
    raw = actual[list(VOLUME_FEATURES)]
    points = ((raw - raw.mean()) / raw.std(ddof=0)).to_numpy()
    assert all(
        curve[k] <= 1.25 * brute_force.best_kmeans_inertia(points, k)
        for k in (2, 5, 10)
    )


def test_kmeans_reports_non_convergence_at_max_passes(spark, caplog):
    pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(500, 2)), columns=["x", "y"]
    )
    (fit,) = fit_kmeans(
        spark.createDataFrame(pdf), ["x", "y"], [4], max_passes=1
    ).values()
    assert not fit.converged and sum(fit.sizes) == len(pdf)
    assert "has not converged" in caplog.text
