"""K-means on standardized features, batched across groups, values of k and initializations.

MLlib fits one initialization for one k at a time, so an elbow curve with ten initializations would
scan the points thousands of times. Here each iteration is a single Spark aggregation shared by all
fits. Only centroids and their counts are collected to the driver.

Random sampling is based on hashes of the points, so results do not depend on row order or
partitioning.
"""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)

from demandloom.functions.numbers import round_for_ranking
from demandloom.operators.frames import collect_bounded, create_literal_df
from demandloom.operators.profiles import stddev_or_null, z_score
from demandloom.session import get_shuffle_partitions
from demandloom.sources.storage import materialize

log = logging.getLogger(__name__)

MAX_GROUPS = 100
# Round coordinates so that floating-point noise from summation order does not create distinct points.
_DECIMALS = 9
# Convergence threshold for the total squared centroid shift, in standardized units.
_CONVERGENCE_TOLERANCE = 1e-6
_CANDIDATES_PER_CENTROID = 3
_ASSIGNMENTS_PER_TASK = 1_000_000

Centroids = list[list[float]]


class _FitKey(NamedTuple):
    group: str
    k: int
    start: int


@dataclass(frozen=True)
class ClusteringModel:
    """A fitted k-means model. Centroids are in standardized units, ordered by cluster ID."""

    features: list[str]
    means: list[float]
    scales: list[float | None]
    centres: Centroids
    sizes: list[int]
    inertia: float
    converged: bool = True

    def label(self) -> Column:
        """Return the ID of the nearest centroid for any row that has the feature columns."""
        means, scales = (
            _nested_literal(values, "array<double>")
            for values in (self.means, self.scales)
        )
        point = _standardize_features(self.features, means, scales)

        def score_centroid(centroid: Column, cluster_id: Column) -> Column:
            diffs = [coordinate - centroid[dim] for dim, coordinate in enumerate(point)]
            return struct(
                sum(diff * diff for diff in diffs), cluster_id.alias("number")
            )

        centroids = _nested_literal(self.centres, "array<array<double>>")
        return array_min(transform(centroids, score_centroid))["number"]


def cluster(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    by: str | None = None,
    tie_breaker: str | None = None,
) -> DataFrame:
    """Add ``cluster_id`` to materialized points, clustering each ``by`` group independently."""
    models = fit_kmeans(points, features, [k], by, tie_breaker)
    labels = [
        when(_group(by) == group, model.label()) for (group, _), model in models.items()
    ]
    return points.withColumn("cluster_id", coalesce(*labels, lit(None).cast("int")))


def compute_elbow_curve(
    points: DataFrame, features: Sequence[str], by: str, max_k: int = 10
) -> DataFrame:
    """Compute the within-cluster sum of squares for k = 1 to ``max_k`` in each ``by`` group.

    Stops early because only the inertia is needed, and it stabilizes long before the assignments do.
    """
    models = fit_kmeans(points, features, range(1, max_k + 1), by, min_gain=0.005)
    rows = []
    for (group, k), model in sorted(models.items()):
        n = sum(model.sizes)
        # For k = 1, each non-constant feature contributes exactly n to the inertia.
        inertia = float(n * round(model.inertia / n)) if k == 1 else model.inertia
        has_enough_points = len(model.centres) == k
        if has_enough_points:
            rows.append((group, k, n, inertia))
    schema = f"{by} string, k int, n_points bigint, inertia double"
    return create_literal_df(points.sparkSession, rows, schema)


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    by: str | None = None,
    tie_breaker: str | None = None,
    n_init: int = 10,
    seed: int = 42,
    min_gain: float = 0.0,
    max_passes: int = 300,
) -> dict[tuple[str, int], ClusteringModel]:
    """Return the best of ``n_init`` k-means fits for each ``by`` group and cluster count.

    ``points`` is read twice and should be materialized, and ``by`` must have low cardinality.
    Clusters are never empty: a group with fewer distinct points than clusters gets one cluster per
    point. Cluster IDs are ordered by centroid coordinates or, if ``tie_breaker`` is given, by the
    first coordinate and then the minimum value of that column.

    A fit converges when its centroids stop moving, or when the relative decrease in inertia is
    below ``min_gain``. Fits that have not converged after ``max_passes`` iterations are logged and,
    if selected, returned with ``converged=False``.
    """
    tie_col = col(tie_breaker) if tie_breaker else lit(0)
    keyed_df = points.select(
        _group(by).alias("_group"), tie_col.alias("_tie"), *features
    )
    group_stats = _collect_group_stats(keyed_df, features)
    if not group_stats:
        return {}
    n_dims = len(features)
    distinct_df = _materialize_distinct_points(
        keyed_df, features, group_stats, n_init * len(cluster_counts)
    )
    seeds = _init_centroids(
        distinct_df, n_dims, list(group_stats), n_init, max(cluster_counts), seed
    )
    initial_centroids = {
        _FitKey(group, k, init_id): centroids[:k]
        for (group, init_id), centroids in seeds.items()
        for k in cluster_counts
    }
    results, unconverged = _run_lloyd_iterations(
        distinct_df, n_dims, initial_centroids, min_gain, max_passes
    )
    if unconverged:
        log.warning(
            "K-means has not converged after %d passes: %s",
            max_passes,
            sorted(unconverged),
        )

    best_models = {}
    for fit in sorted(
        results, key=lambda fit: (float(f"{_compute_inertia(results[fit]):.9e}"), fit)
    ):
        clusters = sorted(results[fit], key=lambda c: _cluster_sort_key(c, tie_breaker))
        model = ClusteringModel(
            features=list(features),
            means=group_stats[fit.group]["means"],
            scales=group_stats[fit.group]["scales"],
            centres=[c.centre for c in clusters],
            sizes=[c.size for c in clusters],
            inertia=_compute_inertia(clusters),
            converged=fit not in unconverged,
        )
        best_models.setdefault((fit.group, fit.k), model)
    return best_models


class _Cluster(NamedTuple):
    """Statistics of the points assigned to ``centre``. ``squares`` sums their squared distances to it."""

    centre: list[float]
    mean: list[float]
    size: int
    squares: float
    tie: object

    @property
    def movement(self) -> float:
        return math.dist(self.centre, self.mean) ** 2


def _collect_group_stats(
    keyed_df: DataFrame, features: Sequence[str]
) -> dict[str, dict]:
    stats_df = keyed_df.groupBy("_group").agg(
        array(*[avg(name) for name in features]).alias("means"),
        array(*[stddev_or_null(name) for name in features]).alias("scales"),
        count("*").alias("count"),
    )
    return {
        row["_group"]: row for row in collect_bounded(stats_df, MAX_GROUPS).to_pylist()
    }


def _materialize_distinct_points(
    keyed_df: DataFrame,
    features: Sequence[str],
    group_stats: Mapping[str, dict],
    n_fits: int,
) -> DataFrame:
    """Materialize the distinct standardized points (``z0``, ``z1``...), with counts in ``copies``."""
    stats_schema = "map<string, struct<means: array<double>, scales: array<double>>>"
    stats_col = _nested_literal(group_stats, stats_schema)[col("_group")]
    coordinates = _standardize_features(
        features, stats_col["means"], stats_col["scales"]
    )
    z_cols = [z.alias(f"z{dim}") for dim, z in enumerate(coordinates)]
    aggregates = [count("*").alias("copies"), F.min("_tie").alias("tie")]
    n_assignments = n_fits * sum(stats["count"] for stats in group_stats.values())
    max_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    n_partitions = min(math.ceil(n_assignments / _ASSIGNMENTS_PER_TASK), max_partitions)
    distinct_df = keyed_df.groupBy("_group", *z_cols).agg(*aggregates)
    return materialize(distinct_df.repartition(n_partitions)).coalesce(n_partitions)


def _build_trial_aggregator(
    points: DataFrame,
    n_dims: int,
    max_k: int,
    keys: Sequence[str],
    aggregates: Sequence[str],
) -> Callable[[Sequence[tuple[str, int, Centroids]]], list[Row]]:
    """Build a function that aggregates all points for a batch of (group, salt, centroids) trials.

    ``aggregates`` can reference each point's ``nearest`` centroid and its squared distance,
    ``squares``. Centroids are passed as data rather than inlined in the generated code, so Spark
    compiles the query only once across iterations.
    """

    def build_squared_distance_sql(centroid_id: int) -> str:
        diffs = [
            f"(z{dim} - get(centres, {centroid_id * n_dims + dim}))"
            for dim in range(n_dims)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distance_cols = [f"to{centroid_id}" for centroid_id in range(max_k)]
    when_clauses = " ".join(
        f"WHEN {name} THEN {centroid_id}"
        for centroid_id, name in enumerate(distance_cols)
    )
    projections = [
        [
            f"{build_squared_distance_sql(centroid_id)} AS {name}"
            for centroid_id, name in enumerate(distance_cols)
        ],
        [f"least({', '.join(distance_cols)}, NULL) AS squares"],
        [f"CASE squares {when_clauses} END AS nearest"],
    ]
    trials_schema = (
        "map<string, array<struct<trial: int, salt: int, centres: array<double>>>>"
    )
    group_cols = [col(key) for key in ("trial", *keys)]
    agg_exprs = list(map(expr, aggregates))

    def run_trials(trials: Sequence[tuple[str, int, Centroids]]) -> list[Row]:
        by_group = defaultdict(list)
        for trial_id, (group, salt, centroids) in enumerate(trials):
            flattened = [
                coordinate for centroid in centroids for coordinate in centroid
            ]
            by_group[group].append(
                {"trial": trial_id, "salt": salt, "centres": flattened}
            )
        trials_df = points.select(
            "*", inline(_nested_literal(by_group, trials_schema)[col("_group")])
        )
        for projection in projections:
            trials_df = trials_df.selectExpr("*", *projection)
        return sorted(trials_df.groupBy(*group_cols).agg(*agg_exprs).collect())

    return run_trials


def _init_centroids(
    points: DataFrame,
    n_dims: int,
    groups: Sequence[str],
    n_init: int,
    max_k: int,
    seed: int,
) -> dict[tuple[str, int], Centroids]:
    """Choose up to ``max_k`` centroids per group and initialization using greedy k-means++.

    The first k centroids initialize a fit with k clusters. Each step samples a few candidates,
    weighted by squared distance to the nearest chosen centroid, and keeps the one that reduces the
    error most. Weighted sampling picks the point with the smallest exponentially distributed key.
    """
    z_cols = [f"z{dim}" for dim in range(n_dims)]

    def build_sample_sql(sample_id: int) -> str:
        point_hash = (
            f"xxhash64({seed}, salt, size(centres), {sample_id}, {', '.join(z_cols)})"
        )
        exp_variate = f"-ln((pmod({point_hash}, {2**52}) + 1) / {2**52})"
        sample_key = f"try_divide({exp_variate}, copies * coalesce(squares, 1))"
        return (
            f"array({', '.join(f'min_by({z_col}, {sample_key})' for z_col in z_cols)})"
        )

    candidates_sql = ", ".join(map(build_sample_sql, range(_CANDIDATES_PER_CENTROID)))
    aggregates = [
        "float(sum(copies * squares)) AS error",
        f"array({candidates_sql}) AS drawn",
    ]
    run_trials = _build_trial_aggregator(points, n_dims, max_k, [], aggregates)

    seeds = {}
    trials = [(group, init_id, []) for group in groups for init_id in range(n_init)]
    while trials:
        best_trials = {}
        for row in sorted(run_trials(trials), key=lambda row: row.error or 0):
            group, init_id, centroids = trials[row.trial]
            best_trials.setdefault((group, init_id), (centroids, row.drawn))
        seeds |= {key: centroids for key, (centroids, _) in best_trials.items()}
        trials = [
            (*key, [*centroids, point])
            for key, (centroids, candidates) in best_trials.items()
            for point in candidates
            if None not in point and len(centroids) < max_k
        ]
    return seeds


def _run_lloyd_iterations(
    points: DataFrame,
    n_dims: int,
    active_centroids: dict[_FitKey, Centroids],
    min_gain: float,
    max_passes: int,
) -> tuple[dict[_FitKey, list[_Cluster]], set[_FitKey]]:
    """Run Lloyd's algorithm and return each fit's clusters and the set of unconverged fits."""
    means_sql = ", ".join(
        f"sum(copies * z{dim}) / sum(copies)" for dim in range(n_dims)
    )
    aggregates = [
        f"array({means_sql})",
        "sum(copies)",
        "sum(copies * squares)",
        "min(tie)",
    ]
    run_trials = _build_trial_aggregator(
        points, n_dims, max(fit.k for fit in active_centroids), ["nearest"], aggregates
    )
    results = {}
    for _ in range(max_passes):
        fits, clusters_by_fit = list(active_centroids), defaultdict(list)
        for trial_id, nearest, mean, *rest in run_trials(
            [(fit.group, 0, active_centroids[fit]) for fit in fits]
        ):
            mean = [round(coordinate, _DECIMALS) for coordinate in mean]
            clusters_by_fit[fits[trial_id]].append(
                _Cluster(active_centroids[fits[trial_id]][nearest], mean, *rest)
            )
        # If an update leaves a cluster empty, keep the fit's previous result.
        valid_fits = {
            fit: clusters_by_fit[fit]
            for fit in fits
            if len(clusters_by_fit[fit]) == len(active_centroids[fit])
        }
        results |= valid_fits
        active_centroids = {
            fit: [c.mean for c in clusters]
            for fit, clusters in valid_fits.items()
            if sum(c.movement for c in clusters) > _CONVERGENCE_TOLERANCE
            and sum(c.size * c.movement for c in clusters)
            > min_gain * _compute_inertia(clusters)
        }
        if not active_centroids:
            break
    return results, set(active_centroids)


def _compute_inertia(clusters: Sequence[_Cluster]) -> float:
    """Return the sum of squared distances to the cluster means."""
    return sum(max(c.squares - c.size * c.movement, 0.0) for c in clusters)


def _cluster_sort_key(cluster_stats: _Cluster, tie_breaker: str | None) -> tuple:
    centroid = [round(coordinate, _DECIMALS - 1) for coordinate in cluster_stats.mean]
    return (centroid[0], cluster_stats.tie) if tie_breaker else tuple(centroid)


def _nested_literal(value, schema: str) -> Column:
    """Convert a nested Python value to a single literal that Spark parses once during planning."""
    return from_json(lit(json.dumps(value)), schema)


def _group(by: str | None) -> Column:
    return col(by) if by else lit("all")


def _standardize_features(
    features: Sequence[str], means: Column, scales: Column
) -> list[Column]:
    scores = [
        z_score(col(name), means[i], scales[i]) for i, name in enumerate(features)
    ]
    return [round_for_ranking(score, _DECIMALS) for score in scores]
