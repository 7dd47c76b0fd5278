"""Tests for tree forecast accuracy with full-size models and invariants with small ensembles."""

from __future__ import annotations

import re
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector

from demandloom.operators import binned_trees, tree_forecasts
from demandloom.operators.binned_trees import (
    TreeEnsembleModel,
    can_fit_binned,
    fit_binned,
)
from demandloom.operators.frames import create_literal_df
from demandloom.operators.tree_forecasts import (
    FeatureSpec,
    default_estimators,
    fit_forecasters,
)
from demandloom.operators.windows import split_train_test
from demandloom.plans.daily import models, strategies
from demandloom.plans.daily.demand import materialize_holdout
from demandloom.plans.regional.forecasts import branch_cluster_monthly_forecast
from demandloom.session import run_concurrently
from demandloom.sources.model_store import load_forecaster, save_forecaster
from tests.support import (
    assert_same_frame,
    day,
    run_sql_definition,
    capture_executed_plans,
    to_sorted_pandas,
    month,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def quick(spark) -> dict:
    boosted, forest = default_estimators().values()
    return {
        "boosted": boosted.setMaxIter(4),
        "forest": forest.setNumTrees(4).setMaxDepth(4),
    }


def compute_error_metrics(
    forecast: pd.DataFrame, key: str = "unique_id"
) -> tuple[float, float, float]:
    """Return the MAE, MAPE and weighted RMSE of a forecast."""
    scored = forecast.dropna(subset="y")
    abs_error = (scored.y - scored.y_pred).abs()
    rmse = (abs_error**2).groupby(scored[key]).transform("mean") ** 0.5
    return (
        abs_error.mean(),
        (abs_error / scored.y.abs().clip(2**-52)).mean(),
        rmse.mean(),
    )


def expected_week(input_dir: str) -> pd.DataFrame:
    """Return ``y`` and the moving ``average`` for the week after each series' training period."""
    demand = run_sql_definition(input_dir, "holdout_split", "ds")
    rows = [
        (
            series_id,
            group.ds.max() + pd.Timedelta(days=step),
            step,
            group.y.tail(3).mean(),
        )
        for series_id, group in demand[~demand.is_test].groupby("unique_id")
        for step in range(1, 8)
    ]
    week = pd.DataFrame(rows, columns=["unique_id", "ds", "step", "average"])
    return week.merge(demand[["unique_id", "ds", "y"]], how="left")


def test_full_size_models_outperform_moving_average(spark, medium_dir):
    week = expected_week(medium_dir)
    demand = run_sql_definition(medium_dir, "holdout_split")
    boosted, forest = run_concurrently(
        spark,
        lambda: to_sorted_pandas(models.boosted_tree_forecast(spark, medium_dir)),
        lambda: to_sorted_pandas(models.random_forest_forecast(spark, medium_dir)),
    )
    for forecast in (boosted, forest):
        assert_same_frame(forecast, week.drop(columns="average"))
        assert np.isfinite(forecast.y_pred).all()
        assert (
            compute_error_metrics(forecast)[0]
            < 0.9 * (week.y - week.average).abs().mean()
        )
    assert forest.y_pred.between(*demand[~demand.is_test].y.agg(["min", "max"])).all()


def test_recursive_step_matches_one_step_forecast_on_extended_history(spark, quick):
    spec = FeatureSpec("key", "ds", "y", "day", lags=(1, 7), calendar=["day_of_week"])
    rng = np.random.default_rng(8)
    lengths = {"long": 200, "mid": 26, "new": 1}
    rows = [
        (key, day(i), rng.gamma(i % 7 + 1))
        for key, n in lengths.items()
        for i in range(n)
    ]
    schema = "key string, ds date, y double"
    history = create_literal_df(spark, rows, schema)
    for forecaster in fit_forecasters(history, spec, quick):
        three_step = collect_sorted_rows(
            forecaster.forecast(history, 3), "step", "key", "ds", "y_pred"
        )
        extended = create_literal_df(
            spark, rows + [row[1:] for row in three_step[:6]], schema
        )
        one_step = collect_sorted_rows(
            forecaster.forecast(extended, 1), "key", "ds", "y_pred"
        )
        assert one_step == [
            (key, ds, pytest.approx(y_pred)) for _, key, ds, y_pred in three_step[6:]
        ]


def test_training_and_inference_use_same_features(spark):
    spec = FeatureSpec("key", "ds", "y", "day", lags=(), calendar=())
    cycle = [3.0, 50, 7, 20, 0, 90, 11, 35, 64, 1, 28]
    rows = [("a", day(i), float(cycle[i % 11])) for i in range(1100)]
    history = create_literal_df(spark, rows, "key string, ds date, y double")
    tree = (
        default_estimators()["forest"]
        .setNumTrees(1)
        .setBootstrap(False)
        .setMaxDepth(12)
    )
    (forecaster,) = fit_forecasters(history, spec, {"tree": tree})
    predictions = collect_sorted_rows(forecaster.forecast(history, 7), "step", "y_pred")
    assert [y_pred for _, y_pred in predictions] == pytest.approx(cycle[:7], abs=0.5)


def test_predictions_are_independent_of_cluster_size(
    spark, quick, configure, monkeypatch
):
    spec = FeatureSpec("key", "ds", "y", "day", lags=(1, 7), calendar=["day_of_week"])
    history = spark.range(60_000).selectExpr(
        "id % 300 as key",
        "date_from_unix_date(int(id div 300)) as ds",
        "hash(id) % 50 / 4 as y",
    )

    def fit_and_predict(cores: int) -> list[list[tuple]]:
        configure("spark.sql.shuffle.partitions", str(cores))
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        forecasters = fit_forecasters(history.repartition(cores), spec, quick)
        return [
            collect_sorted_rows(forecaster.forecast(history, 1))
            for forecaster in forecasters
        ]

    for single_core, multi_core in zip(
        fit_and_predict(1), fit_and_predict(6), strict=True
    ):
        assert single_core == [
            (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in multi_core
        ]


def test_predictions_are_independent_of_holdout_values_and_row_order(
    spark, awkward_dir, tmp_path, quick
):
    demand = run_sql_definition(awkward_dir, "holdout_split", "ds")
    demand.loc[demand.is_test, "y"] += 1000
    perturbed_dir = write_inputs(
        tmp_path, daily_demand=demand[["unique_id", "ds", "y"]].values.tolist()
    )

    def fit_and_predict(input_dir: str) -> list[tuple]:
        train_df, test_df = split_train_test(materialize_holdout(spark, input_dir))
        return collect_sorted_rows(
            models.train_models(train_df, quick)
            .holdout_forecast(train_df, test_df)
            .drop("y")
        )

    original, perturbed = run_concurrently(
        spark,
        lambda: fit_and_predict(awkward_dir),
        lambda: fit_and_predict(perturbed_dir),
    )
    assert original == perturbed


def test_strategies_are_scored_on_same_days(spark, awkward_dir, tmp_path, quick):
    comparison, segmented, pooled = run_concurrently(
        spark,
        lambda: to_sorted_pandas(
            strategies.compare_strategies(spark, awkward_dir, tmp_path, quick)
        ),
        lambda: to_sorted_pandas(
            strategies.segmented_forecast(spark, awkward_dir, estimators=quick)
        ),
        lambda: to_sorted_pandas(
            strategies.global_forecast(spark, awkward_dir, estimators=quick)
        ),
    )
    week = expected_week(awkward_dir).merge(
        run_sql_definition(awkward_dir, "history_segments")
    )
    assert_same_frame(segmented, week[["unique_id", "ds", "segment", "y"]])
    assert_same_frame(pooled, week.dropna(subset="y")[["unique_id", "ds", "y"]])
    expected_short = week[week.segment == "short"].rename(columns={"average": "y_pred"})
    moving_average_rows = segmented[segmented.model == "moving_average"]
    assert_same_frame(
        moving_average_rows, expected_short[["unique_id", "ds", "y_pred"]]
    )

    for row, forecast in zip(comparison.itertuples(), (segmented, pooled)):
        assert (row.n_series, row.n_scored) == (pooled.unique_id.nunique(), len(pooled))
        np.testing.assert_allclose(
            [row.weighted_rmse, *forecast.weighted_rmse],
            compute_error_metrics(forecast)[2],
        )
        assert_same_frame(
            pd.read_parquet(tmp_path / f"{row.strategy}_forecast"), forecast
        )
        scores = pd.read_parquet(
            tmp_path / "reports" / f"{row.strategy}_scores"
        ).set_index("model")
        assert set(forecast.model) - {"moving_average"} == {
            row.tree_model,
            scores.mape.idxmin(),
        }
    segmented_wins = comparison.weighted_rmse[0] < comparison.weighted_rmse[1]
    assert comparison.is_winner.tolist() == [segmented_wins, not segmented_wins]
    series_per_route = (
        pd.read_parquet(tmp_path / "reports" / "routes").groupby("route").n_series.sum()
    )
    assert series_per_route.to_dict() == {"moving_average": 6, "trees": 5}


def test_saved_best_model_reproduces_predictions_and_scores(
    spark, awkward_dir, tmp_path, quick
):
    scores = to_sorted_pandas(
        models.train_and_save_best_model(spark, awkward_dir, tmp_path, quick)
    )
    best = scores[scores.is_best].iloc[0]
    model_dir = f"{tmp_path}/{models.MODEL_FOLDER}"
    metrics = best[["mae", "mape", "weighted_rmse"]]
    _, metadata = load_forecaster(spark, model_dir)
    assert best.mape == scores.mape.min() and metadata["name"] == best.model
    assert metadata["metrics"] == metrics.to_dict() and metadata["features"][
        "lags"
    ] == [1, 3, 7]

    splits = split_train_test(materialize_holdout(spark, awkward_dir))
    reloaded_forecast = to_sorted_pandas(
        models.load_models(spark, model_dir).holdout_forecast(*splits)
    )
    assert compute_error_metrics(reloaded_forecast) == pytest.approx(metrics.tolist())

    forecast = to_sorted_pandas(
        models.forecast_from_saved_model(spark, awkward_dir, tmp_path)
    )
    demand = run_sql_definition(awkward_dir, "daily_sums")
    assert len(forecast) == 7 * demand.unique_id.nunique() and set(forecast.model) == {
        best.model
    }
    single_series_dir = write_inputs(
        tmp_path, daily_demand=demand[demand.unique_id == "s30"].values.tolist()
    )
    single_series_forecast = to_sorted_pandas(
        models.forecast_from_saved_model(spark, single_series_dir, tmp_path)
    )
    assert single_series_forecast.ds.min() == day(30)
    assert_same_frame(forecast[forecast.unique_id == "s30"], single_series_forecast)


def test_trains_and_forecasts_with_one_day_of_history(
    spark, tmp_path, quick, monkeypatch
):
    monkeypatch.setattr(models, "default_estimators", lambda: quick)
    input_dir = write_inputs(tmp_path, daily_demand=[("a", day(0), 5.0)])
    forecast = to_sorted_pandas(
        models.forecast_from_saved_model(spark, input_dir, tmp_path)
    )
    assert len(forecast) == 7 and np.isfinite(forecast.y_pred).all()
    scores = spark.read.parquet(f"{tmp_path}/reports/daily_scores")
    assert collect_sorted_rows(scores, "model", "n_scored", "mape", "is_best") == [
        ("boosted", 0, None, True),
        ("forest", 0, None, False),
    ]


def test_branch_cluster_forecast_covers_holdout_months(
    spark, small_dir, tmp_path, quick
):
    forecast = to_sorted_pandas(
        branch_cluster_monthly_forecast(spark, small_dir, tmp_path, estimators=quick)
    )
    sales = run_sql_definition(small_dir, "dated_sales").merge(
        pd.read_parquet(tmp_path / "branch_clusters")
    )
    rows = []
    for cluster_id, group in sales.groupby("cluster_id"):
        monthly_qty = (
            group.groupby("periodo")
            .qcom.sum()
            .rename(pd.Timestamp)
            .asfreq("MS", fill_value=0.0)
        )
        rows += [
            (cluster_id, period.date(), y)
            for period, y in monthly_qty.tail(7).items()
            if len(monthly_qty) > 7
        ]
    scores = pd.read_parquet(tmp_path / "reports" / "monthly_scores").set_index("model")
    assert set(forecast.model) == {"boosted", "forest"}
    for model, group in forecast.groupby("model"):
        assert_same_frame(
            group, pd.DataFrame(rows, columns=["cluster_id", "periodo", "y"])
        )
        reported_metrics = scores.loc[model, ["mae", "mape", "weighted_rmse"]].tolist()
        assert compute_error_metrics(group, "cluster_id") == pytest.approx(
            reported_metrics
        )
        assert set(group.is_best) == {model == scores.mape.idxmin()}


def test_branch_cluster_training_excludes_last_seven_months(spark, tmp_path, quick):
    def fit_and_predict(name: str, holdout_shift: float) -> list[tuple]:
        cluster_months = [(0, i) for i in range(40) if i != 5] + [
            (1, i) for i in range(33, 40)
        ]
        rows = [
            ("x", k, month(i), i % 5 + holdout_shift * (i >= 33), 2.0)
            for k, i in cluster_months
        ]
        schema = "xfantemit string, cluster_id int, periodo date, qcom double, sample_weight double"
        create_literal_df(spark, rows, schema).write.parquet(
            table_path := f"{tmp_path}/{name}"
        )
        forecast = branch_cluster_monthly_forecast(
            spark, tmp_path, None, table_path, quick
        )
        return collect_sorted_rows(forecast, "cluster_id", "model", "periodo", "y_pred")

    baseline = fit_and_predict("plain", 0.0)
    assert [row[0] for row in baseline] == [0] * 14 and baseline == fit_and_predict(
        "boosted", 900.0
    )


def make_weighted_examples(spark, n_rows: int = 4000):
    """Build weighted examples with so few feature values that any binning yields the same edges."""
    feature_exprs = [f"double(pmod(hash(id, {n}), {n}))" for n in (5, 12, 30)]
    return spark.range(n_rows, numPartitions=2).selectExpr(
        f"array({', '.join(feature_exprs)}) as features",
        f"{feature_exprs[0]} * {feature_exprs[1]} - sqrt({feature_exprs[2]}) * 7 + sin(id) * 5 as label",
        "label - 3 as deviation",
        "float(1 + id % 7 / 3) as weight",
        "hash(id) as lot",
    )


def collect_predictions(model, examples) -> np.ndarray:
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return to_sorted_pandas(
        predictions.select("lot", "prediction"), "lot"
    ).prediction.to_numpy()


@pytest.mark.parametrize("name", ["boosted", "forest"])
def test_binned_training_matches_mllib_predictions(spark, name, monkeypatch):
    monkeypatch.setattr(binned_trees, "_ROUNDS_PER_REWRITE", 2)
    boosted, forest = default_estimators().values()
    forest.setNumTrees(2).setMaxDepth(6).setBootstrap(False)
    estimator = (
        boosted.setMaxIter(4).setMinInstancesPerNode(400)
        if name == "boosted"
        else forest
    )
    examples = make_weighted_examples(spark)
    vectors = examples.withColumn("features", array_to_vector("features"))
    expected = collect_predictions(
        estimator.fit(vectors, {estimator.weightCol: "weight"}), examples
    )
    actual = collect_predictions(fit_binned(examples, estimator), examples)
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    assert can_fit_binned(estimator) and not can_fit_binned(
        estimator.setSubsamplingRate(0.5)
    )


def test_binned_forest_bagging_is_independent_of_partitioning(
    spark, quick, monkeypatch
):
    examples = make_weighted_examples(spark)
    trees = fit_binned(examples, quick["forest"]).getOrDefault("trees")
    monkeypatch.setattr(binned_trees, "_MIN_ROWS_PER_TASK", 1000)
    assert (
        fit_binned(examples.repartition(5), quick["forest"]).getOrDefault("trees")
        == trees
    )
    assert len({str(tree) for tree in trees}) == 4


def test_large_input_uses_binned_training_and_model_round_trips(
    spark, tmp_path, quick, monkeypatch
):
    monkeypatch.setattr(tree_forecasts, "BINNED_FROM_ROWS", 600)
    spec = FeatureSpec("key", "ds", "y", "day", lags=(1, 7), calendar=["day_of_week"])
    rows = [(key, day(i), float(i % 7 * key)) for key in (1, 2, 3) for i in range(200)]
    history = create_literal_df(spark, rows, "key int, ds date, y double")
    (forecaster,) = fit_forecasters(history, spec, {"boosted": quick["boosted"]})
    save_forecaster(spark, f"{tmp_path}/model", forecaster, {})
    loaded, _ = load_forecaster(spark, f"{tmp_path}/model")
    assert isinstance(loaded.model, TreeEnsembleModel)
    assert collect_sorted_rows(loaded.forecast(history, 2)) == collect_sorted_rows(
        forecaster.forecast(history, 2)
    )


def test_forecast_all_scans_history_once(spark, quick):
    spec = FeatureSpec("key", "ds", "y", "day", lags=(1, 7), calendar=["day_of_week"])
    rows = [(key, day(i), float(i % 7 * key)) for key in (1, 2) for i in range(60)]
    history = create_literal_df(spark, rows, "key int, ds date, y double")
    forecasters = fit_forecasters(history, spec, quick)
    actual = []

    def run_forecast() -> None:
        actual.extend(
            collect_sorted_rows(
                tree_forecasts.forecast_all(forecasters, history, spec, 2)
            )
        )

    assert (
        sum("Window" in plan for plan in capture_executed_plans(spark, run_forecast))
        == 1
    )
    assert "Window" not in get_physical_plan(
        tree_forecasts.forecast_all(forecasters, history, spec, 2)
    )
    assert actual == sorted(
        row
        for model in forecasters
        for row in collect_sorted_rows(model.forecast(history, 2))
    )


def test_models_share_binning_and_match_standalone_fits(spark, quick, monkeypatch):
    monkeypatch.setattr(tree_forecasts, "BINNED_FROM_ROWS", 600)
    monkeypatch.setattr(binned_trees, "_ROWS_FOR_EDGES", 40)
    spec = FeatureSpec("key", "ds", "y", "day", lags=(1,), calendar=(), mean_sizes=())
    lengths = {None: 300, **dict.fromkeys(range(30), 20)}
    rows = [
        (key, day(i), i * i % 47 / 4) for key, n in lengths.items() for i in range(n)
    ]
    history = create_literal_df(
        spark, [*rows, (None, None, 99.0)], "key int, ds date, y double"
    )
    forecasters = []
    mapped_dfs = []
    original_map_in_arrow = type(history).mapInArrow

    def spy_map_in_arrow(df, *args):
        mapped_dfs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(history), "mapInArrow", spy_map_in_arrow)
    plans = capture_executed_plans(
        spark, lambda: forecasters.extend(fit_forecasters(history, spec, quick))
    )
    assert len(mapped_dfs) == 1
    assert not any("WriteFiles" in plan for plan in plans)

    examples = tree_forecasts.with_features(history, spec).selectExpr(
        "array(coalesce(lag_1, 0d), coalesce(expanding_mean, 0d)) as features",
        "y as label",
        "y - coalesce(expanding_mean, 0d) as deviation",
        "float(1) as weight",
        "hash(key, ds) as lot",
    )
    for forecaster, estimator in zip(forecasters, quick.values(), strict=True):
        standalone_model = fit_binned(examples, estimator)
        assert forecaster.model.getOrDefault("trees") == standalone_model.getOrDefault(
            "trees"
        )


def test_each_route_is_computed_once_for_scoring_and_output(spark, awkward_dir, quick):
    def run_forecast() -> None:
        strategies.segmented_forecast(
            spark, awkward_dir, None, {"forest": quick["forest"]}
        )

    plans = capture_executed_plans(spark, run_forecast)
    assert sum("WindowGroupLimit" in plan for plan in plans) == 1
    (state_plan,) = [
        plan for plan in plans if "collect_list" in plan and "_from_end" in plan
    ]
    assert (
        len(re.findall(r"Window \(\d+\)", state_plan.partition("Initial Plan")[0])) == 1
    )


def test_speculative_root_split_reduces_passes_without_changing_trees(
    spark, monkeypatch
):
    booster = default_estimators()["boosted"].setMaxIter(6)
    examples = make_weighted_examples(spark)

    def fit_and_count_passes() -> tuple[list, int]:
        with patch.object(
            RDD, "reduce", autospec=True, side_effect=RDD.reduce
        ) as reduce_spy:
            return (
                fit_binned(examples, booster).getOrDefault("trees"),
                reduce_spy.call_count,
            )

    trees, n_passes = fit_and_count_passes()
    assert n_passes == 1 + 3 + 5 * 2
    no_split = binned_trees._TreeLevel(*map(np.array, ([0], [31], [True])))
    monkeypatch.setattr(binned_trees, "_likely_split", lambda *_: no_split)
    assert fit_and_count_passes() == (trees, 1 + 6 * 3)
