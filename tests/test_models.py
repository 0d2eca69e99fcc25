"""Test that models beat simple baselines on sample data, avoid data leakage, and work after being saved and reloaded."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegressionModel

from quadrat.jobs import learning
from quadrat.jobs.inputs_sql import IN_AREA, IN_QUARTER, TRIPS, typed_trips
from quadrat.jobs.patterns_sql import SCORED_DAYS
from quadrat.models import mixture
from quadrat.models.centers import assign_to_centers
from quadrat.models.mixture import score_with_mixture
from quadrat.models.summary import choose_initial_centers, summarize_tiles
from quadrat.models.travel_time import predict_travel_time
from tests.support import (
    point_table,
    collect_sorted_rows,
    run_sql,
    sample_data_path,
    make_trip,
    write_tables,
)

CELL_DAY = ["cell_x", "cell_y", "pickup_date"]
FIRST_FORECAST = date(2012, 3, 18)


@pytest.fixture(scope="module")
def source() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="module")
def pickups(source) -> np.ndarray:
    return (
        run_sql(f"SELECT x, y FROM {TRIPS} WHERE {IN_AREA}", source)
        .to_pandas()
        .to_numpy()
    )


@pytest.fixture(scope="module")
def cell_days(source):
    columns = "cell_x, cell_y, map AS pickup_date, c, coalesce(g_score > 1.96, false) AS was_hot"
    return run_sql(f"SELECT {columns} FROM {SCORED_DAYS}", source).to_pandas()


@pytest.fixture(scope="module")
def source_without_future(source, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("past")
    trips = pq.read_table(f"{source}/trips.parquet")
    is_before_cutoff = pc.less(
        pc.utf8_trim_whitespace(trips["pickup_time"]), str(FIRST_FORECAST)
    )
    pq.write_table(trips.filter(is_before_cutoff), output_dir / "trips.parquet")
    return str(output_dir)


def log_densities(points, weights, means, covariances) -> np.ndarray:
    offsets = points[:, None] - means
    exponents = (
        np.einsum("nki,kij,nkj->nk", offsets, np.linalg.inv(covariances), offsets) / 2
    )
    return np.logaddexp.reduce(
        np.log(weights / (2 * np.pi * np.sqrt(np.linalg.det(covariances)))) - exponents,
        axis=1,
    )


def test_kmeans_converges_and_reports_exact_cluster_statistics(
    spark, source, pickups, tmp_path
):
    model = (
        learning.pickup_kmeans(spark, source, str(tmp_path))
        .toPandas()
        .sort_values("cluster_no")
    )
    centers = model[["center_x", "center_y"]].to_numpy()
    squared_distances = ((pickups[:, None] - centers) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    squared_errors = squared_distances.min(axis=1)
    sse_after_update = sum(
        pickups[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(20)
    )

    assert list(model.cluster_no) == list(range(1, 21)) and centers.tolist() == sorted(
        centers.tolist()
    )
    assert list(model.pickups) == list(np.bincount(labels))
    assert list(model.squared_error) == pytest.approx(
        np.bincount(labels, squared_errors)
    )
    assert 0.99 * squared_errors.sum() <= sse_after_update
    assert squared_errors.mean() <= 0.04 * pickups.var(axis=0).sum()
    assigned = assign_to_centers(
        point_table(spark, pickups[:50].tolist()), spark.read.parquet(str(tmp_path))
    )
    assert collect_sorted_rows(assigned, "point_id", "cluster_no") == list(
        enumerate(labels[:50] + 1)
    )


def test_too_few_distinct_points_yield_one_center_each_and_empty_mixture(
    spark, tmp_path
):
    xs = [-73.98541] * 3 + [-73.98542, -73.98543, -73.8]
    small_source = write_tables(
        tmp_path,
        trips=[make_trip(n, point=f"({x},40.7551)") for n, x in enumerate(xs)]
        + [make_trip(9, point="")],
    )
    assert collect_sorted_rows(learning.pickup_kmeans(spark, small_source)) == [
        (cluster_no, x, 40.7551, xs.count(x), 0.0)
        for cluster_no, x in enumerate(sorted(set(xs)), 1)
    ]
    assert learning.pickup_mixture(spark, small_source).count() == 0


def test_mixture_beats_single_gaussian_without_degenerate_components(
    spark, source, pickups, tmp_path
):
    model = (
        learning.pickup_mixture(spark, source, str(tmp_path))
        .toPandas()
        .sort_values("component_no")
    )
    covariances = (
        model[["var_x", "cov_xy", "cov_xy", "var_y"]].to_numpy().reshape(-1, 2, 2)
    )
    mixture_logpdf = log_densities(
        pickups,
        model.weight.to_numpy(),
        model[["mean_x", "mean_y"]].to_numpy(),
        covariances,
    )
    baseline_logpdf = log_densities(
        pickups,
        np.ones(1),
        pickups.mean(axis=0)[None],
        np.cov(pickups.T, bias=True)[None],
    )

    assert (
        len(model) == 12
        and model.weight.is_monotonic_decreasing
        and model.weight.min() > 0
    )
    assert model.weight.sum() == pytest.approx(1)
    assert np.linalg.eigvalsh(covariances).min() >= 1e-8
    assert mixture_logpdf.mean() - baseline_logpdf.mean() >= 1.8
    scored = score_with_mixture(
        point_table(spark, pickups[:50].tolist()), spark.read.parquet(str(tmp_path))
    )
    assert [
        value for _, value in collect_sorted_rows(scored, "point_id", "log_density")
    ] == pytest.approx(mixture_logpdf[:50])


def test_initial_centers_include_low_weight_outlier_tile(spark):
    dense_points = spark.range(30_000).selectExpr(
        "id % 100 / 1e2 AS x", "id % 10000 DIV 100 / 1e2 AS y"
    )
    tiles = summarize_tiles(
        dense_points.union(point_table(spark, [(500.0, 500.0)]).drop("point_id")), 0.005
    )
    assert (500.0, 500.0) in choose_initial_centers(tiles, 2)


def test_fit_mixture_handles_single_tile_and_raises_on_non_convergence(
    spark, monkeypatch
):
    points = point_table(spark, [(n / 1e5, 0.0) for n in range(3)])
    weights = [row.weight for row in mixture.fit_mixture(points, 3, step=1.0).collect()]
    assert len(weights) == 3 and min(weights) > 0 and sum(weights) == pytest.approx(1)
    monkeypatch.setattr(mixture, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        mixture.fit_mixture(points, 3, step=1.0)


def test_demand_forecast_beats_mean_baseline_without_leakage(
    spark, source, source_without_future, cell_days
):
    forecasts = learning.cell_demand_forecast(spark, source)
    means = (
        cell_days[cell_days.pickup_date < FIRST_FORECAST]
        .groupby(CELL_DAY[:2])
        .c.mean()
        .rename("usual")
    )
    expected = cell_days[cell_days.pickup_date >= FIRST_FORECAST].join(
        means[means > 0], on=CELL_DAY[:2], how="inner"
    )
    results = forecasts.toPandas().merge(expected, how="outer")

    assert (results.actual == results.c).all() and (results.forecast >= 0).all()
    assert (results.forecast - results.actual).abs().sum() <= 0.9 * (
        results.usual - results.actual
    ).abs().sum()
    history_only_forecasts = learning.cell_demand_forecast(spark, source_without_future)
    assert collect_sorted_rows(
        history_only_forecasts, *CELL_DAY, "forecast"
    ) == collect_sorted_rows(forecasts, *CELL_DAY, "forecast")


def test_hot_cell_forecast_beats_persistence_baseline_without_leakage(
    spark, source, source_without_future, cell_days
):
    lagged = cell_days.assign(
        pickup_date=cell_days.pickup_date + timedelta(1), before=cell_days.was_hot
    )
    forecasts = learning.next_day_hot_cells(spark, source).toPandas()
    results = forecasts.merge(cell_days).merge(lagged[[*CELL_DAY, "before"]])

    assert (
        len(results) == 3_321 * 14
        and (results.is_hot == results.was_hot).all()
        and results.hot_chance.between(0, 1).all()
    )
    assert ((results.hot_chance - results.is_hot) ** 2).mean() <= 0.8 * (
        results.before != results.is_hot
    ).mean()
    history_only_forecasts = learning.next_day_hot_cells(
        spark, source_without_future
    ).toPandas()
    first_day = results[results.pickup_date == FIRST_FORECAST].merge(
        history_only_forecasts, on=CELL_DAY
    )
    assert list(first_day.hot_chance_x) == pytest.approx(
        list(first_day.hot_chance_y), abs=1e-9
    )


def test_travel_time_model_halves_mae_of_median_baseline(spark, source, tmp_path):
    trips = run_sql(
        f"""
        SELECT DISTINCT trip_id, a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y, pickup_ts,
            date_diff('second', pickup_ts, dropoff_ts) AS seconds
        FROM (FROM {TRIPS} WHERE {IN_AREA} AND {IN_QUARTER}) a
        JOIN (FROM {typed_trips(end="dropoff")} WHERE {IN_AREA}) b USING (trip_id)
        WHERE seconds BETWEEN 1 AND 10800
        """,
        source,
    )
    is_march = pc.equal(pc.month(trips["pickup_ts"]), 3)
    median = np.median(trips.filter(pc.invert(is_march))["seconds"])
    predictions = learning.travel_time_model(
        spark, source, str(tmp_path / "model")
    ).toPandas()
    coordinate_schema = "from_x double, from_y double, to_x double, to_y double"
    holdout_trips = spark.createDataFrame(
        trips.filter(is_march),
        f"trip_id long, {coordinate_schema}, pickup_ts timestamp_ntz, seconds long",
    )
    rescored = predict_travel_time(
        holdout_trips, LinearRegressionModel.load(str(tmp_path / "model"))
    )
    results = predictions.merge(
        rescored.drop("pickup_ts").toPandas(),
        on="trip_id",
        how="outer",
        suffixes=("", "_again"),
    )

    assert (results.actual_seconds == results.seconds).all()
    assert list(results.predicted_seconds) == pytest.approx(
        list(results.predicted_seconds_again)
    )
    assert (results.predicted_seconds - results.seconds).abs().mean() <= 0.5 * (
        median - results.seconds
    ).abs().mean()


@pytest.mark.parametrize(
    ("months", "expected"), [((3,), []), ((2, 3), [(3, 600, pytest.approx(600))])]
)
def test_travel_time_model_handles_zero_or_one_training_trip(
    spark, tmp_path, months, expected
):
    trips = [
        make_trip(
            month,
            f"2012-0{month}-05 10:00:00",
            dropoff_time=f"2012-0{month}-05 10:10:00",
            dropoff_point="(-73.9,40.7)",
        )
        for month in months
    ]
    assert (
        collect_sorted_rows(
            learning.travel_time_model(spark, write_tables(tmp_path, trips=trips * 2))
        )
        == expected
    )
