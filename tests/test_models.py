"""Test that models beat their baselines on held-out years, avoid target leakage, and handle edge-case rows."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from flightlens.models.airports import (
    PROFILE_FEATURES,
    cluster_airports,
    forecast_airport_delay,
)
from flightlens.models.flights import (
    CODE_COLUMNS,
    TIMETABLE_COLUMNS,
    carrier_airport_effects,
    predict_arrival_delay,
    predict_cancellation,
    predict_late_departure,
)
from flightlens.operators.filters import filter_since
from flightlens.sources.tables import read_table, table_path
from tests import odd_tables
from tests.support import assert_same_rows, flight, create_flights_df, to_sorted_rows


def load(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(table_path(data_dir, "flights"))
    return df.assign(year=pd.to_datetime(df.flight_date).dt.year)


def filter_departed_flights(df: pd.DataFrame) -> pd.DataFrame:
    return df[(df.cancelled == 0) & df.dep_delay.notna()]


def with_predictions(df: pd.DataFrame, predictions_df, join_keys) -> pd.DataFrame:
    """Join held-out rows to their predictions, asserting exactly one per row and no unmatched predictions."""
    joined_df = df[df.year >= 2008].merge(
        predictions_df.toArrow().to_pandas(),
        "outer",
        list(join_keys),
        validate="many_to_one",
        indicator="sides",
    )
    assert (joined_df.sides == "both").all()
    assert np.isfinite(joined_df[predictions_df.columns[-1]]).all()
    return joined_df


def mean_squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean()


def test_arrival_delay_model_beats_mean_delay_change_baseline(spark, medium_dir):
    df = filter_departed_flights(load(medium_dir))
    predictions_df = predict_arrival_delay(read_table(spark, medium_dir, "flights"))
    test_df = with_predictions(df, predictions_df, [*TIMETABLE_COLUMNS, "dep_delay"])
    baseline = test_df.dep_delay + (df.arr_delay - df.dep_delay)[df.year < 2008].mean()
    assert mean_squared_error(
        test_df.predicted_arr_delay, test_df.arr_delay
    ) < 0.97 * mean_squared_error(baseline, test_df.arr_delay)


def test_late_departure_model_beats_base_rate(spark, medium_dir):
    df = filter_departed_flights(load(medium_dir)).eval(
        "late = (dep_delay >= 15) * 1.0"
    )
    test_df = with_predictions(
        df,
        predict_late_departure(read_table(spark, medium_dir, "flights")),
        TIMETABLE_COLUMNS,
    )
    baseline = df.late[df.year < 2008].mean()
    assert test_df.late_probability.between(0, 1).all()
    assert mean_squared_error(
        test_df.late_probability, test_df.late
    ) < 0.98 * mean_squared_error(baseline, test_df.late)


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    predictions_df = predict_cancellation(read_table(spark, medium_dir, "flights"))
    test_df = with_predictions(load(medium_dir), predictions_df, TIMETABLE_COLUMNS)
    cancelled = test_df.cancelled != 0
    auc = (
        test_df.cancel_probability.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2
    ) / (~cancelled).sum()
    assert auc > 0.6
    assert 0.5 < test_df.cancel_probability.mean() / cancelled.mean() < 2


def test_forecast_beats_historical_mean_baseline(spark, medium_dir):
    df = filter_departed_flights(load(medium_dir))
    join_keys = ["origin", "flight_date"]
    test_df = with_predictions(
        df, forecast_airport_delay(read_table(spark, medium_dir, "flights")), join_keys
    )
    assert np.allclose(
        test_df.actual_delay, test_df.groupby(join_keys).dep_delay.transform("mean")
    )
    assert (
        test_df.flight_count == test_df.groupby(join_keys).dep_delay.transform("size")
    ).all()
    baseline = df.dep_delay[df.year < 2008].mean()
    assert mean_squared_error(
        test_df.forecast_delay, test_df.actual_delay
    ) < mean_squared_error(baseline, test_df.actual_delay)


@pytest.mark.parametrize(
    ("predict", "outcomes"),
    [
        (predict_arrival_delay, {"arr_delay": "NULL"}),
        (predict_late_departure, {"dep_delay": "20 - dep_delay", "arr_delay": "NULL"}),
        (
            predict_cancellation,
            {"cancelled": "1 - cancelled", "dep_delay": "NULL", "arr_delay": "NULL"},
        ),
    ],
)
def test_predictions_have_no_target_leakage(spark, odd_dir, predict, outcomes):
    flights_df = read_table(spark, odd_dir, "flights")
    perturbed_df = flights_df.withColumns(
        {
            name: expr(f"if(year(flight_date) >= 2008, {value}, {name})")
            for name, value in outcomes.items()
        }
    )
    assert_same_rows(predict(perturbed_df), predict(flights_df))


def test_forecast_ignores_same_day_and_future_delays(spark, odd_dir):
    flights_df = read_table(spark, odd_dir, "flights")
    cutoff_date = date(2008, 2, 25)
    extra_delay = when(col("flight_date") >= cutoff_date, 100).otherwise(0)
    expected_df, actual_df = (
        forecast_airport_delay(df)
        .where(col("flight_date") <= cutoff_date)
        .drop("actual_delay")
        for df in (
            flights_df,
            flights_df.withColumn("dep_delay", col("dep_delay") + extra_delay),
        )
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "predict",
    [
        predict_arrival_delay,
        predict_late_departure,
        predict_cancellation,
        forecast_airport_delay,
    ],
)
@pytest.mark.parametrize(
    "history",
    [[], ["1,ZZ,P,Q,2007-05-01,0800,3,3,0"]],
    ids=["no_history", "one_flight"],
)
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, odd_dir, predict, history
):
    flights_df = filter_since(read_table(spark, odd_dir, "flights"), 2008).union(
        create_flights_df(spark, history)
    )
    predictions = predict(flights_df).toArrow().columns[-1].to_numpy()
    assert len(predictions) and np.isfinite(predictions).all()


def compute_exact_effects(data_dir: str) -> list[tuple]:
    df = load(data_dir).query("cancelled == 0 and arr_delay.notna()")
    design_df = pd.get_dummies(df[list(CODE_COLUMNS)], prefix_sep="=", dtype=float)
    matrix = design_df.to_numpy()
    coefficients = np.linalg.solve(
        matrix.T @ matrix + 100 * np.eye(matrix.shape[1]),
        matrix.T @ (df.arr_delay - df.arr_delay.mean()),
    )
    return [
        (*level.split("=", 1), int(design_df[level].sum()), float(x))
        for level, x in zip(design_df, coefficients)
    ]


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    effects_df = carrier_airport_effects(read_table(spark, data_dir, "flights"))
    assert_same_rows(effects_df, compute_exact_effects(data_dir), tolerance=1e-6)


def test_effects_match_ridge_solution_above_direct_solver_feature_limit(
    spark, tmp_path
):
    lines = [
        f"1,C{n % 3},{'HUB' if n % 3 else n},D{n % 2200},,,,{n * n % 97},0"
        for n in range(6600)
    ]
    data_dir = odd_tables.write(tmp_path, {"flights": list(map(flight, lines))})
    effects_df = carrier_airport_effects(read_table(spark, data_dir, "flights"))
    for actual, expected in zip(
        to_sorted_rows(effects_df),
        to_sorted_rows(compute_exact_effects(data_dir)),
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=0.001)


def test_kmeans_converges_with_low_within_cluster_variance(spark, medium_dir):
    airports_df = (
        cluster_airports(read_table(spark, medium_dir, "flights")).toArrow().to_pandas()
    )
    points = airports_df[list(PROFILE_FEATURES)].to_numpy()
    centroids = airports_df.groupby("cluster_id")[list(PROFILE_FEATURES)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == airports_df.cluster_id).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_clustering_excludes_airports_with_missing_features(spark):
    lines = [
        "1,AA,ORD,LAX,,0800,15,,0",
        "2,AA,ORD,LAX,,1159,14,,0",
        "3,AA,ORD,LAX,,1200,99,,0",
        "4,AA,ORD,LAX,,1300,0,,0",
        "5,AA,ORD,LAX,,1300,99,,1",
        "6,AA,LAX,ORD,,0800,0,,0",
    ]
    assert_same_rows(
        cluster_airports(create_flights_df(spark, lines)), [("ORD", 0.5, 0.0, 0.2, 0)]
    )
