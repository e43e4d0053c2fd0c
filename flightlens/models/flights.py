"""Per-flight predictions, trained on the years before `since` and applied from that year onwards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, weekday

from flightlens.functions.values import parse_hour
from flightlens.models.additive import fit_ridge_model, fit_logistic_model
from flightlens.operators.filters import (
    filter_before,
    filter_since,
    filter_flown_with_delay,
)
from flightlens.operators.itineraries import DEFAULT_RULES
from flightlens.schema import FLIGHT_KEY, LATE_MINUTES

TIMETABLE_COLUMNS = (*FLIGHT_KEY, "crs_dep_time")
CODE_COLUMNS = ("carrier", "origin", "dest")

# The prior standard deviation of a level's effect on the log-odds is 1 / sqrt(10), or about one third.
_LOG_ODDS_PENALTY = 10.0


def _with_calendar_features(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {
            "hour": parse_hour(col("crs_dep_time")),
            "weekday": weekday("flight_date"),
            "month": month("flight_date"),
        }
    )


def _build_timetable(flights: DataFrame, since: int) -> DataFrame:
    return _with_calendar_features(
        filter_since(flights, since).select(*TIMETABLE_COLUMNS).distinct()
    )


def carrier_airport_effects(flights: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Estimate the arrival delay minutes added by each carrier, origin and destination, controlling for the others."""
    return fit_ridge_model(
        filter_flown_with_delay(flights, "arr_delay"),
        CODE_COLUMNS,
        col("arr_delay"),
        penalty,
    ).effects()


def predict_arrival_delay(
    flights: DataFrame, since: int = DEFAULT_RULES.year, penalty: float = 50.0
) -> DataFrame:
    """Predict a departed flight's arrival delay as its departure delay plus en-route carrier and airport effects."""
    departed = filter_flown_with_delay(flights, "dep_delay")
    training_flights = filter_flown_with_delay(
        filter_before(departed, since), "arr_delay"
    )
    model = fit_ridge_model(
        training_flights, CODE_COLUMNS, col("arr_delay") - col("dep_delay"), penalty
    )
    scored = model.predict(
        filter_since(departed, since)
        .select(*TIMETABLE_COLUMNS, "dep_delay")
        .distinct(),
        "en_route",
    )
    return scored.withColumn(
        "predicted_arr_delay", col("dep_delay") + col("en_route")
    ).drop("en_route")


def predict_late_departure(
    flights: DataFrame, since: int = DEFAULT_RULES.year
) -> DataFrame:
    """Predict each flight's probability of departing late from its carrier, origin, hour and weekday."""
    departed = filter_flown_with_delay(flights, "dep_delay")
    model = fit_logistic_model(
        _with_calendar_features(filter_before(departed, since)),
        ["carrier", "origin", "hour", "weekday"],
        col("dep_delay") >= LATE_MINUTES,
        _LOG_ODDS_PENALTY,
    )
    return model.predict(_build_timetable(departed, since), "late_probability").select(
        *TIMETABLE_COLUMNS, "late_probability"
    )


def predict_cancellation(
    flights: DataFrame, since: int = DEFAULT_RULES.year
) -> DataFrame:
    """Predict each flight's cancellation probability from its carrier, origin and month."""
    model = fit_logistic_model(
        _with_calendar_features(filter_before(flights, since)),
        ["carrier", "origin", "month"],
        col("cancelled") != 0,
        _LOG_ODDS_PENALTY,
    )
    return model.predict(_build_timetable(flights, since), "cancel_probability").select(
        *TIMETABLE_COLUMNS, "cancel_probability"
    )
