"""Airport clustering and next-day delay forecasting."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    month,
    try_divide,
    unix_date,
    weekday,
    when,
)

from flightlens.functions.values import parse_time
from flightlens.models.additive import fit_ridge_model
from flightlens.operators.filters import (
    filter_before,
    filter_dated,
    filter_since,
    filter_flown_with_delay,
    year_start_date,
)
from flightlens.operators.itineraries import DEFAULT_RULES
from flightlens.schema import LATE_MINUTES
from flightlens.workspace import checkpoint_and_aggregate, checkpoint

PROFILE_FEATURES = ("morning_late", "afternoon_late", "cancelled_share")

# Clip forecast inputs to this range, since an outlier such as a day-long delay has little predictive value.
TYPICAL_DELAY_RANGE = (-60.0, 240.0)
# Shrinkage priors: the flight counts at which a long-run effect and the recent residual each get half weight.
_LEVEL_PRIOR_FLIGHTS = 100.0
_SPELL_PRIOR_FLIGHTS = 10.0
# The recent residual (`spell`) sums trailing 1, 2 and 3-day windows, weighting yesterday by 3 and the day before by 2.
_SPELL_SPANS = (1, 2, 3)


def airport_profiles(
    flights: DataFrame, cutoff: int = DEFAULT_RULES.cutoff
) -> DataFrame:
    """Compute each origin's late departure rates before and after the cutoff, and its cancellation rate."""
    is_cancelled = col("cancelled") != 0
    hhmm = parse_time(col("crs_dep_time"))
    is_late = when(~is_cancelled, (col("dep_delay") >= LATE_MINUTES).cast("int"))
    profiles = flights.groupBy("origin").agg(
        avg(when(hhmm < cutoff, is_late)).alias("morning_late"),
        avg(when(hhmm > cutoff, is_late)).alias("afternoon_late"),
        avg(is_cancelled.cast("int")).alias("cancelled_share"),
    )
    return profiles.dropna()


def cluster_airports(
    flights: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return `airport_profiles` with a `cluster_id`, running k-means to convergence on the unscaled rates."""
    sorted_profiles = airport_profiles(flights).sortWithinPartitions("origin")
    profiles, distinct_count = checkpoint_and_aggregate(
        sorted_profiles, count_distinct(*PROFILE_FEATURES)
    )
    if distinct_count < 2:
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*PROFILE_FEATURES)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=300, tol=1e-9, predictionCol="cluster_id"
    ).fit(points)
    return model.transform(points).drop("features")


def forecast_airport_delay(
    flights: DataFrame,
    since: int = DEFAULT_RULES.year,
    typical_delays: tuple[float, float] = TYPICAL_DELAY_RANGE,
) -> DataFrame:
    """Return the mean departure delay and its day-ahead forecast per airport and day from `since` onwards.

    The forecast is a baseline for the airport, weekday and month, plus a fraction of the residual over the
    previous three days. The baseline and that fraction are fitted on the years before `since`, so no data
    leaks from the forecast day or later. Input delays are clipped to `typical_delays` for the forecast;
    `actual_delay` is never clipped.
    """
    low, high = typical_delays
    flight_count = col("flight_count")
    daily_delays = checkpoint(
        filter_dated(filter_flown_with_delay(flights, "dep_delay"))
        .groupBy("origin", "flight_date")
        .agg(
            count("*").alias("flight_count"),
            avg("dep_delay").alias("actual_delay"),
            avg(least(greatest("dep_delay", lit(low)), lit(high))).alias(
                "typical_delay"
            ),
        )
        .withColumns({"weekday": weekday("flight_date"), "month": month("flight_date")})
    )
    factors = ["origin", "weekday", "month"]
    baseline_model = fit_ridge_model(
        filter_before(daily_delays, since),
        factors,
        col("typical_delay"),
        _LEVEL_PRIOR_FLIGHTS,
        flight_count,
    )

    residual = col("typical_delay") - col("usual_delay")
    recent_residual = col("spell")
    trailing_windows = [
        Window.partitionBy("origin").orderBy("day").rangeBetween(-span, -1)
        for span in _SPELL_SPANS
    ]
    residual_sum = sum(
        coalesce(F.sum(flight_count * residual).over(window), lit(0.0))
        for window in trailing_windows
    )
    weight_sum = sum(
        coalesce(F.sum(flight_count).over(window), lit(0))
        for window in trailing_windows
    )
    daily_delays = baseline_model.predict(daily_delays, "usual_delay").withColumn(
        "day", unix_date("flight_date")
    )
    daily_delays = daily_delays.withColumn(
        "spell", residual_sum / (weight_sum + _SPELL_PRIOR_FLIGHTS)
    )

    # Fit the weighted least-squares slope of each day's residual on the recent residual.
    train_weight = when(col("flight_date") < year_start_date(since), flight_count)
    daily_delays, slope = checkpoint_and_aggregate(
        daily_delays,
        try_divide(
            F.sum(train_weight * recent_residual * residual),
            F.sum(train_weight * recent_residual * recent_residual),
        ),
    )
    persistence = min(max(slope or 0.0, 0.0), 1.0)

    forecast = (col("usual_delay") + persistence * recent_residual).alias(
        "forecast_delay"
    )
    return filter_since(daily_delays, since).select(
        "origin", "flight_date", flight_count, "actual_delay", forecast
    )
