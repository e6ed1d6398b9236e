"""Yearly crash forecasts by country."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from crashlake.functions.basics import is_non_empty, known_sum
from crashlake.scratch import pin
from crashlake.warehouse.curation import read_crashes

log = logging.getLogger(__name__)

HORIZON_YEARS = 5
TRAINING_YEARS = 10
# Slopes within this many standard errors of zero, assuming Poisson noise, become zero; larger ones are shrunk.
SIGNIFICANT_ERRORS = 3
# Fraction of the slope carried over from one forecast year to the next.
TREND_DAMPING = 0.8


def _damped_trend(total: Column, moment: Column, years_ahead: Column) -> Column:
    """Extrapolate a damped least-squares trend from the sum and centred moment of the training counts."""
    year_sum_of_squares = TRAINING_YEARS * (TRAINING_YEARS**2 - 1) / 12
    mean = total / TRAINING_YEARS
    slope = moment / year_sum_of_squares
    shrinkage = try_divide(
        SIGNIFICANT_ERRORS**2 * mean / year_sum_of_squares, slope * slope
    )
    shrunk_slope = slope * greatest(1 - shrinkage, lit(0.0))
    damped_horizon = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, years_ahead)) / (1 - TREND_DAMPING)
    )
    return greatest(
        mean + shrunk_slope * ((TRAINING_YEARS - 1) / 2 + damped_horizon), lit(0.0)
    )


def forecast_yearly_crashes(crashes: DataFrame) -> DataFrame:
    """Backtest the last five years and forecast the next five for each country.

    Each fit uses the preceding ten years. It needs only two sums per country, and years without
    crashes contribute nothing to them, so the full time series is never materialized.
    """
    counts = pin(crashes.groupBy("country", "year").count())
    country_counts = counts.filter(is_non_empty("country")).withColumn(
        "last_year", counts.agg(F.max("year")).scalar()
    )
    forecast_origins = array(col("last_year") - HORIZON_YEARS, "last_year")
    lag_years = col("origin") - col("year")
    training_count = when(lag_years.between(0, TRAINING_YEARS - 1), col("count"))
    actuals = [
        known_sum(when(lag_years == -step, col("count")))
        for step in range(1, HORIZON_YEARS + 1)
    ]
    fit_stats = (
        country_counts.withColumn("origin", explode(forecast_origins))
        .groupBy("country", "origin", "last_year")
        .agg(
            known_sum(training_count).alias("total"),
            known_sum(training_count * ((TRAINING_YEARS - 1) / 2 - lag_years)).alias(
                "moment"
            ),
            array(actuals).alias("outcomes"),
        )
    )
    years_ahead = col("index") + 1
    return fit_stats.select(
        "*", posexplode("outcomes").alias("index", "outcome")
    ).select(
        "country",
        (col("origin") + years_ahead).alias("year"),
        when(col("origin") < col("last_year"), col("outcome")).alias("actual"),
        _damped_trend(col("total"), col("moment"), years_ahead).alias("predicted"),
    )


def country_crash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's yearly crashes five years ahead and log the backtest RMSE."""
    forecasts = forecast_yearly_crashes(read_crashes(spark, data_dir))
    (rmse,) = forecasts.agg(
        sqrt(avg(F.pow(col("predicted") - col("actual"), 2)))
    ).first()
    log.info(
        "Root mean squared error of the backtest, in crashes per country and year: %s",
        rmse,
    )
    return forecasts
