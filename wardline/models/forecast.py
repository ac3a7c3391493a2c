"""Daily admission forecasts per ward: a smoothed level times day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null, array_sum
from wardline.plans.wards import daily_admissions
from wardline.sources.scratch import stage

_LEVEL_HALF_LIFE_DAYS = 28
# A small ward's weekday pattern is mostly noise, so each ward is shrunk towards a hospital-wide
# prior with the weight of this many admissions.
_HOSPITAL_PATTERN_WEIGHT = 70


def backtest(
    stays: DataFrame, first_day: date, last_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast the days after ``last_day`` from the history since ``first_day``.

    Returns:
        One row per ``forecast_date`` for each ward with history: the ``forecast``, the ``baseline``
        (the mean over all days of the history) and the ``actual_admissions`` recorded so far.
    """
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]
    if len(days) < 7:
        raise ValueError("the history must cover every day of the week")
    daily_counts = stage(daily_admissions(stays.where(all_not_null("ward"))))
    ward_params = _fit(
        daily_counts.where(F.col("report_date").between(first_day, last_day)), days
    )

    horizon = F.sequence(
        F.lit(last_day + timedelta(1)), F.lit(last_day + timedelta(horizon_days))
    )
    forecast = F.col("level") * F.get("pattern", F.weekday("forecast_date"))
    actuals = daily_counts.withColumnRenamed("report_date", "forecast_date")
    return (
        ward_params.withColumn("forecast_date", F.explode(horizon))
        .join(actuals, ["ward", "forecast_date"], "left")
        .select(
            "ward",
            "forecast_date",
            F.zeroifnull("admissions").alias("actual_admissions"),
            (F.col("total") / len(days)).alias("baseline"),
            F.round(forecast, 4).alias("forecast"),
        )
    )


def _fit(history: DataFrame, days: list[date]) -> DataFrame:
    """Compute each ward's ``total`` admissions, ``pattern`` (seven weekday factors) and ``level``.

    The level is the exponentially weighted sum of admissions divided by that of the weekday
    factors. Weights are derived from the calendar, so days without admissions need no rows.
    """
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_DAYS)
    lags_by_weekday = [
        [(days[-1] - day).days for day in days if day.weekday() == n] for n in range(7)
    ]
    day_counts = F.lit([len(lags) for lags in lags_by_weekday])
    weights = F.lit([sum(decay**lag for lag in lags) for lags in lags_by_weekday])

    admissions = F.col("admissions")
    weekday = F.weekday("report_date")
    by_weekday = F.array(
        *(F.zeroifnull(F.sum(F.when(weekday == n, admissions))) for n in range(7))
    )
    (hospital_counts,) = history.agg(by_weekday).first()
    prior = F.lit(
        [
            _HOSPITAL_PATTERN_WEIGHT * count / max(sum(hospital_counts), 1)
            for count in hospital_counts
        ]
    )

    def compute_weekday_factor(count: Column, index: Column) -> Column:
        return (count + prior[index]) / day_counts[index]

    recency_weight = F.pow(F.lit(decay), F.datediff(F.lit(days[-1]), "report_date"))
    weighted_factors = F.zip_with(
        "pattern", weights, lambda factor, weight: factor * weight
    )
    return (
        history.groupBy("ward")
        .agg(
            F.sum(admissions).alias("total"),
            F.sum(admissions * recency_weight).alias("recent"),
            by_weekday.alias("by_weekday"),
        )
        .withColumn("pattern", F.transform("by_weekday", compute_weekday_factor))
        .withColumn("level", F.col("recent") / array_sum(weighted_factors))
    )
