"""Ward and physician workload metrics: census, admission surges, length of stay and case mix."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import (
    MAX_PLAUSIBLE_STAY_HOURS,
    all_not_null,
    diagnosis_category,
    plausible_age,
    plausible_stay_hours,
)
from wardline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_HOUR,
    MICROSECOND,
    month_start,
    whole_seconds_between,
)
from wardline.operators.joins import join_null_safe, union_by_name
from wardline.operators.periods import count_open_periods, split_by_day
from wardline.operators.quantiles import percentile, ranked_groups
from wardline.operators.standardizing import observed_and_expected
from wardline.sources.scratch import stage


def daily_admissions(stays: DataFrame) -> DataFrame:
    """Count stays per ``report_date`` and ``ward``, excluding those with a null admission time."""
    return (
        stays.where(all_not_null("admit_ts"))
        .groupBy(F.to_date("admit_ts").alias("report_date"), "ward")
        .agg(F.count("*").alias("admissions"))
    )


def arrival_windows(stays: DataFrame) -> DataFrame:
    """Count admissions and distinct patients per ward in six-hour windows sliding by two hours."""
    return (
        stays.groupBy(F.window("admit_ts", "6 hours", "2 hours"), "ward")
        .agg(
            F.count("*").alias("admissions"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "ward",
            "admissions",
            "patients",
        )
    )


def _patient_hours() -> Column:
    return (F.sum(F.col("open_periods") * F.col("micros")) / MICROS_PER_HOUR).alias(
        "patient_hours"
    )


def census(stays: DataFrame, max_stay: timedelta = 365 * DAY) -> DataFrame:
    """Compute the midnight census, peak census and patient hours per ward and day.

    A stay counts from admission (inclusive) to discharge (exclusive).
    """
    spans_midnight = F.col("since") <= F.col("report_date").cast("timestamp")
    midnight_count = F.when(spans_midnight, F.col("open_periods")).otherwise(0)
    bounded_stays = stays.where(F.col("discharge_ts") <= F.col("admit_ts") + max_stay)
    return (
        split_by_day(
            count_open_periods(bounded_stays, ["ward"], "admit_ts", "discharge_ts"),
            "since",
            "until",
        )
        .groupBy("report_date", "ward")
        .agg(
            F.max(midnight_count).alias("midnight_census"),
            F.max("open_periods").alias("peak_census"),
            _patient_hours(),
        )
    )


def _is_implausible(as_of: Column) -> Column:
    """Flag stays whose length is negative or over a year, measuring open stays up to ``as_of``."""
    max_discharge_ts = F.col("admit_ts") + MAX_PLAUSIBLE_STAY_HOURS * HOUR
    return ~F.coalesce("discharge_ts", as_of).between(
        F.col("admit_ts"), max_discharge_ts
    )


def physician_caseload(
    stays: DataFrame, since: datetime, cutoff: datetime
) -> DataFrame:
    """Compute days with inpatients, peak caseload and patient hours per physician and month.

    Stays are clipped to the range from ``since`` to ``cutoff``, and open stays end at ``cutoff``.
    Hours from open stays and implausibly long stays are also reported separately.
    """

    def sum_hours(flag: str) -> Column:
        return (F.sum(F.col(flag) * F.col("micros")) / MICROS_PER_HOUR).alias(
            f"{flag}_hours"
        )

    clipped = stays.where(all_not_null("physician_id", "admit_ts")).withColumns(
        {
            "start": F.greatest("admit_ts", F.lit(since)),
            "end": F.least("discharge_ts", F.lit(cutoff)),
        }
    )
    flags = {
        "open_stay": F.isnull("discharge_ts"),
        "implausible": _is_implausible(F.lit(cutoff)),
    }
    caseloads = count_open_periods(clipped, ["physician_id"], "start", "end", **flags)
    return (
        split_by_day(caseloads, "since", "until")
        .groupBy("physician_id", month_start("report_date").alias("month_start"))
        .agg(
            F.count_distinct("report_date").alias("days_with_patients"),
            F.max("open_periods").alias("peak_caseload"),
            _patient_hours(),
            *map(sum_hours, flags),
        )
    )


def excess_bed_days(stays: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare observed with case-mix-adjusted expected bed days per ward and discharge month.

    The expected length of stay is the hospital-wide mean for the diagnosis category. Placeholder
    dates would distort that mean, so stays whose length is unknown, negative or over a year are
    reported separately as implausible, with their bed days and month capped at ``cutoff``.
    """
    is_plausible = plausible_stay_hours().isNotNull()
    group_cols = ["month_start", "ward"]
    plausible_stays = stays.where(is_plausible).select(
        month_start("discharge_ts").alias("month_start"),
        "ward",
        diagnosis_category("diagnosis_code").alias("category"),
        (F.col("length_of_stay_hours") / 24).alias("days"),
    )
    elapsed_seconds = whole_seconds_between(
        "admit_ts", F.least("discharge_ts", F.lit(cutoff))
    )
    implausible_stays = stays.where(
        ~is_plausible & all_not_null("discharge_ts")
    ).select(
        month_start(F.least("discharge_ts", F.lit(cutoff - MICROSECOND))).alias(
            "month_start"
        ),
        "ward",
        (F.greatest(elapsed_seconds, F.lit(0)) / DAY.total_seconds()).alias(
            "days_apart"
        ),
    )
    return (
        union_by_name(
            [
                observed_and_expected(plausible_stays, group_cols, "category", "days"),
                implausible_stays,
            ]
        )
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.sum("cases")).alias("discharges"),
            F.zeroifnull(F.sum("observed")).alias("bed_days"),
            F.zeroifnull(F.sum("expected")).alias("expected_bed_days"),
            F.max("observed_to_expected").alias("observed_to_expected"),
            F.count("days_apart").alias("implausible_stays"),
            F.zeroifnull(F.sum("days_apart")).alias("implausible_bed_days"),
        )
    )


def discharge_outlook(
    stays: DataFrame, today: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast how many of each ward's inpatients at the start of ``today`` remain on later days.

    Inpatients are those admitted and not yet discharged, including open stays. The discharge
    probability after each number of nights is a Kaplan-Meier estimate from the ward's history,
    with inpatients right-censored at their elapsed nights. ``actual_remaining`` is derived from
    their recorded or planned discharges, which the forecast does not use.
    """
    as_of = F.lit(today)
    admit_date = F.to_date("admit_ts")
    discharge_date = F.to_date("discharge_ts")
    is_discharged = F.coalesce(discharge_date < as_of, F.lit(False))
    counts = stage(
        stays.where(admit_date < as_of)
        .groupBy(
            "ward",
            F.when(~is_discharged, F.datediff(as_of, admit_date)).alias("so_far"),
            F.datediff(discharge_date, admit_date).alias("nights"),
        )
        .agg(
            F.count("*").alias("stays"),
            F.count_if(_is_implausible(as_of.cast("timestamp"))).alias("implausible"),
        )
    )

    def update_survival(survival: Column, night: Column) -> Column:
        return survival * (1 - F.zeroifnull(F.try_element_at("leaving", night)))

    target_nights = F.col("so_far") + F.col("days_ahead")
    survival_prob = F.aggregate(
        F.sequence("so_far", target_nights - 1), F.lit(1.0), update_survival
    )
    actual_remaining = F.when(F.col("nights") < target_nights, 0).otherwise(
        F.col("stays")
    )
    return (
        join_null_safe(
            counts.where(all_not_null("so_far")),
            _discharge_hazard_rates(counts),
            ["ward"],
            "left",
        )
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .groupBy("ward", "days_ahead")
        .agg(
            F.sum("stays").alias("inpatients"),
            F.sum(F.col("stays") * survival_prob).alias("expected_remaining"),
            F.sum(actual_remaining).alias("actual_remaining"),
            F.expr("sum(if(nights IS NULL, stays, 0)) AS open_stays"),
            F.sum("implausible").alias("implausible_stays"),
        )
    )


def _discharge_hazard_rates(counts: DataFrame) -> DataFrame:
    """Build a per-ward map from nights stayed to the hazard rate (discharges / stays at risk)."""
    # Rows are aggregated by nights stayed, so the date range bounds the window and map sizes.
    at_risk_window = Window.partitionBy("ward").orderBy(F.desc("night"))
    hazard_rate = F.col("departures") / F.sum("last_seen").over(at_risk_window)
    return (
        counts.groupBy("ward", F.coalesce(F.col("so_far") - 1, "nights").alias("night"))
        .agg(
            F.sum("stays").alias("last_seen"),
            F.expr("sum(if(so_far IS NULL, stays, 0)) AS departures"),
        )
        .withColumn("share", hazard_rate)
        .groupBy("ward")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("night", "share"))).alias(
                "leaving"
            )
        )
    )


def admission_surges(stays: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute z-scores of each ward's daily admissions against the preceding ``baseline_days``.

    Days without admissions count as 0 in the baseline; ``active_days`` counts the nonzero days.
    """
    # The window runs over daily counts, so even the largest partition has only one row per day.
    baseline_window = (
        Window.partitionBy("ward")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Exact decimal sums give a constant baseline a standard deviation of exactly 0.
    admissions = F.col("admissions").cast("decimal(15, 0)")
    total = F.zeroifnull(F.sum(admissions).over(baseline_window))
    sum_of_squares = F.zeroifnull(F.sum(admissions * admissions).over(baseline_window))
    mean = total.cast("double") / baseline_days
    stddev = F.sqrt(sum_of_squares * baseline_days - total * total) / baseline_days
    return daily_admissions(stays).withColumns(
        {
            "baseline_mean": mean,
            "baseline_sd": stddev,
            "z_score": F.try_divide(F.col("admissions") - mean, stddev),
            "active_days": F.count("*").over(baseline_window).cast("int"),
        }
    )


def long_stay_outliers(stays: DataFrame) -> DataFrame:
    """Return stays longer than their ward's upper Tukey fence (Q3 + 1.5 * IQR)."""
    valid_stays = stays.where(F.col("length_of_stay_hours") >= 0).withColumn(
        "seconds", whole_seconds_between("admit_ts", "discharge_ts")
    )
    q1, q3 = percentile(25), percentile(75)
    fence = (q3 + 1.5 * (q3 - q1)).alias("fence")
    fences = stage(ranked_groups(valid_stays, ["ward"], "seconds").agg(fence))
    return (
        join_null_safe(valid_stays, fences, ["ward"])
        .where("seconds > fence")
        .withColumn("fence_hours", F.col("fence") / 3600)
        .select("event_id", "patient_id", "ward", "length_of_stay_hours", "fence_hours")
    )


def case_mix_cube(stays: DataFrame, dim_patients: DataFrame) -> DataFrame:
    """Build a cube of stays, patients and mean length of stay by ward, insurance and age band.

    Rolled-up dimensions are null. The grouping id ``total_level`` distinguishes them from real
    nulls: it adds 4 if ward is rolled up, 2 for insurance and 1 for age band.
    """
    age = plausible_age()
    hours = plausible_stay_hours()
    age_band = (
        F.when(age < 45, "under_45")
        .when(age < 65, "45_to_64")
        .when(age >= 65, "65_plus")
    ).otherwise("unknown")
    # Pre-aggregate to a few rows per patient to reduce the input to the join and cube expansion.
    per_patient = stays.groupBy("patient_id", "ward", "insurance_type").agg(
        F.count("*").alias("stays"),
        F.sum(hours).alias("hours"),
        F.count(hours).alias("measured"),
    )
    dimensions = ["ward", "insurance_type", "age_band"]
    return (
        per_patient.join(dim_patients.select("patient_id", "age"), "patient_id", "left")
        .withColumn("age_band", age_band)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("stays").alias("stays"),
            F.count_distinct("patient_id").alias("patients"),
            F.try_divide(F.sum("hours"), F.sum("measured")).alias("avg_los_hours"),
        )
        .select("total_level", *dimensions, "stays", "patients", "avg_los_hours")
    )
