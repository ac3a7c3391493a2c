"""Data quality rules that admissions must pass to be used in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import NULL_STRING
from wardline.functions.measures import plausible_age, plausible_stay_hours


def _admission_rules() -> dict[str, tuple[Column, str]]:
    """Map each rule name to its violation condition and the column holding the invalid value."""

    def is_missing(col_name: str) -> Column:
        return F.isnull(col_name) | F.col(col_name).isin("", NULL_STRING)

    unparseable_discharge = F.isnotnull("discharge_text") & F.isnull("discharge_ts")
    implausible = F.isnotnull("length_of_stay_hours") & plausible_stay_hours().isNull()
    return {
        "no_event_id": (is_missing("event_id"), "event_id"),
        "no_patient": (is_missing("patient_id"), "patient_id"),
        "bad_admit_time": (F.isnull("admit_ts"), "admit_timestamp"),
        "bad_discharge_time": (unparseable_discharge, "discharge_text"),
        "implausible_stay": (implausible, "discharge_text"),
        "bad_age": (plausible_age().isNull(), "age"),
        "unknown_code": (F.isnull("_is_listed"), "diagnosis_code"),
    }


def check_admissions(full_stays: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array with the ``rule_name`` and ``bad_value`` of each violation."""

    def build_violation(rule: str, col_name: str) -> Column:
        bad_value = F.col(col_name).cast("string")
        return F.struct(F.lit(rule).alias("rule_name"), bad_value.alias("bad_value"))

    rules = _admission_rules().items()
    violations = (
        F.when(is_violated, build_violation(rule, col_name))
        for rule, (is_violated, col_name) in rules
    )
    valid_codes = codes.select("diagnosis_code", F.lit(True).alias("_is_listed"))
    return full_stays.join(valid_codes, "diagnosis_code", "left").select(
        *full_stays.columns, F.array_compact(F.array(*violations)).alias("broken_rules")
    )
