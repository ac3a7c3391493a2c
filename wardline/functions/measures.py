"""Column expression helpers shared across reports."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLAUSIBLE_STAY_HOURS = 365 * 24
PLAUSIBLE_AGES = (1, 120)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def array_sum(array_col: Column) -> Column:
    """Return the sum of an array's elements as a double."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def diagnosis_category(code: Column | str) -> Column:
    """Extract the ICD-10 category before the first dot, e.g. ``I21`` from ``I21.0``."""
    return F.substring_index(code, ".", 1)


def plausible_stay_hours() -> Column:
    """``length_of_stay_hours`` if it lies between nothing and a year, else null."""
    hours = F.col("length_of_stay_hours")
    return F.when(hours.between(0, MAX_PLAUSIBLE_STAY_HOURS), hours)


def plausible_age() -> Column:
    """Return ``age`` if it is in the plausible range, otherwise null. 0 marks a missing age."""
    age = F.col("age")
    return F.when(age.between(*PLAUSIBLE_AGES), age)


def is_unidentified(placeholder_ids: Sequence[str]) -> Column:
    """Check if ``patient_id`` is in ``placeholder_ids``, ignoring case and surrounding spaces."""
    return F.upper(F.trim("patient_id")).isin(
        [value.upper() for value in placeholder_ids]
    )


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this pushes down to the file scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a small list or dict as a single literal to avoid one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
