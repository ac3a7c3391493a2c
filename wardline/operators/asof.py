"""As-of lookups that aggregate a key's records before or after a given time.

A range join would pair every probe (lookup row) of a hot key with every record of that key.
Instead, both sides are unioned into one :mod:`timeline <wardline.operators.timeline>` and running
aggregates are evaluated at each probe, at the cost of a single sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import union_by_name
from wardline.operators.timeline import Measure, annotate


def look_back(
    probes: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    record_time: Column,
    row_id: str = "event_id",
    **measures: Measure,
) -> DataFrame:
    """Add ``measures`` to each probe, computed over its key's records at or before its time.

    Args:
        probe_time: An integer such as ``unix_micros(...)``; subtract 1 for an exclusive bound.
        record_time: An integer in the same unit.
        row_id: A column hashed as a tiebreaker to distribute rows with the same key and time
            across tasks.
        measures: ``running_*`` measures over columns present only in ``records``. To get the
            latest record, use ``running_max`` on a struct whose first field is the record time.
    """

    def tag_rows(df: DataFrame, time: Column, is_probe: bool) -> DataFrame:
        return df.withColumns({"_time": time, "_is_probe": F.lit(is_probe)})

    combined_df = union_by_name(
        [tag_rows(probes, probe_time, True), tag_rows(records, record_time, False)]
    )
    order_by = ["_time", "_is_probe", F.xxhash64(row_id)]
    annotated_df = annotate(combined_df, keys, order_by, **measures)
    return annotated_df.where("_is_probe").select(*probes.columns, *measures)


def look_ahead(
    probes: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    record_time: Column,
    row_id: str = "event_id",
    **measures: Measure,
) -> DataFrame:
    """Like :func:`look_back`, but aggregate the records at or after the probe's time.

    To get the next record, use ``running_min`` on a struct whose first field is the record time.
    """
    return look_back(
        probes,
        records,
        keys,
        probe_time=-probe_time,
        record_time=-record_time,
        row_id=row_id,
        **measures,
    )
