"""Graph queries over physician and bed occupant networks."""

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import DIAGNOSES
from wardline.plans import infections, networks
from wardline.queries.inputs import QueryInputs


def bed_exposure_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible infection exposure forward in time through successive bed occupants."""
    inputs = QueryInputs(spark, data_dir)
    return infections.trace_exposures(
        inputs.stored_occupations(), inputs.bronze(DIAGNOSES)
    )


def care_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group physicians into teams connected by repeated patient handovers."""
    return networks.care_teams(
        QueryInputs(spark, data_dir).stored_stays("physician_id")
    )


def physician_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank physicians by centrality in the handover graph of returning patients."""
    return networks.handover_rank(
        QueryInputs(spark, data_dir).stored_stays("physician_id")
    )
