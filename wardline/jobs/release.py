"""Write the de-identified research extract."""

import logging

from pyspark.sql import DataFrame

from wardline.plans import research, silver
from wardline.schemas import FACT_ADMISSIONS, table_spec
from wardline.sources.scratch import stage_with_count
from wardline.sources.stores import Target

log = logging.getLogger(__name__)

RESEARCH_STAYS = table_spec(
    "research_stays",
    patient_key="string",
    admit_year="int",
    ward="string",
    gender="string",
    age_band="int",
    diagnosis_category="string",
    stay_days="int",
    is_30day_readmission="boolean",
)


def release_stays(
    admissions: DataFrame,
    target: Target,
    secret: str,
    min_patients: int = research.MIN_PATIENTS,
) -> dict[str, int]:
    """Overwrite ``research_stays`` and return the counts of released and withheld stays."""
    if not secret:
        raise ValueError("without a secret, anyone could compute the pseudonyms")
    columns = [*FACT_ADMISSIONS.columns, "age", "gender"]
    stays, total_count = stage_with_count(
        silver.full_stays(admissions).select(*columns)
    )
    extract = research.anonymize_stays(stays, secret, min_patients)
    released_count = target.table(RESEARCH_STAYS).replace(extract)
    log.info(
        "released %d stays and withheld %d",
        released_count,
        total_count - released_count,
    )
    return {"released": released_count, "withheld": total_count - released_count}
