"""Batch scoring of raw admissions with saved models, without retraining."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wardline.models import length_of_stay, readmission_risk
from wardline.plans.silver import full_stays
from wardline.schemas import FACT_ADMISSIONS, table_spec
from wardline.sources.scratch import stage
from wardline.sources.stores import Target

READMISSION_RISKS = table_spec("readmission_risks", event_id="string", risk="double")
PREDICTED_STAYS = table_spec(
    "predicted_stays", event_id="string", predicted_hours="double"
)


def score_readmission_risk(
    admissions: DataFrame, model_path: str, target: Target
) -> int:
    """Overwrite ``readmission_risks`` with a score per completed stay; return the row count."""
    stays = stage(full_stays(admissions).select(*FACT_ADMISSIONS.columns, "age"))
    model = PipelineModel.load(model_path)
    risk_scores = readmission_risk.score(model, readmission_risk.examples(stays))
    return target.table(READMISSION_RISKS).replace(risk_scores)


def predict_stay_lengths(admissions: DataFrame, model_path: str, target: Target) -> int:
    """Overwrite ``predicted_stays`` with a prediction per dated stay; return the row count."""
    model = PipelineModel.load(model_path)
    predictions = length_of_stay.predict(
        model, length_of_stay.build_examples(full_stays(admissions))
    )
    return target.table(PREDICTED_STAYS).replace(predictions)
