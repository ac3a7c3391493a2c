"""Tests for model holdout accuracy, reproducibility and absence of data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb
from tests.hospital import START, admission, bed_event, diagnosis, write_extract
from wardline.models import forecast, length_of_stay, readmission_risk
from wardline.queries import models
from wardline.queries.inputs import QueryInputs, utc
from wardline.queries.statements import load_statement


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def stays(spark, samples):
    return QueryInputs(spark, samples / "sf0.01").stored_stays_with("age")


def test_readmission_risk_meets_auc_and_calibration_targets_on_test_split(spark, large):
    test_pdf = (
        models.readmission_risk_model(spark, large)
        .where("data_split = 'test'")
        .toPandas()
    )
    num_positives = test_pdf.readmitted.sum()
    num_negatives = (~test_pdf.readmitted).sum()
    rank_sum = test_pdf.risk.rank()[test_pdf.readmitted].sum()
    auc = (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / num_negatives
    )
    assert len(test_pdf) >= 2000
    assert auc >= 0.66
    assert test_pdf.risk.mean() == pytest.approx(test_pdf.readmitted.mean(), abs=0.05)


def test_readmission_risk_has_no_future_leakage_and_reloaded_model_matches(
    stays, tmp_path
):
    def train(stays_df, model_name):
        test_period = (utc(2025, 5, 1), utc(2025, 6, 1))
        return readmission_risk.train(
            stays_df, str(tmp_path / model_name), utc(2025, 4, 1), test_period
        )

    truncated_scores_df = train(
        stays.where(F.col("admit_ts") < utc(2025, 5, 2)), "until_may"
    ).scored
    full_result = train(stays, "all")
    risks = dict(full_result.scored.select("event_id", "risk").collect())
    for event_id, risk in truncated_scores_df.select("event_id", "risk").collect():
        assert risk == pytest.approx(risks[event_id], abs=2e-6)

    loaded_model = PipelineModel.load(str(tmp_path / "all"))
    rescored_df = readmission_risk.score(loaded_model, readmission_risk.examples(stays))
    assert dict(rescored_df.select("event_id", "risk").collect()) == risks
    assert 0.5 < full_result.accuracy["area_under_roc"] < 1


def test_length_of_stay_model_beats_median_baseline(spark, large):
    predictions_pdf = models.length_of_stay_model(spark, large).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.data_split == "test"]
    train_hours = predictions_pdf[predictions_pdf.data_split == "train"].actual_hours
    mae = (test_pdf.actual_hours - test_pdf.predicted_hours).abs().mean()
    assert len(test_pdf) >= 500
    assert mae <= 0.75 * (test_pdf.actual_hours - train_hours.median()).abs().mean()


def test_holdout_labels_do_not_leak_into_length_of_stay_predictions(stays, tmp_path):
    split_at = utc(2025, 5, 1)
    hours = F.col("length_of_stay_hours")
    perturbed_hours = F.when(F.col("admit_ts") >= split_at, hours * 3).otherwise(hours)
    original = length_of_stay.train(stays, str(tmp_path / "original"), split_at)
    perturbed = length_of_stay.train(
        stays.withColumn("length_of_stay_hours", perturbed_hours),
        str(tmp_path / "tripled"),
        split_at,
    )
    columns = ["event_id", "predicted_hours"]
    assert_same_rows(perturbed.scored.select(columns), original.scored.select(columns))
    assert (
        original.accuracy["mean_error_hours"]
        < original.accuracy["baseline_error_hours"]
    )


def test_forecast_beats_mean_baseline(spark, large):
    forecast_pdf = models.admission_forecast(spark, large).toPandas()
    errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.actual_admissions, axis=0)
        .abs()
        .sum()
    )
    assert forecast_pdf.actual_admissions.sum() >= 1000
    assert errors.forecast < errors.baseline


def test_forecast_has_no_leakage_from_forecast_horizon(stays):
    def run_backtest(stays_df):
        backtest_df = forecast.backtest(stays_df, date(2025, 1, 1), date(2025, 5, 31))
        return backtest_df.drop("actual_admissions")

    assert_same_rows(
        run_backtest(stays.where(F.col("admit_ts") < utc(2025, 6, 1))),
        run_backtest(stays),
    )


def test_five_segments_explain_most_of_the_variance(spark, large):
    segments_pdf = models.patient_segments(spark, large).toPandas()
    features = np.log1p(segments_pdf[["stays", "avg_los_hours"]]).assign(
        er_share=segments_pdf.er_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.30 * (features**2).sum().sum()


@pytest.mark.parametrize("distinct_points", [1, 5])
def test_distinct_points_get_separate_segments_in_imbalanced_data(
    spark, tmp_path, distinct_points
):
    stay_hours = [1] * 300 + list(range(1, distinct_points + 1))
    rows = [
        admission(f"s{i}", f"P{i}", "2025-01-01", f"2025-01-01T0{hours}:00:00")
        for i, hours in enumerate(stay_hours)
    ]
    segments_df = models.patient_segments(
        spark, write_extract(tmp_path, bronze_admissions=rows)
    )
    assignments = segments_df.select("avg_los_hours", "segment").distinct().collect()
    assert (
        len(assignments) == len({row.segment for row in assignments}) == distinct_points
    )


def test_only_injected_faulty_sensors_are_flagged_as_anomalies(spark, tmp_path):
    rng = random.Random(1)

    def generate_events(bed_id, cycle, count):
        event_time = datetime(2025, 1, 1)
        for i in range(count):
            status, minutes = cycle[i % len(cycle)]
            yield bed_event(f"{bed_id}-{i}", bed_id, status, event_time.isoformat())
            event_time += timedelta(minutes=minutes * rng.lognormvariate(0, 0.5))

    normal_cycle = [("OCCUPIED", 3000), ("CLEANING", 45), ("AVAILABLE", 400)]
    events = [
        event for i in range(30) for event in generate_events(f"B{i}", normal_cycle, 60)
    ]
    events += generate_events("flapping", [("OCCUPIED", 0.2), ("AVAILABLE", 0.2)], 2000)
    events += generate_events("backwards", normal_cycle[::-1], 60)
    events += generate_events(
        "hasty", [(status, minutes / 500) for status, minutes in normal_cycle], 60
    )
    events += generate_events("stuttering", [*normal_cycle, ("OCCUPIED", 0.5)], 80)
    events += [
        bed_event("lone", "silent", None, "2025-01-01"),
        bed_event(None, None, None, None),
    ]

    scores_df = models.bed_sensor_anomalies(
        spark, write_extract(tmp_path, bronze_bed_events=events)
    )
    anomalies = {row.bed_id: row for row in scores_df.where("is_anomalous").collect()}
    assert anomalies.keys() == {"flapping", "backwards", "hasty", "stuttering"}
    assert anomalies["flapping"].odd_step_seconds < 60
    assert scores_df.count() == 34


def test_distinct_synthetic_care_paths_do_not_share_clusters(spark, tmp_path):
    rng = random.Random(2)
    paths = {
        "heart": ("Emergency", "I21.0", "Cardiology"),
        "bone": ("Emergency", "S72.0", "Surgery"),
        "lung": ("Medicine", "J18.9", "Intensive"),
    }
    tables = {"bronze_admissions": [], "bronze_diagnoses": [], "bronze_bed_events": []}
    for cohort, (first_ward, icd_code, second_ward) in paths.items():
        for i in range(60):
            patient_id = f"{cohort}-{i}"
            tables["bronze_admissions"].append(
                admission(patient_id, patient_id, "2025-01-01", ward=first_ward)
            )
            tables["bronze_diagnoses"] += [
                diagnosis(patient_id, patient_id, icd_code, "2025-01-02"),
                diagnosis(
                    f"{patient_id}+",
                    patient_id,
                    f"R{rng.randrange(10, 40)}",
                    "2025-01-04",
                ),
            ]
            tables["bronze_bed_events"].append(
                bed_event(
                    patient_id,
                    "B1",
                    "OCCUPIED",
                    "2025-01-03",
                    second_ward,
                    patient_id=patient_id,
                )
            )

    clusters_pdf = models.care_path_clusters(
        spark, write_extract(tmp_path, **tables)
    ).toPandas()
    clusters_pdf["kind"] = clusters_pdf.patient_id.str.split("-").str[0]
    assert len(clusters_pdf) == 180 and set(clusters_pdf.path_length) == {4}
    assert clusters_pdf.groupby("cluster").kind.nunique().max() == 1
    assert clusters_pdf.similarity.between(0.5, 1).all()


def test_rare_care_paths_are_separated_despite_large_vocabulary(spark, tmp_path):
    def make_admissions(patient_id, wards):
        timestamps = (
            (START + timedelta(minutes=i)).isoformat() for i in range(len(wards))
        )
        return [
            admission(f"{patient_id}-{ts}", patient_id, ts, ward=ward)
            for ward, ts in zip(wards, timestamps)
        ]

    paths = {
        "common": [f"Ward {i}" for i in range(700)],
        "eye": ["E1", "E2"],
        "ear": ["O1", "O2"],
    }
    cohort_sizes = {"common": 3, "eye": 2, "ear": 2}
    stays = [
        row
        for cohort in paths
        for i in range(cohort_sizes[cohort])
        for row in make_admissions(f"{cohort}-{i}", paths[cohort])
    ]
    clusters_df = models.care_path_clusters(
        spark, write_extract(tmp_path, bronze_admissions=stays)
    )
    typical_paths = dict(clusters_df.select("patient_id", "typical_path").collect())
    assert (typical_paths["eye-0"], typical_paths["ear-1"]) == (
        "E1; E1 > E2; E2",
        "O1; O1 > O2; O2",
    )


@pytest.mark.parametrize(
    "query, given, learned, limits",
    [
        (models.readmission_risk_model, "readmission_outcomes", "risk", (0, 1)),
        (
            models.length_of_stay_model,
            "actual_stay_lengths",
            "predicted_hours",
            (0, 8760),
        ),
        (models.admission_forecast, "admission_baselines", "forecast", (0, 1000)),
        (models.patient_segments, "patient_usage", "segment", (0, 4)),
        (models.bed_sensor_anomalies, None, "anomaly_score", (-100, 100)),
        (models.care_path_clusters, None, "similarity", (0, 1)),
    ],
)
def test_models_score_all_edge_case_rows_deterministically(
    spark, awkward_dir, query, given, learned, limits
):
    result_df = query(spark, awkward_dir)
    scores = result_df.toPandas()[learned]
    assert len(scores) and scores.between(*limits).all()
    assert_same_rows(query(spark, awkward_dir), result_df)
    if given:
        expected = connect_duckdb(awkward_dir).sql(load_statement(given)).fetchall()
        assert_same_rows(result_df.drop(learned), expected)
