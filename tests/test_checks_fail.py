"""Each kind of check fails on an input made to break it (values made up for the test)."""

import pytest

from halfhour import jobs
from tests.fixtures import write_folder

NATIONAL = {"data": [
    {"from": "2025-07-01T00:00Z", "to": "2025-07-01T00:30Z", "intensity": {"forecast": 1000, "actual": 120, "index": "Moderate"}},
    {"to": "2025-07-01T01:00Z", "intensity": {"forecast": 100, "actual": None, "index": "low"}},
]}
RESPONSES = [
    ("carbon_intensity", "national", "2025-07-01T01:00:00Z", NATIONAL),
    # The same response stored twice at the same instant: repeated grain.
    ("carbon_intensity", "national", "2025-07-01T01:00:00Z", NATIONAL),
    ("carbon_intensity", "generation", "2025-07-01T01:00:00Z",
     {"data": {"from": "2025-07-01T00:00Z", "to": "2025-07-01T00:30Z", "generationmix": [{"fuel": "wind", "perc": 140}]}}),
    ("elexon", "market-index", "2025-07-01T01:00:00Z",
     {"data": [{"startTime": "2025-07-01T00:00:00Z", "dataProvider": "OTHER", "price": 1, "volume": 1}]}),
    ("neso", "demand", "2025-07-01T10:00:00Z", {"result": {"records": [
        {"SETTLEMENT_DATE": "2025-07-01", "SETTLEMENT_PERIOD": 3, "FORECAST_ACTUAL_INDICATOR": "X", "ND": 1}]}}),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = str(write_folder(spark, tmp_path_factory.mktemp("broken"), RESPONSES))
    return {(r.model, r.check_name, r.column_name): r for r in jobs.quality_report(spark, folder).collect()}


def test_range_failures(report):
    assert report[("stg_ci_national", "accepted_range", "intensity_forecast")].failures == 2
    assert report[("stg_ci_national_generation", "accepted_range", "fuel_perc")].status == "error"


def test_enumerations_compare_text_exactly(report):
    assert report[("stg_ci_national", "accepted_values", "intensity_index")].failures == 1
    assert report[("stg_elexon_market_index", "accepted_values", "data_provider")].failures == 1
    assert report[("stg_neso", "accepted_values", "forecast_actual_indicator")].failures == 1


def test_nulls_and_repeated_grain(report):
    assert report[("stg_ci_national", "not_null", "start_time")].failures == 2
    assert report[("stg_ci_national", "unique_combination", "ingested_at,start_time")].failures == 2
    # Missing flows only warn.
    assert report[("stg_neso", "not_null", "ifa_flow")].status == "warn"


def test_empty_models_fail_at_least_one(report):
    for model in ("stg_ci_regional", "stg_ci_regional_generation", "stg_elexon_imbalance", "stg_elexon_demand_outturn"):
        assert report[(model, "at_least_one", "ingested_at")].status == "error"
    assert report[("stg_ci_national", "at_least_one", "ingested_at")].status == "pass"


def test_threshold_grades(spark, tmp_path):
    folder = str(write_folder(spark, tmp_path, RESPONSES))
    grades = {(r.model, r.column_name): r.grade for r in jobs.check_threshold(spark, folder).collect()}
    assert grades[("stg_ci_national", "intensity_forecast")] == "warn"
    assert grades[("stg_ci_national", "settlement_period")] == "pass"
