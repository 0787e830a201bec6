"""Jobs give the same rows from stored staging tables as from the logs, without parsing a payload."""

import pytest

from halfhour import jobs
from halfhour.plans.publish import publish_staging
from halfhour.sources.tables import StagedFolder, all_logs
from tests.fixtures import BAD_PAYLOADS, RESPONSES, write_folder

JOBS = [
    "stg_neso", "latest_national_intensity", "latest_regional_intensity", "settled_demand", "market_price", "generation_share_national",
    "demand_forecast_accuracy", "greenest_cheapest", "imbalance_drivers", "import_share", "coverage_gaps", "revision_history",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    plain = str(write_folder(spark, tmp_path_factory.mktemp("logs"), [*RESPONSES, *BAD_PAYLOADS]))
    stored = str(tmp_path_factory.mktemp("staging") / "tables")
    publish_staging(spark, all_logs(spark, plain), stored)
    return plain, StagedFolder(plain, staging=stored)


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_without_parsing(spark, folders, name):
    parsed, stored = (getattr(jobs, name)(spark, folder) for folder in folders)
    assert stored.schema.simpleString() == parsed.schema.simpleString()
    assert sorted(map(str, stored.collect())) == sorted(map(str, parsed.collect()))
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "payload" not in plan


@pytest.mark.parametrize("name", ["quality_report", "unique_check"])
def test_checks_read_stored_tables(spark, folders, name):
    parsed, stored = (getattr(jobs, name)(spark, folder) for folder in folders)
    assert sorted(map(str, stored.collect())) == sorted(map(str, parsed.collect()))
    assert "from_json" not in stored._jdf.queryExecution().optimizedPlan().toString()
