"""The full quality report agrees, check by check, with the separately tested check queries."""

import pytest

from halfhour import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_agrees_with_each_check(spark, data_root, folder):
    path = str(data_root / folder)
    report = {(r.model, r.check_name, r.column_name): r for r in jobs.quality_report(spark, path).collect()}
    assert len(report) == 126
    assert sum(1 for r in report.values() if r.severity == "warn") == 14

    nulls = {(r.model, r.column_name): r.nulls for r in jobs.null_profile(spark, path).collect()}
    for (model, check, col), r in report.items():
        if check == "not_null" and model != "dim_settlement_period":
            assert r.failures == nulls[(model, col)], (model, col)
        assert r.status == ("pass" if r.failures == 0 else r.severity)

    for r in jobs.accepted_range_check(spark, path).collect():
        assert report[(r.model, "accepted_range", r.column_name)].failures == r.failures
    for r in jobs.accepted_values_check(spark, path).collect():
        assert report[(r.model, "accepted_values", r.column_name)].failures == r.failures
    for r in jobs.grain_duplicates(spark, path).collect():
        (row,) = [v for k, v in report.items() if k[0] == r.model and k[1] == "unique_combination"]
        assert row.failures == r.groups
    for r in jobs.at_least_one_check(spark, path).collect():
        assert report[(r.model, "at_least_one", "ingested_at")].failures == (0 if r.non_null > 0 else 1)
    spine = [v for k, v in report.items() if k[0] == "dim_settlement_period"]
    assert len(spine) == 7 and all(v.status == "pass" for v in spine)
