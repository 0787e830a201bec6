"""Newest values are traced to the right stored response."""

from halfhour import jobs
from halfhour.plans import lineage
from halfhour.sources.tables import source_log
from tests.fixtures import RESPONSES, write_folder


def test_hand_written_responses(spark, tmp_path):
    # The second national response is stored once more at the end; the first neso record gets a newer forecast row.
    forecast = {"SETTLEMENT_DATE": "2025-07-01", "SETTLEMENT_PERIOD": 3, "FORECAST_ACTUAL_INDICATOR": "F", "ND": 0}
    later = ("neso", "demand", "2025-07-02T10:00:00Z", {"result": {"records": [forecast, forecast]}})
    folder = write_folder(spark, tmp_path, [*RESPONSES, RESPONSES[1], later])
    got = {(r.model, f"{r.start_time:%m-%d %H:%M}"): (r.raw_id, r.responses) for r in jobs.value_lineage(spark, str(folder)).collect()}
    ids = {(source, at): n for n, (source, _, at, _) in reversed(list(enumerate(RESPONSES, 1)))}
    measured, national = ids["neso", "2025-07-01T10:00:01Z"], ids["carbon_intensity", "2025-07-02T00:15:01Z"]
    price, outturn = ids["elexon", "2025-07-01T01:30:01Z"], ids["elexon", "2025-07-01T01:30:04Z"]
    assert got == {
        ("latest_national_intensity", "07-01 00:00"): (national, 3),
        ("latest_national_intensity", "07-01 00:30"): (national, 2),
        ("latest_imbalance", "07-01 00:00"): (price, 1),
        ("latest_imbalance", "07-01 00:30"): (price, 1),
        ("latest_demand_outturn", "07-01 00:00"): (outturn, 1),
        ("settled_demand", "07-01 00:00"): (measured, 2),
        ("settled_demand", "07-01 00:30"): (measured, 1),
        ("settled_demand", "10-26 01:00"): (ids["neso", "2026-01-05T09:00:00Z"], 1),
    }


def test_every_newest_row_is_traced(spark, data_root):
    folder = str(data_root / "odd")
    traced = jobs.value_lineage(spark, folder).collect()
    for name, (model, columns, _) in lineage.TRACED.items():
        newest = {r.start_time: r for r in getattr(jobs, name)(spark, folder).where("start_time is not null").collect()}
        found = {r.start_time: r for r in traced if r.model == name}
        assert {t: r.ingested_at for t, r in found.items()} == {t: r.ingested_at for t, r in newest.items()}
        if name == "settled_demand":
            continue  # its placeholders are blanked after the choice
        source = lineage.staging.MODEL_ENDPOINTS[model][0]
        staged = lineage.staged_with_ids(model, source_log(spark, folder, source)).select("raw_id", *columns).collect()
        suppliers, listing = {}, {}
        for raw_id, *row in staged:
            start = row[columns.index("start_time")]
            if start is not None:
                listing.setdefault(start, set()).add(raw_id)
                if tuple(row) == tuple(newest[start]):
                    suppliers.setdefault(start, set()).add(raw_id)
        assert {t: (r.raw_id, r.responses) for t, r in found.items()} == {t: (min(ids), len(listing[t])) for t, ids in suppliers.items()}
