"""Hand-written payloads through staging, revisions and marts, with the expected answers worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from halfhour import jobs
from tests.fixtures import BAD_PAYLOADS, RESPONSES, write_folder

D = dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return str(write_folder(spark, tmp_path_factory.mktemp("fixtures"), RESPONSES + BAD_PAYLOADS))


@pytest.mark.parametrize(
    "model,rows",
    [
        ("stg_ci_national", 3),
        ("stg_ci_national_generation", 4),
        ("stg_ci_regional", 2),
        ("stg_ci_regional_generation", 2),
        ("stg_elexon_imbalance", 2),
        ("stg_elexon_market_index", 3),
        ("stg_elexon_demand_forecast", 3),
        ("stg_elexon_demand_outturn", 1),
        ("stg_neso", 3),
    ],
)
def test_staging_row_counts(spark, folder, model, rows):
    assert getattr(jobs, model)(spark, folder).count() == rows


def test_national_minutes_only_instants_and_revision(spark, folder):
    latest = jobs.latest_national_intensity(spark, folder).orderBy("start_time").collect()
    assert [(r.start_time, r.intensity_actual) for r in latest] == [
        (D(2025, 7, 1, 0, 0), 130),
        (D(2025, 7, 1, 0, 30), 94),
    ]
    assert latest[0].end_time == D(2025, 7, 1, 0, 30)
    assert latest[1].settlement_period == 2


def test_generation_object_and_array_shapes(spark, folder):
    rows = jobs.stg_ci_national_generation(spark, folder).collect()
    assert sorted((r.start_time, r.fuel, r.fuel_perc) for r in rows) == [
        (D(2025, 7, 1, 0, 0), "gas", Decimal("59.500000")),
        (D(2025, 7, 1, 0, 0), "wind", Decimal("40.500000")),
        (D(2025, 7, 1, 0, 30), "gas", Decimal("45.000000")),
        (D(2025, 7, 1, 0, 30), "wind", Decimal("55.000000")),
    ]


def test_regional_empty_mix_keeps_region_but_drops_its_fuels(spark, folder):
    regions = jobs.stg_ci_regional(spark, folder).orderBy("region_id").collect()
    assert [(r.region_id, r.region_name) for r in regions] == [(1, "Northern Network"), (2, None)]
    fuels = jobs.stg_ci_regional_generation(spark, folder).collect()
    assert {r.region_id for r in fuels} == {1}


def test_market_price_ignores_zero_placeholders(spark, folder):
    rows = jobs.market_price(spark, folder).orderBy("start_time").collect()
    assert [(r.start_time, r.market_price, r.providers) for r in rows] == [
        (D(2025, 7, 1, 0, 0), 70.5, 2),
        (D(2025, 7, 1, 0, 30), 65.0, 1),
    ]


def test_greenest_and_cheapest_coincide(spark, folder):
    (row,) = jobs.greenest_cheapest(spark, folder).collect()
    assert row.greenest_start == row.cheapest_start == D(2025, 7, 1, 0, 30)
    assert row.same_period is True


def test_carbon_forecast_accuracy(spark, folder):
    (row,) = jobs.carbon_forecast_accuracy(spark, folder).collect()
    assert row.n == 2 and row.bias == -2 and row.mae == 8
    assert math.isclose(row.rmse, math.sqrt(68))


def test_demand_forecast_leads(spark, folder):
    lead = {r.publish_time: r.forecast_lead for r in jobs.stg_elexon_demand_forecast(spark, folder).collect()}
    assert sorted(v.total_seconds() / 60 for v in lead.values()) == [-12, 30, 720]
    acc = {r.lead_from_min: r for r in jobs.demand_forecast_accuracy(spark, folder).collect()}
    assert set(acc) == {0, 720}
    assert acc[720].bias == 1000 and acc[0].bias == 400


def test_neso_clock_and_settled_rows(spark, folder):
    rows = {r.start_time: r for r in jobs.stg_neso(spark, folder).collect()}
    # Local period 3 of a summer day is 00:00 UTC; local period 5 on the 50-period day is 01:00 UTC.
    assert D(2025, 7, 1, 0, 0) in rows and D(2025, 7, 1, 0, 30) in rows
    assert rows[D(2025, 10, 26, 1, 0)].national_demand == Decimal("19000.000000")
    settled = {r.start_time: r for r in jobs.settled_demand(spark, folder).collect()}
    forecast_row = settled[D(2025, 7, 1, 0, 30)]
    assert forecast_row.national_demand is None and forecast_row.ifa_flow is None
    assert forecast_row.embedded_wind_generation == Decimal("1250.000000")


def test_import_share_example(spark, folder):
    rows = {r.month: r for r in jobs.import_share(spark, folder).collect()}
    july = rows[dt.date(2025, 7, 1)]
    assert (july.gross_import, july.gross_export, july.net_import) == (2900.0, 900.0, 2000.0)
    assert math.isclose(july.net_import_share, 0.10)


def test_payload_labels(spark, folder):
    labels = {(r.endpoint, r.ingested_at): (r.status, r.n_records) for r in jobs.validate_payloads(spark, folder).collect()}
    assert labels[("national", D(2025, 7, 3, 0, 0))] == ("malformed", None)
    assert labels[("national", D(2025, 7, 3, 0, 30))] == ("wrong_shape", None)
    assert labels[("imbalance", D(2025, 7, 3, 1, 0))] == ("wrong_shape", None)
    assert labels[("market-index", D(2025, 7, 3, 1, 30))] == ("empty", 0)
    assert labels[("generation", D(2025, 7, 1, 0, 30, 1))] == ("ok", 1)


def test_quality_report_has_every_declared_check(spark, folder):
    report = jobs.quality_report(spark, folder)
    rows = report.collect()
    assert len(rows) == 126
    assert sum(1 for r in rows if r.severity == "warn") == 14
    national_alo = [r for r in rows if r.model == "stg_ci_national" and r.check_name == "at_least_one"]
    assert national_alo[0].status == "pass"


def test_staging_from_accepted_responses_loses_nothing(spark, folder, tmp_path):
    from halfhour.plans import publish, staging
    from halfhour.sources.tables import all_logs

    labelled = publish.label_payloads(all_logs(spark, folder))
    stored = publish.write_validation(labelled, str(tmp_path / "validated"))
    accepted = publish.ok_only(stored)
    assert stored.where("status != 'ok'").count() == len(BAD_PAYLOADS)
    for model in staging.MODELS:
        want = getattr(jobs, model)(spark, folder)
        got = staging.stage(model, accepted).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, model


def test_an_odd_element_keeps_the_rest_of_its_response(spark, tmp_path):
    # A made-up response whose record array holds one element that is not an object.
    odd = ("carbon_intensity", "national", "2025-07-05T00:30:00Z",
           '{"data":[5,{"from":"2025-07-05T00:00Z","to":"2025-07-05T00:30Z","intensity":{"forecast":90,"actual":null,"index":"low"}}]}')
    folder = str(write_folder(spark, tmp_path, [odd]))
    rows = jobs.stg_ci_national(spark, folder).collect()
    assert len(rows) == 2
    assert sorted(r.intensity_forecast for r in rows if r.intensity_forecast is not None) == [90]


def _market_index(price, rest=""):
    return '{"data":[{"startTime":"2025-07-01T00:00:00Z","dataProvider":"APXMIDP","price":%s,"volume":1}]}%s' % (price, rest)


def test_values_keep_their_digits_and_only_whole_json_counts(spark, tmp_path):
    # Made-up responses, most of them deliberately broken: payload, label, price.
    payloads = [
        (_market_index("123456789012.123456"), "ok", Decimal("123456789012.123456")),
        (_market_index('"12.5"', " \n"), "ok", Decimal("12.5")),
        (_market_index('"unknown"'), "ok", None),
        (_market_index("1e40"), "ok", None),
        (_market_index("1", " x"), "malformed", "no row"),
        (_market_index("1", _market_index("2")), "malformed", "no row"),
        (_market_index("NaN"), "malformed", "no row"),
        (_market_index("1").replace('"', "'"), "malformed", "no row"),
        (_market_index("1")[:-2], "malformed", "no row"),
        ("", "malformed", "no row"),
        ('"text"', "wrong_shape", "no row"),
    ]
    responses = [("elexon", "market-index", f"2025-07-03T01:{n:02}:00Z", text) for n, (text, _, _) in enumerate(payloads)]
    folder = str(write_folder(spark, tmp_path, responses))
    labels = {r.ingested_at.minute: r.status for r in jobs.validate_payloads(spark, folder).collect()}
    assert labels == {n: label for n, (_, label, _) in enumerate(payloads)}
    prices = {r.ingested_at.minute: r.price for r in jobs.stg_elexon_market_index(spark, folder).collect()}
    assert prices == {n: price for n, (_, _, price) in enumerate(payloads) if price != "no row"}


def test_marts_are_stored_without_any_carbon_intensity_response(spark, tmp_path):
    folder = str(write_folder(spark, tmp_path, [r for r in RESPONSES if r[0] != "carbon_intensity"]))
    counts = {r.model: r.row_count for r in jobs.publish_marts(spark, folder).collect()}
    assert len(counts) == 15 and counts["latest_national_intensity"] == 0 and counts["latest_imbalance"] == 2
    assert spark.table("latest_national_intensity").columns == jobs.latest_national_intensity(spark, folder).columns


def test_payload_fields(spark, tmp_path):
    # Made-up responses: a repeated key, a dotted key, two types of one field, and one that isn't valid JSON.
    texts = ['{"data":[{"a":null},{"a":1.5}],"data.x":true,"b":1,"b":"2"}', '{"data":[{"a":null}]}', '{"data":[{"z":NaN}]}']
    folder = str(write_folder(spark, tmp_path, [("elexon", "imbalance", f"2025-07-0{n}T00:00:00Z", t) for n, t in enumerate(texts, 1)]))
    got = {(r.path, r.json_type): (r.responses, r.first_at.day, r.last_at.day) for r in jobs.payload_fields(spark, folder).collect()}
    assert got == {
        ("data", "array"): (2, 1, 2), ("data[]", "object"): (2, 1, 2), ("data[].a", "null"): (2, 1, 2),
        ("data[].a", "number"): (1, 1, 1), ("data.x", "boolean"): (1, 1, 1), ("b", "string"): (1, 1, 1),
    }
