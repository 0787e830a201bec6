"""Silence alerts while an endpoint is quiet, and after it returns. The responses are made up for the test."""

import datetime as dt

from halfhour.streaming import silence

NIGHT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_an_alert_opens_once_and_closes(spark, tmp_path):
    landings = {source: str(tmp_path / source) for source in ("elexon", "neso")}

    def land(source, endpoint, *hours):
        rows = [(int(hour * 100), NIGHT + dt.timedelta(hours=hour), endpoint, "{}") for hour in hours]
        frame = spark.createDataFrame(rows, "id long, ingested_at timestamp, endpoint string, payload string")
        (frame.drop("endpoint") if source == "neso" else frame).write.mode("append").parquet(landings[source])

    def alerts():
        found = silence.stream_silences(spark, landings, str(tmp_path / "state"))
        hour = lambda at: at and (at - NIGHT.replace(tzinfo=None)).total_seconds() / 3600
        return sorted((row.endpoint, hour(row.silent_from), hour(row.resumed_at), row.silent_hours) for row in found.collect())

    land("elexon", "imbalance", 0, 0.5, 1)
    land("elexon", "market-index", 0, 0.5, 1)
    land("neso", "demand", 1)
    assert alerts() == []
    land("elexon", "market-index", 2.5, 4, 5)  # exactly the limit apart is no silence
    assert alerts() == [("imbalance", 1, None, 4)]
    assert alerts() == [("imbalance", 1, None, 4)]
    land("elexon", "imbalance", 6, 6)
    assert alerts() == [("imbalance", 1, 6, 5)]
    # A response that lands late splits the silence; the rest of it is short enough.
    land("elexon", "imbalance", 4.5)
    land("neso", "demand", 38)
    assert alerts() == [("demand", 1, 38, 37), ("imbalance", 1, 4.5, 3.5), ("imbalance", 6, None, 32), ("market-index", 5, None, 33)]
