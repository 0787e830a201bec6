"""Hand-written publisher responses (invented values) written out as a small data folder."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


# One stored response per entry: (source, endpoint, ingested_at, payload object or raw text).
RESPONSES = [
    ("carbon_intensity", "national", "2025-07-01T00:30:02Z",
     {"data": [{"from": "2025-07-01T00:00Z", "to": "2025-07-01T00:30Z",
                "intensity": {"forecast": 120, "actual": None, "index": "moderate"}}]}),
    ("carbon_intensity", "national", "2025-07-02T00:15:01Z",
     {"data": [{"from": "2025-07-01T00:00Z", "to": "2025-07-01T00:30Z",
                "intensity": {"forecast": 120, "actual": 130, "index": "moderate"}},
               {"from": "2025-07-01T00:30Z", "to": "2025-07-01T01:00Z",
                "intensity": {"forecast": 100, "actual": 94, "index": "low"}}]}),
    ("carbon_intensity", "generation", "2025-07-01T00:30:01Z",
     {"data": {"from": "2025-07-01T00:00Z", "to": "2025-07-01T00:30Z",
               "generationmix": [{"fuel": "wind", "perc": 40.5}, {"fuel": "gas", "perc": 59.5}]}}),
    ("carbon_intensity", "generation", "2025-07-02T00:15:00Z",
     {"data": [{"from": "2025-07-01T00:30Z", "to": "2025-07-01T01:00Z",
                "generationmix": [{"fuel": "wind", "perc": 55}, {"fuel": "gas", "perc": 45}]}]}),
    ("carbon_intensity", "regional", "2025-07-01T00:30:03Z",
     {"data": [{"from": "2025-07-01T00:00Z", "to": "2025-07-01T00:30Z", "regions": [
         {"regionid": 1, "dnoregion": "Northern Network", "shortname": "North",
          "intensity": {"forecast": 10, "index": "very low"},
          "generationmix": [{"fuel": "wind", "perc": 97}, {"fuel": "gas", "perc": 3}]},
         {"regionid": 2, "dnoregion": None, "shortname": "South",
          "intensity": {"forecast": 250, "index": "high"}, "generationmix": []}]}]}),
    ("elexon", "imbalance", "2025-07-01T01:30:01Z",
     {"data": [{"startTime": "2025-07-01T00:00:00Z", "createdDateTime": "2025-07-01T00:45:00Z",
                "systemBuyPrice": 80.25, "systemSellPrice": 80.25, "netImbalanceVolume": 150.125},
               {"startTime": "2025-07-01T00:30:00Z", "createdDateTime": "2025-07-01T01:15:00Z",
                "systemBuyPrice": -12.5, "systemSellPrice": -12.5, "netImbalanceVolume": -310.5}]}),
    ("elexon", "market-index", "2025-07-01T01:30:02Z",
     {"data": [{"startTime": "2025-07-01T00:00:00Z", "dataProvider": "APXMIDP", "price": 70.5, "volume": 1000},
               {"startTime": "2025-07-01T00:00:00Z", "dataProvider": "N2EXMIDP", "price": 0.0, "volume": 0.0},
               {"startTime": "2025-07-01T00:30:00Z", "dataProvider": "APXMIDP", "price": 65, "volume": 800}]}),
    ("elexon", "demand-forecast", "2025-07-01T01:30:03Z",
     {"data": [{"startTime": "2025-07-01T00:00:00Z", "publishTime": "2025-06-30T12:00:00Z", "boundary": "N", "demand": 21000},
               {"startTime": "2025-07-01T00:00:00Z", "publishTime": "2025-06-30T23:30:00Z", "boundary": "N", "demand": 20400},
               {"startTime": "2025-07-01T00:00:00Z", "publishTime": "2025-07-01T00:12:00Z", "boundary": "N", "demand": 20100}]}),
    ("elexon", "demand-outturn", "2025-07-01T01:30:04Z",
     {"data": [{"startTime": "2025-07-01T00:00:00Z", "publishTime": "2025-07-01T00:30:00Z",
                "initialDemandOutturn": 20000, "initialTransmissionSystemDemandOutturn": 21500}]}),
    ("neso", "demand", "2025-07-01T10:00:01Z",
     {"result": {"records": [
         {"SETTLEMENT_DATE": "2025-07-01", "SETTLEMENT_PERIOD": 3, "FORECAST_ACTUAL_INDICATOR": "A", "ND": 20000,
          "TSD": 21500, "ENGLAND_WALES_DEMAND": 18000, "EMBEDDED_WIND_GENERATION": 1200,
          "EMBEDDED_SOLAR_GENERATION": 0, "IFA_FLOW": 1000, "IFA2_FLOW": 500, "ELECLINK_FLOW": 0, "NSL_FLOW": 1400,
          "VIKING_FLOW": -400, "BRITNED_FLOW": 0, "NEMO_FLOW": 0, "MOYLE_FLOW": -300, "EAST_WEST_FLOW": -200,
          "GREENLINK_FLOW": None, "SCOTTISH_TRANSFER": 3000},
         {"SETTLEMENT_DATE": "2025-07-01", "SETTLEMENT_PERIOD": 4, "FORECAST_ACTUAL_INDICATOR": "F", "ND": 0,
          "TSD": 0, "ENGLAND_WALES_DEMAND": 0, "EMBEDDED_WIND_GENERATION": 1250, "EMBEDDED_SOLAR_GENERATION": 0,
          "IFA_FLOW": 0}]}}),
    ("neso", "demand", "2026-01-05T09:00:00Z",
     {"result": {"records": [
         {"SETTLEMENT_DATE": "2025-10-26T00:00:00", "SETTLEMENT_PERIOD": "5", "ND": "19000", "TSD": "20500",
          "ENGLAND_WALES_DEMAND": 17000, "EMBEDDED_WIND_GENERATION": 2000, "EMBEDDED_SOLAR_GENERATION": 0}]}}),
]

# Deliberately broken payloads (made up for the test): one per validation label.
BAD_PAYLOADS = [
    ("carbon_intensity", "national", "2025-07-03T00:00:00Z", '{bad'),
    ("carbon_intensity", "national", "2025-07-03T00:30:00Z", '{}'),
    ("elexon", "imbalance", "2025-07-03T01:00:00Z", '{"data":null}'),
    ("elexon", "market-index", "2025-07-03T01:30:00Z", '{"data":[]}'),
]

LOG_FILES = {"carbon_intensity": "ci_raw", "elexon": "elexon_raw", "neso": "neso_raw"}


def write_folder(spark, folder: Path, responses=RESPONSES) -> Path:
    """Writes the responses as the three log tables of a data folder."""
    rows = {s: [] for s in LOG_FILES}
    for i, (source, endpoint, at, payload) in enumerate(responses, start=1):
        text = payload if isinstance(payload, str) else json.dumps(payload)
        rows[source].append((i, ts(at), endpoint, text))
    for source, table in LOG_FILES.items():
        if source == "neso":
            df = spark.createDataFrame([(r[0], r[1], r[3]) for r in rows[source]], "id bigint, ingested_at timestamp, payload string")
        else:
            df = spark.createDataFrame(rows[source], "id bigint, ingested_at timestamp, endpoint string, payload string")
        df.coalesce(1).write.mode("overwrite").parquet(str(folder / f"{table}.parquet"))
    return folder
