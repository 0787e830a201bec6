"""Source profiling: how complete, how timely, how often revised and how repetitive each feed is.

Ordered questions (gaps, versions, pauses, unchanged runs) use :mod:`halfhour.operators.sequences`, which
partitions each series into time buckets (the hour of landing for response logs, the date for the half-hour
timeline) and stitches the bucket boundaries through a per-bucket summary, so neither a long series nor a hot
key lands whole in one task. Payload comparisons use a SHA-256 digest of the text, so
shuffles carry 32 bytes per response instead of the response itself.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhour.functions import clock
from halfhour.operators.latest import first_and_last
from halfhour.operators.sequences import join_same, run_numbers, with_previous
from halfhour.operators.stats import exact_percentile
from halfhour.plans.staging import neso_records

# Start of the history every feed is expected to cover.
HISTORY_START = dt.date(2024, 1, 1)


def payload_digest(col: str = "payload"):
    return F.sha2(F.col(col), 256)


def coverage_gaps(national: DataFrame, value: str = "intensity_forecast", origin: dt.date = HISTORY_START) -> DataFrame:
    """Runs of consecutive half-hours, from ``origin`` to the newest half-hour in the input, where ``value`` is
    absent or NULL: ``gap_start``, ``gap_end`` (end of the last missing half-hour) and ``periods``.

    Each present half-hour is paired with the previous present one; a difference of more than 30 minutes is a
    gap. A sentinel just before ``origin`` and one just after the newest half-hour close the runs at both ends.
    """
    origin_ts = F.lit(origin).cast("timestamp_ntz")
    present = national.where(F.col(value).isNotNull() & (F.col("start_time") >= origin_ts)).select("start_time")
    # The opening sentinel does not depend on the data; with no input rows it pairs with nothing.
    first = national.sparkSession.range(1).select(clock.plus_minutes(origin_ts, -clock.PERIOD_MINUTES).alias("start_time"))
    last = national.agg(clock.period_end(F.max("start_time")).alias("start_time")).where(
        F.col("start_time").isNotNull() & (F.col("start_time") > origin_ts)
    )
    points = present.unionByName(first).unionByName(last)
    paired = with_previous(points, [], ["start_time"], ["start_time"], F.to_date("start_time"))
    step = clock.PERIOD_MINUTES * 60_000_000
    periods = ((clock.epoch_micros(F.col("start_time")) - clock.epoch_micros(F.col("prev_start_time"))) / step - 1).cast(
        "int"
    )
    gaps = paired.where(F.col("prev_start_time").isNotNull()).select(
        clock.period_end(F.col("prev_start_time")).alias("gap_start"),
        F.col("start_time").alias("gap_end"),
        periods.alias("periods"),
    )
    return gaps.where(F.col("periods") > 0)


IMBALANCE_VALUES = ["created_datetime", "system_buy_price", "system_sell_price", "net_imbalance_volume"]


def revision_history(stg_imbalance: DataFrame, values: list[str] = IMBALANCE_VALUES) -> DataFrame:
    """Identical re-fetches collapsed into versions per half-hour.

    Rows are ordered by landing time (then by the values, NULL first); a version is a maximal run of rows
    with equal values, NULL equal to NULL, so a value that comes back after a change is a new version.
    ``known_to`` is when the next version was first seen.
    """
    rows = stg_imbalance.select("start_time", "ingested_at", *values)
    numbered = run_numbers(
        rows, ["start_time"], ["ingested_at", *values], values, clock.hour_bucket(F.col("ingested_at")), name="version_no"
    )
    versions = numbered.groupBy("start_time", "version_no").agg(
        F.min("ingested_at").alias("known_from"),
        F.count(F.lit(1)).alias("copies"),
        *[F.min(v).alias(v) for v in values],
    )
    nxt = versions.select(
        "start_time", (F.col("version_no") - 1).alias("version_no"), F.col("known_from").alias("known_to")
    )
    out = join_same(versions, nxt, ["start_time", "version_no"])
    return out.select(
        "start_time", F.col("version_no").cast("int"), "known_from", "known_to", "copies", *values
    )


def late_revisions(history: DataFrame, late_days: int = 7) -> DataFrame:
    """Per month: half-hours, how many were revised, and how many were revised more than ``late_days`` after
    the period ended; the longest such delay in days."""
    period_end = clock.period_end(F.col("start_time"))
    delay_days = (clock.epoch_micros(F.col("known_from")) - clock.epoch_micros(period_end)) / F.lit(86_400_000_000.0)
    later = F.col("version_no") > 1
    per = history.groupBy("start_time").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.when(later, delay_days)).alias("max_delay"),
    )
    return per.groupBy(clock.month_start(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("revised"),
        F.count(F.when(F.col("max_delay") > late_days, 1)).alias("late"),
        F.max("max_delay").alias("max_delay_days"),
    )


def revision_magnitude(history: DataFrame, prices: Sequence[str] = ("system_buy_price", "system_sell_price")) -> DataFrame:
    """Per month and price: how far half-hours moved from their first to their last version, unrevised ones included."""
    ends = [end(p, "version_no").alias(f"{name}_{p}") for p in prices for name, end in (("first", F.min_by), ("last", F.max_by))]
    per = history.where(F.col("start_time").isNotNull()).groupBy("start_time").agg(*ends)
    moves = F.array(*[F.struct(F.lit(p).alias("price"), (F.col(f"last_{p}") - F.col(f"first_{p}")).cast("double").alias("move")) for p in prices])
    rows = per.select(clock.month_start(F.col("start_time")).alias("month"), F.inline(moves)).where(F.col("move").isNotNull())
    return rows.groupBy("month", "price").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("move") != 0).alias("changed"),
        F.avg(F.abs("move")).alias("mean_abs_move"),
        F.max(F.abs("move")).alias("max_abs_move"),
    )


def publication_latency(sources: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Per (model, measure): minutes from a half-hour's end to the first snapshot holding a value for it.

    ``n`` half-hours, median and 90th percentile (linear interpolation between order statistics) and worst.
    The exact percentile runs over one value per half-hour, a set bounded by the calendar.
    """
    parts = []
    for (model, measure), df in sources.items():
        first = (
            df.where(F.col(measure).isNotNull())
            .groupBy("start_time")
            .agg(F.min("ingested_at").alias("first_seen"), F.min("end_time").alias("end_time"))
        )
        delay = clock.minutes_between(F.col("end_time"), F.col("first_seen"))
        per = first.select(delay.alias("d")).agg(
            F.count("d").alias("n"),
            exact_percentile(F.col("d"), 0.5).alias("p50_min"),
            exact_percentile(F.col("d"), 0.9).alias("p90_min"),
            F.max("d").alias("max_min"),
        )
        parts.append(per.select(F.lit(model).alias("model"), F.lit(measure).alias("measure"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_run_log(lines: DataFrame) -> DataFrame:
    """Run-log lines ``logged_at,source,status,duration_s,error`` split at their first four commas.

    Adds ``parsed`` (true when the line has all five fields and a readable instant and duration); the error
    text keeps any further commas and is NULL when empty.
    """
    parts = F.split(F.col("line"), ",", 5)
    logged_at = clock.parse_instant(F.get(parts, F.lit(0)))
    duration = F.get(parts, F.lit(3)).try_cast("double")
    error = F.get(parts, F.lit(4))
    return lines.select(
        "line",
        logged_at.alias("logged_at"),
        F.get(parts, F.lit(1)).alias("source"),
        F.get(parts, F.lit(2)).alias("status"),
        duration.alias("duration_s"),
        F.when(error != "", error).alias("error"),
        ((F.size(parts) == 5) & logged_at.isNotNull() & duration.isNotNull()).alias("parsed"),
    )


def run_audit(parsed: DataFrame) -> DataFrame:
    """Per source: runs, errors, duration median / 95th percentile / max, longest pause, first and last run.

    Takes :func:`parse_run_log` output with identical lines already removed and unparsable ones set aside.
    """
    paired = with_previous(
        parsed.select("source", "logged_at", "status", "duration_s"),
        ["source"],
        ["logged_at"],
        ["logged_at"],
        clock.hour_bucket(F.col("logged_at")),
    )
    pause = (clock.epoch_micros(F.col("logged_at")) - clock.epoch_micros(F.col("prev_logged_at"))) / F.lit(1_000_000.0)
    return paired.groupBy("source").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
        exact_percentile(F.col("duration_s"), 0.5).alias("p50_s"),
        exact_percentile(F.col("duration_s"), 0.95).alias("p95_s"),
        F.max("duration_s").alias("max_s"),
        F.max(pause).alias("longest_pause_s"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def stale_feed_runs(raw: DataFrame, min_responses: int = 3) -> DataFrame:
    """Runs of at least ``min_responses`` consecutive responses of one endpoint with byte-identical payloads."""
    rows = raw.select("source", "endpoint", "raw_id", "ingested_at", payload_digest().alias("digest"))
    numbered = run_numbers(
        rows, ["source", "endpoint"], ["ingested_at", "raw_id"], ["digest"], clock.hour_bucket(F.col("ingested_at"))
    )
    runs = numbered.groupBy("source", "endpoint", "run_no").agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"), F.count(F.lit(1)).alias("responses")
    )
    return runs.where(F.col("responses") >= min_responses).select("source", "endpoint", "first_at", "last_at", "responses")


def duplicate_responses(raw: DataFrame) -> DataFrame:
    """Per endpoint: responses, distinct payloads, copies landed twice at the same instant, and payload bytes."""
    d = raw.select("source", "endpoint", "ingested_at", payload_digest().alias("digest"), F.octet_length("payload").alias("b"))
    return d.groupBy("source", "endpoint").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("digest").alias("distinct_payloads"),
        (F.count(F.lit(1)) - F.count_distinct("ingested_at", "digest")).alias("double_landed"),
        F.sum("b").cast("long").alias("bytes"),
    )


def distinct_payloads_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per endpoint and landing month: exact response count and a HyperLogLog estimate of distinct payloads.

    The sketch is a fixed-size register array merged map-side, so the cost per group does not grow with it.
    """
    return raw.groupBy("source", "endpoint", clock.month_start(F.col("ingested_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.approx_count_distinct("payload", rsd).cast("double").alias("approx_distinct"),
    )


def forecast_revision_drift(stg_national: DataFrame) -> DataFrame:
    """Per month: how far each half-hour's forecast moved between its first and last known value."""
    rows = stg_national.where(F.col("intensity_forecast").isNotNull())
    fl = first_and_last(rows, ["start_time"], "ingested_at", "intensity_forecast")
    drift = F.col("last_value") - F.col("first_value")
    return fl.groupBy(clock.month_start(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(drift != 0, 1)).alias("changed"),
        F.avg(F.abs(drift)).alias("mean_abs_drift"),
        F.max(F.abs(drift)).cast("int").alias("max_abs_drift"),
    )


def endpoint_freshness(raw: DataFrame, staged_starts: DataFrame) -> DataFrame:
    """Per endpoint present in the logs: responses, last landing, and oldest and newest half-hour delivered.

    ``staged_starts`` holds ``source, endpoint, start_time`` from each endpoint's staging model.
    """
    responses = raw.groupBy("source", "endpoint").agg(
        F.count(F.lit(1)).alias("responses"), F.max("ingested_at").alias("last_ingested_at")
    )
    spans = staged_starts.groupBy("source", "endpoint").agg(
        F.min("start_time").alias("oldest_start"), F.max("start_time").alias("newest_start")
    )
    return responses.join(spans, on=["source", "endpoint"], how="left").select(
        "source", "endpoint", "responses", "last_ingested_at", "oldest_start", "newest_start"
    )


def missing_history_spans(covered: DataFrame, origin: dt.date = HISTORY_START) -> DataFrame:
    """Runs of whole dates with no staged data per endpoint, from ``origin`` to its newest covered date.

    ``covered`` holds ``source, endpoint, settlement_date`` (repeats allowed). Each covered date is paired with
    the previous one; a sentinel the day before ``origin`` opens the range.
    """
    dates = covered.where(F.col("settlement_date") >= F.lit(origin)).select(
        "source", "endpoint", F.col("settlement_date").alias("d")
    ).distinct()
    sentinel = dates.select("source", "endpoint").distinct().select(
        "source", "endpoint", F.date_sub(F.lit(origin), 1).alias("d")
    )
    paired = with_previous(dates.unionByName(sentinel), ["source", "endpoint"], ["d"], ["d"], F.trunc("d", "month"))
    gaps = paired.where(F.datediff("d", "prev_d") > 1)
    return gaps.select(
        "source",
        "endpoint",
        F.date_add("prev_d", 1).alias("first_date"),
        F.date_sub("d", 1).alias("last_date"),
        (F.datediff("d", "prev_d") - 1).cast("int").alias("days"),
    )


def backfill_completeness(ranges: DataFrame, staged_starts: DataFrame) -> DataFrame:
    """Per requested range: half-hours expected, held and missing, and the first one missing.

    ``ranges`` holds ``span_id, source, endpoint, utc_start, utc_end``; ``staged_starts`` ``source, endpoint,
    start_time`` (repeats allowed). Every endpoint gets one calendar of the half-hours that its ranges span, with
    running counts; a range then looks up only its two ends, however long it is. The calendar doesn't grow with the
    number of ranges or responses.
    """
    keys = ["source", "endpoint"]
    days = ranges.groupBy(*keys).agg(F.to_date(F.min("utc_start")).alias("first"), F.to_date(F.max("utc_end")).alias("last"))
    days = days.select(*keys, F.explode(F.sequence("first", "last")).alias("day"))
    starts = clock.plus_minutes(F.col("day").cast("timestamp_ntz"), F.col("period") * clock.PERIOD_MINUTES)
    calendar = days.select(*keys, "day", F.explode(F.sequence(F.lit(0), F.lit(47))).alias("period")).select(*keys, starts.alias("start_time"))
    held = staged_starts.select(*keys, "start_time").distinct().withColumn("held", F.lit(1))
    marked = calendar.join(held, [*keys, "start_time"], "left")
    in_order = Window.partitionBy(*keys).orderBy("start_time")
    counted = marked.select(
        *keys,
        "start_time",
        F.coalesce(F.sum("held").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.min(F.when(F.col("held").isNull(), F.col("start_time"))).over(in_order.rowsBetween(0, Window.unboundedFollowing)).alias("next_missing"),
    )
    opening = counted.select(*keys, F.col("start_time").alias("utc_start"), F.col("before").alias("before_start"), "next_missing")
    closing = counted.select(*keys, F.col("start_time").alias("utc_end"), F.col("before").alias("before_end"))
    found = ranges.join(opening, [*keys, "utc_start"]).join(closing, [*keys, "utc_end"])
    expected = (clock.minutes_between(F.col("utc_start"), F.col("utc_end")) / clock.PERIOD_MINUTES).cast("long")
    held_count = F.col("before_end") - F.col("before_start")
    return found.select(
        "span_id",
        *keys,
        expected.alias("expected"),
        held_count.alias("held"),
        (expected - held_count).alias("missing"),
        F.when(F.col("next_missing") < F.col("utc_end"), F.col("next_missing")).alias("first_missing"),
    )


def _json_type(value: object) -> str:
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return kinds.get(type(value), "number")


def json_fields(text: str | None) -> set[tuple[str, str]] | None:
    """Path and JSON type of every field below the top value; None if the text isn't one valid JSON value.

    Keys are joined by ``.`` and an array's elements are ``[]``. Of a repeated key the last value counts. Nesting too
    deep for the parser (thousands of levels) counts as invalid.
    """

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        # Numbers are told from the rest, their values aren't needed: floats take any number of digits.
        top = json.loads(text or "", parse_int=float, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    found, left = set(), [("", top)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            below = [(f"{path}[]", v) for v in value]
        else:
            continue
        found |= {(name, _json_type(v)) for name, v in below}
        left += [(name, v) for name, v in below if isinstance(v, (dict, list))]
    return found


def payload_fields(raw: DataFrame) -> DataFrame:
    """Every field and JSON type each endpoint has delivered: responses holding it, first and last landing.

    Payloads of any shape are walked, one response at a time, in the scan's own tasks; only the distinct fields go on.
    """

    @F.pandas_udf("array<struct<path: string, json_type: string>>")
    def fields(payloads: pd.Series) -> pd.Series:
        # Escaped halves of surrogate pairs can't be stored as text and become question marks.
        listed = ([{"path": p.encode("utf-8", "replace").decode(), "json_type": t} for p, t in json_fields(text) or ()] for text in payloads)
        return pd.Series(list(listed), dtype=object)

    rows = raw.select("source", "endpoint", "ingested_at", F.inline(F.array_distinct(fields("payload"))))
    return rows.groupBy("source", "endpoint", "path", "json_type").agg(
        F.count(F.lit(1)).alias("responses"), F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )


def local_day_completeness(neso_raw: DataFrame) -> DataFrame:
    """London-clock days of the demand feed whose distinct periods are not exactly 1..expected.

    ``expected`` is the number of half-hours between the London midnights opening the day and the next
    (46, 48 or 50); ``seen`` counts distinct in-range periods and ``out_of_range`` distinct others.
    """
    r = neso_records(neso_raw).where(F.col("local_date").isNotNull())
    span = clock.epoch_micros(clock.local_midnight(F.date_add("local_date", 1))) - clock.epoch_micros(
        clock.local_midnight(F.col("local_date"))
    )
    expected = (span / (clock.PERIOD_MINUTES * 60_000_000)).cast("int")
    p = F.col("local_period")
    per = (
        r.select("local_date", "local_period")
        .distinct()
        .withColumn("expected", expected)
        .groupBy("local_date", "expected")
        .agg(
            F.count(F.when((p >= 1) & (p <= F.col("expected")), 1)).cast("int").alias("seen"),
            F.count(F.when((p < 1) | (p > F.col("expected")), 1)).cast("int").alias("out_of_range"),
        )
    )
    return per.where((F.col("seen") != F.col("expected")) | (F.col("out_of_range") > 0)).select(
        "local_date", "expected", "seen", "out_of_range"
    )


def regional_forecast_drift(stg_regional: DataFrame) -> DataFrame:
    """Per month and region: how far each half-hour's regional forecast moved from first to last known value."""
    rows = stg_regional.where(F.col("intensity_forecast").isNotNull())
    fl = first_and_last(rows, ["start_time", "region_id"], "ingested_at", "intensity_forecast")
    drift = F.col("last_value") - F.col("first_value")
    return fl.groupBy(clock.month_start(F.col("start_time")).alias("month"), "region_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(drift != 0, 1)).alias("changed"),
        F.avg(F.abs(drift)).alias("mean_abs_drift"),
        F.max(F.abs(drift)).cast("int").alias("max_abs_drift"),
    )
