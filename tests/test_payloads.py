"""What counts as one valid JSON payload, and what it gives. All payloads are made up for the tests."""

from pyspark.sql import functions as F

from halfhour.functions.payloads import is_json, record_array, text_struct
from halfhour.plans import publish, staging

# Payload, whether it is valid JSON, and the values of ``a`` in its records.
CASES = [
    ('{"data":[{"a":1}]}', True, ["1"]),
    (' {"data":[{"a":"1"},{}]}\n', True, ["1", None]),
    ('{"data":[1,{"a":2}]}', True, [None, "2"]),
    ('{"_end":3,"data":[{"a":7}]}', True, ["7"]),
    ('{"data":[]}', True, []),
    ('{"data":null}', True, None),
    ("null", True, None),
    ("5", True, None),
    ('{"data":[{"a":1}]}]', False, None),
    ('{"data":[{"a":1}]}],[{"a":1}', False, None),
    ('{"data":[{"a":1}]},null],[1', False, None),
    ('{"data":[{"a":1}]},{"data":[]}', False, None),
    ('{"data":[{"a":1}]} x', False, None),
    ('{"data":[{"a":1}', False, None),
    ("{'data':[]}", False, None),
    ('{"data":[{"a":NaN}]}', False, None),
    ("1,2", False, None),
    ("1],[2", False, None),
    (" ", False, None),
    ("", False, None),
    (None, False, None),
]


def test_only_one_whole_value_counts(spark):
    rows = spark.createDataFrame([(n, case[0]) for n, case in enumerate(CASES)], "n int, payload string").select(
        "n", is_json(F.col("payload")).alias("valid"), record_array(F.col("payload"), ["data"], text_struct("a")).alias("records")
    )
    got = [(r.valid, None if r.records is None else [record.a for record in r.records]) for r in rows.orderBy("n").collect()]
    assert got == [case[1:] for case in CASES]


def test_a_stray_bracket_gives_no_rows_and_the_label_malformed(spark):
    record = '{"startTime":"2025-07-01T00:00:00Z","systemBuyPrice":1.5}'
    payloads = [f'{{"data":[{record}]}}', f'{{"data":[{record}]}}]', f'{{"data":[{record}]}}],[{record}']
    raw = spark.createDataFrame([("elexon", "imbalance", n, p) for n, p in enumerate(payloads)], "source string, endpoint string, raw_id long, payload string")
    raw = raw.withColumn("ingested_at", F.lit("2025-07-02").cast("timestamp_ntz"))
    assert staging.stage("stg_elexon_imbalance", raw).count() == 1
    assert [r.status for r in publish.label_payloads(raw).orderBy("raw_id").collect()] == ["ok", "malformed", "malformed"]
