"""The payload archive gives the logs back, stores each payload once, and notices damage."""

import pytest
from pyspark.sql import functions as F

from halfhour.sources import archive
from halfhour.sources.tables import all_logs
from tests.fixtures import BAD_PAYLOADS, RESPONSES, write_folder


def test_archive_restores_the_logs(spark, tmp_path):
    logs = all_logs(spark, str(write_folder(spark, tmp_path / "logs", RESPONSES + BAD_PAYLOADS + RESPONSES[:3])))
    folder = str(tmp_path / "archive")
    archive.archive(logs.where("raw_id % 2 = 0"), folder)
    with pytest.raises(RuntimeError, match="differs"):
        archive.check(logs, folder)
    for _ in range(2):  # archiving the same again changes nothing
        archived = archive.archive(logs, folder)
        archive.check(logs, folder)
        restored = archive.restore(spark, folder)
        columns = restored.columns
        assert restored.exceptAll(logs.select(columns)).count() == 0 and restored.count() == logs.count() == archived.count()
    payloads = spark.read.schema(archive.PAYLOADS).parquet(f"{folder}/payloads")
    assert payloads.count() == logs.select("source", "endpoint", "payload").distinct().count() < logs.count()
    summary = archive.payload_summary(archived)
    assert summary.agg(F.sum("responses")).first()[0] == logs.count()
