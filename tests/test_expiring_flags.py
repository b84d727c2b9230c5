"""What the expiring flag repair reads several times."""

from shopstream.plans import logs
from shopstream.sources.app_logs import parse_logs


def test_expiring_repair_reads_stored_rows_without_records(spark, monkeypatch):
    def repair(rows, ttl_ms):
        assert "rec" not in rows.columns and "from_json" not in rows._jdf.queryExecution().toString()
        return rows.selectExpr("*", "is_new_in as is_new_out", "day as state_day")

    monkeypatch.setattr(logs, "repair_new_flags_ttl", repair)
    raw = spark.createDataFrame([], "value string, arrival_ts timestamp")
    assert logs.visitor_flag_repair_ttl(spark, "unused", logs=parse_logs(raw)).count() == 0
