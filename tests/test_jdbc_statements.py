"""Statement builders of the database sinks."""

import pytest

from tidewater.streaming.jdbc import JdbcSink, JdbcTarget, insert_new_sql, upsert_sql


def _target(dialect):
    return JdbcTarget("jdbc:x", "status", ["vin"], ["vin", "brand_name", "ts"], dialect=dialect)


def test_insert_new_only():
    sql = insert_new_sql(_target("ansi"))
    assert sql == ("INSERT INTO status (vin, brand_name, ts) SELECT s.vin, s.brand_name, s.ts FROM status_stage s "
                   "WHERE NOT EXISTS (SELECT 1 FROM status t WHERE t.vin = s.vin)")


LATER = "(s.ts > t.ts OR (t.ts IS NULL AND s.ts IS NOT NULL))"


def test_upsert_dialects():
    assert upsert_sql(_target("ansi"), ["ts"]) == [
        f"MERGE INTO status t USING status_stage s ON t.vin = s.vin WHEN MATCHED AND {LATER} THEN UPDATE SET "
        "brand_name = s.brand_name, ts = s.ts WHEN NOT MATCHED THEN INSERT (vin, brand_name, ts) "
        "VALUES (s.vin, s.brand_name, s.ts)"]
    assert upsert_sql(_target("postgresql"))[0].endswith(
        "ON CONFLICT (vin) DO UPDATE SET brand_name = EXCLUDED.brand_name, ts = EXCLUDED.ts")
    assert upsert_sql(_target("mysql"), ["ts"]) == [
        "UPDATE status t JOIN status_stage s ON t.vin = s.vin SET t.brand_name = s.brand_name, t.ts = s.ts "
        f"WHERE {LATER}", insert_new_sql(_target("mysql"))]


def test_equal_first_columns_are_decided_by_the_next():
    sql = upsert_sql(_target("ansi"), ["ts", "brand_name"])[0]
    assert "(s.ts = t.ts OR (t.ts IS NULL AND s.ts IS NULL)) AND (s.brand_name > t.brand_name OR" in sql
    with pytest.raises(ValueError):
        upsert_sql(_target("ansi"), ["num"])


def test_deleted_keys_stay_as_marked_rows(spark, monkeypatch):
    target = JdbcTarget("jdbc:x", "copy", ["id"], ["id", "text", "last_seq", "deleted"])
    sink, seen = JdbcSink(target, lambda: None, "q"), {}
    monkeypatch.setattr(sink, "_stage", lambda rows: seen.update(rows=[tuple(r) for r in rows.collect()]))
    monkeypatch.setattr(sink, "_transaction", lambda batch_id, statements, query_id: seen.update(sql=statements))
    sink.apply_changes(spark.createDataFrame([(1, None, 9, True)], "id long, text string, last_seq long, deleted boolean"), 0)
    assert seen["rows"] == [(1, None, 9, 1)]
    assert len(seen["sql"]) == 1 and "s.last_seq > t.last_seq" in seen["sql"][0] and "DELETE" not in seen["sql"][0]
