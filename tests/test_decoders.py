"""Small exact cases for the JSON, delimited and envelope decoders.

All message texts below are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from tidewater.functions import envelope as E
from tidewater.functions import telemetry as T


def _topic(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset bigint, value string")


def test_telemetry_decode_is_strict_about_json_types(spark):
    values = [
        '{"num":17,"statusKeyValueMap":{"f1":"push","f2":64,"f3":41.25},"ts":1772449200123,"vin":"V1"}',
        ' { "vin" : "V2", "ts": 5, "extra": {"deep": [1, 2]} } ',
        '{"vin":123,"ts":1.0,"num":"7","statusKeyValueMap":{"f1":5,"f2":"3","f3":"1.5"}}',
        '{"vin":"V4","statusKeyValueMap":{"f2":3000000000,"f3":1}}',
        '{"vin":"V5","statusKeyValueMap":null}',
        '{"vin":"V6","statusKeyValueMap":[1]}',
        '{"num":99999999999999999999,"vin":null}',
        "{}",
        "[]", "null", '""', "ping", "", None, '{"vin":"V7"', '{"vin":"V8"} trailing',
    ]
    out = {r.msg_offset: r for r in T.decode(_topic(spark, values)).collect()}
    assert out[0].kind == "object" and (out[0].num, out[0].ts, out[0].vin) == (17, 1772449200123, "V1")
    assert out[0].statusKeyValueMap.asDict() == {"f1": "push", "f2": 64, "f3": 41.25}
    assert (out[1].vin, out[1].ts, out[1].statusKeyValueMap) == ("V2", 5, None)
    assert (out[2].vin, out[2].ts, out[2].num) == (None, None, None)
    assert out[2].statusKeyValueMap.asDict() == {"f1": None, "f2": None, "f3": None}
    assert out[3].statusKeyValueMap.asDict() == {"f1": None, "f2": None, "f3": 1.0}
    assert out[4].statusKeyValueMap is None and out[5].statusKeyValueMap is None
    assert out[6].num is None and out[6].vin is None
    assert out[7].kind == "object"
    kinds = [out[i].kind for i in range(8, 16)]
    assert kinds == ["not_object", "not_object", "not_object", "not_json", "not_json", "null_value",
                     "not_json", "not_json"]


def test_rowtime_drops_milliseconds(spark):
    df = spark.createDataFrame([(1662083387259,), (-1,), (None,)], "ts bigint")
    got = [r[0] for r in df.select(T.rowtime_seconds(F.col("ts")).cast("string")).collect()]
    assert got == ["2022-09-02 01:49:47", "1969-12-31 23:59:59", None]


def test_encode_round_trip(spark):
    values = ['{"vin":"a\\"b\\\\c\\n\\u00e9","ts":1,"num":-2,"statusKeyValueMap":{"f1":null,"f2":7,"f3":1e-7}}',
              '{"vin":"only"}']
    d = T.decode(_topic(spark, values))
    enc = d.select("msg_offset", T.encode(F.col("num"), F.col("ts"), F.col("vin"), F.col("statusKeyValueMap")).alias("j"))
    rows = {r.msg_offset: r.j for r in enc.collect()}
    first = json.loads(rows[0])
    assert list(first) == ["num", "statusKeyValueMap", "ts", "vin"]
    assert first["vin"] == 'a"b\\c\né' and first["statusKeyValueMap"] == {"f2": 7, "f3": 1e-7}
    assert json.loads(rows[1]) == {"vin": "only"}
    back = T.decode(spark.createDataFrame([(0, i, v) for i, v in rows.items()],
                                          "kafka_partition int, msg_offset bigint, value string"))
    assert sorted(back.drop("kind").collect()) == sorted(d.drop("kind").collect())


def test_envelope_reasons_and_fields(spark):
    values = [
        '{"value":[{"name":"青溪水厂", "entry_time":"1772449200456", "name_manual_type":"县级", "remark":"抽测", '
        '"update_time":"1772449200456"}]}',
        '{"value":[{"name":" a ","entry_time":1772449200456,"x":1},{"name":"second"}]}',
        '{"value":[]}', '{"other":1}', '{"value":null}', '{"value":["x"]}', '[{"value":[]}]',
        '{"value":[{"remark":"he said "hi""}]}', None, "element-3",
        '{"value":[{"remark":"q\\"b\\\\n\\nl"}]}',
        '{"value":[{"name":1.50,"entry_time":1e3,"remark":"5.0, \\"7e1","update_time":-0}], "x":[2.0,true]}',
        json.dumps({"value": [{"remark": '\\"1.0' * 30_000, "name": 12345678901234567890123}]}),
    ]
    out = {r.msg_offset: r for r in E.unwrap(_topic(spark, values)).collect()}
    assert out[0].ok and (out[0].name, out[0].remark) == ("青溪水厂", "抽测")
    assert (out[1].name, out[1].entry_time, out[1].remark, out[1].elements) == (" a ", "1772449200456", None, 2)
    reasons = [out[i].reason for i in range(2, 10)]
    assert reasons == ["empty_array", "no_array", "no_array", "first_not_object", "not_object", "not_json",
                       "null_value", "not_json"]
    assert (out[11].name, out[11].entry_time, out[11].remark, out[11].update_time) == ("1.50", "1e3", '5.0, "7e1', "-0")
    assert (out[12].remark, out[12].name) == ('\\"1.0' * 30_000, "12345678901234567890123")
    assert out[10].remark == 'q"b\\n\nl'
    wrapped = E.unwrap(_topic(spark, values)).where("ok").select(
        "msg_offset", E.wrap(*[F.col(f) for f in E.MONITORING_FIELDS]).alias("j"))
    for r in wrapped.collect():
        rec = json.loads(r.j)["value"][0]
        for f in E.MONITORING_FIELDS:
            assert rec.get(f) == getattr(out[r.msg_offset], f)


def test_station_report_types(spark):
    good = {"name_wave": "枯水期", "code_wave": 2, "code_monitor_type": "3", "code_manual_type": "x",
            "assessment_level": 4, "is_black": "0", "latitude": 30.5, "longitude": "120.1",
            "monitor_mode": "人工 ", "entry_time": "2022-08-29 10:00:00", "update_time": "2022/08/29 10:00:00",
            "rksj": "2022-02-30 10:00:00", "ywsj": None}
    values = [json.dumps({"value": [good]}, ensure_ascii=False), '{"value":[{"name_wave":"a"', json.dumps(good)]
    out = {r.msg_offset: r for r in E.decode_station(_topic(spark, values)).collect()}
    r = out[0]
    assert (r.code_wave, r.code_monitor_type, r.code_manual_type, r.is_black) == (2, 3, None, 0)
    assert (r.latitude, r.longitude, r.monitor_mode) == (30.5, None, "人工 ")
    assert str(r.entry_time) == "2022-08-29 10:00:00" and r.update_time is None and r.rksj is None
    assert list(r.problems) == ["code_manual_type", "longitude", "rksj", "update_time"]
    assert list(out[1].problems) == ["bad_envelope"] and list(out[2].problems) == ["bad_envelope"]


def test_telemetry_number_boundaries(spark):
    # Made-up messages probing integer and type boundaries.
    values = [
        '{"vin":"a","ts":-1,"num":9223372036854775807,"statusKeyValueMap":{"f2":2147483647,"f3":-0.0}}',
        '{"vin":"b","ts":9223372036854775808,"statusKeyValueMap":{"f2":2147483648,"f3":1e308}}',
        '{"vin":"c","ts":1.5e3,"statusKeyValueMap":{"f2":-2147483648,"f3":true,"f1":{"x":1}}}',
        '{"vin":true,"statusKeyValueMap":{"f1":["stop"],"f2":null}}',
    ]
    out = {r.msg_offset: r for r in T.decode(_topic(spark, values)).collect()}
    assert (out[0].ts, out[0].num, out[0].statusKeyValueMap.f2) == (-1, 9223372036854775807, 2147483647)
    assert (out[1].ts, out[1].statusKeyValueMap.f2, out[1].statusKeyValueMap.f3) == (None, None, 1e308)
    assert (out[2].ts, out[2].statusKeyValueMap.f2, out[2].statusKeyValueMap.f3) == (None, -2147483648, None)
    assert out[2].statusKeyValueMap.f1 is None
    assert out[3].vin is None and out[3].statusKeyValueMap.asDict() == {"f1": None, "f2": None, "f3": None}
    rt = T.decode(_topic(spark, values)).select(T.rowtime_seconds(F.col("ts")).cast("string")).collect()
    assert rt[0][0] == "1969-12-31 23:59:59" and rt[1][0] is None


def test_only_whole_json_texts_are_valid(spark):
    values = ['{"vin":"A"}{"vin":"B"}', '{"vin":"A"} x}', "[1] junk", "5 abc", "1,2", ' {"vin":"A","vin":"B"} ', "5"]
    out = {r.msg_offset: r for r in T.decode(_topic(spark, values)).collect()}
    assert [out[i].kind for i in range(7)] == ["not_json"] * 5 + ["object", "not_object"]
    assert out[5].vin == "B"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_station_record_is_read_once_for_all_fields(spark):
    # Besides, the checks of the envelope look at the record.
    assert 0 < _plan(E.decode_station(_topic(spark, [None]))).count("$.value[0]") <= 4


def test_a_telemetry_message_is_read_once_for_all_fields(spark):
    assert _plan(T.decode(_topic(spark, [None]))).count("$.statusKeyValueMap") == 1
