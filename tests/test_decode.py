import json

import pytest
from pyspark.sql import functions as F

from changestream.functions.decode import decode_changes
from changestream.schema import CHANGE_COLUMNS, CHANGE_SCHEMA
from tests import json_by_hand


def test_every_field_of_a_change_is_read(spark):
    """A made-up log entry with all fields set, indented with tabs, between white space."""
    want = {
        "meta": {"id": "9f-2", "dt": "2031-05-06T07:08:09Z", "domain": "b.example"},
        "id": -5,
        "type": "log",
        "namespace": -1,
        "title": "Liste: \u00c4pfel",
        "comment": "two\nlines",
        "timestamp": 1935990489,
        "user": "198.51.100.7",
        "bot": True,
        "server_name": "b.example",
        "wiki": "bwiki",
    }
    payload = f" \n{json.dumps(want, indent=chr(9))}\r\n"
    out = decode_changes(spark.createDataFrame([(payload,)], "value string"))
    assert (tuple(out.columns), out.schema) == (CHANGE_COLUMNS, CHANGE_SCHEMA)
    assert out.first().asDict(recursive=True) == want


# Made-up payloads for the test; several are deliberately broken JSON.
EDGE_CASES = [
    ('{"id":1,"extra":3}', {"id": 1}),
    ("{oops", {}),
    ('{"id":1,"type":"edit"', {}),
    ('[{"id":1}]', {}),
    ("{}", {}),
    ("null", {}),
    ("", {}),
    (None, {}),
    ('{"Type":"edit"}', {}),
    ('{"id":"12","type":"edit"}', {"type": "edit"}),
    ('{"namespace":3000000000,"type":"edit"}', {"type": "edit"}),
    ('{"bot":"true","type":"edit"}', {"type": "edit"}),
    ('{"meta":"x","type":"edit"}', {"type": "edit"}),
    ('{"type":"log","type":"edit"}', {"type": "edit"}),
    ('{"title":7}', {"title": "7"}),
    ('{"timestamp":1.5,"user":"a"}', {"user": "a"}),
    ('{"timestamp":1772413621000}', {"timestamp": 1772413621000}),
    ('{"meta":{"dt":"2026-03-02","domain":7}}', {"meta": (None, "2026-03-02", "7")}),
    ('{"id":1} trailing', {}),
    ('{"id":1}]}', {}),
    ('{"id":1}],[{"id":2}', {}),
    ('{"id":1}{"id":2}', {}),
    ('{"id":1}\n{"id":2}', {}),
    ('{"id":1},{"id":2}', {}),
    ('{"id":1}]', {}),
    ("{'id':1}", {}),
    ('{"title":NaN}', {}),
    (' \n {"id":1} \r\n', {"id": 1}),
]


@pytest.mark.parametrize("as_binary", [False, True])
def test_each_payload_gives_one_row_with_only_valid_fields(spark, as_binary):
    df = spark.createDataFrame([(p,) for p, _ in EDGE_CASES], "value string")
    if as_binary:
        df = df.select(F.col("value").cast("binary").alias("value"))
    got = decode_changes(df).collect()
    assert len(got) == len(EDGE_CASES)
    for row, (payload, expected) in zip(got, EDGE_CASES):
        fields = {name: row[name] for name in CHANGE_COLUMNS if row[name] is not None}
        if "meta" in fields:
            fields["meta"] = tuple(fields["meta"])
        assert fields == expected, payload


def test_invalid_utf8_does_not_fail_the_job(spark):
    # Made-up payload bytes: a valid document followed by a byte that is not UTF-8.
    df = spark.createDataFrame([(bytearray(b'{"type":"edit"}\xff'),), (bytearray(b'{"type":"\xc3"}'),)], "value binary")
    assert decode_changes(df).count() == 2


def test_keeps_named_columns_in_front(spark):
    df = spark.createDataFrame([("a", 1, '{"id":5}')], "path string, line_no int, line string")
    out = decode_changes(df, "line", keep=("path", "line_no"))
    assert out.columns[:3] == ["path", "line_no", "meta"]
    assert out.collect()[0]["id"] == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_equals_a_decode_by_hand_on_the_topic(spark, data_root, scale):
    topic = spark.read.parquet(f"{data_root}/{scale}/topic_records.parquet")
    got = decode_changes(topic.select("partition", "offset", "value"), "value", keep=("partition", "offset", "value")).collect()
    assert len(got) == topic.count()
    checked = 0
    for row in got:
        expected = json_by_hand.decode(row["value"])
        if expected is json_by_hand.OPEN:
            continue
        assert json_by_hand.as_tuple([row[c] for c in CHANGE_COLUMNS]) == expected, bytes(row["value"])[:200]
        checked += 1
    assert checked > 0.9 * len(got)


def test_decode_plan_has_no_shuffle_and_no_python(spark, data_root):
    topic = spark.read.parquet(f"{data_root}/sf0.01/topic_records.parquet")
    plan = decode_changes(topic)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json") == 1


def test_a_filter_on_decoded_columns_parses_each_payload_once(spark, data_root):
    topic = spark.read.parquet(f"{data_root}/sf0.01/topic_records.parquet")
    edits = decode_changes(topic).where(F.col("type") == "edit").select("id")
    plan = edits._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert all(line.count("from_json") <= 1 for line in filters)


@pytest.mark.xfail(strict=True, reason="Spark keeps the earlier valid value of a repeated key")
def test_a_repeated_key_with_a_wrongly_typed_last_value_is_null(spark):
    """Made-up payload for the test."""
    assert decode_changes(spark.createDataFrame([('{"id":1,"id":"x"}',)], "value string")).first().id is None
