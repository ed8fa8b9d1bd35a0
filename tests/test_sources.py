import pytest

from changestream.sources.tables import Table
from changestream.sources.topic import Topic


def test_a_table_needs_exactly_one_location():
    with pytest.raises(ValueError):
        Table()
    with pytest.raises(ValueError):
        Table(path="/a", name="db.t")
    assert Table(name="db.t").label == "db.t"


def test_a_topic_needs_exactly_one_location():
    with pytest.raises(ValueError):
        Topic()
    with pytest.raises(ValueError):
        Topic(name="changes.recent", path="/t")
    assert Topic(name="changes.recent").is_broker
    assert not Topic(path="/t").is_broker


def test_a_folder_topic_publishes_values_without_keys(spark, tmp_path):
    topic = Topic(path=str(tmp_path / "topic"))
    topic.publish(spark.createDataFrame([("a",), ("b",), ("a",)], "value string"))
    got = sorted((r.key, bytes(r.value)) for r in topic.read(spark).collect())
    assert got == [(None, b"a"), (None, b"a"), (None, b"b")]


def test_catalog_names_are_quoted_part_by_part(spark):
    from pyspark.errors import AnalysisException, ParseException

    table = Table(name="lake.change-db.recent_changes")
    assert table.identifier == "`lake`.`change-db`.`recent_changes`"
    assert Table(name="`lake`.`db`.t").identifier == "`lake`.`db`.t"
    with pytest.raises(ParseException):
        spark.read.table(table.name)
    # Quoted, the name parses; this session simply has no such catalog.
    with pytest.raises(AnalysisException) as raised:
        table.read(spark)
    assert not isinstance(raised.value, ParseException)
