"""The change topic: read as a stream or a batch, and published to.

In production the topic is a Kafka topic (`format="kafka"`), read with Spark's
Kafka source and written with its Kafka sink; both need the Kafka connector on
the classpath, which this environment lacks, so that branch is untested here.
A folder of Parquet files with the topic-record columns can stand in for the
topic (`path=`): publishing appends files, and a stream over the folder picks up
each new file once, recording its progress in the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changestream.schema import TOPIC_RECORD_SCHEMA
from changestream.sources.files import ANY_AGE
from changestream.settings import producer_options


@dataclass(frozen=True)
class Topic:
    """A message topic, by broker topic name or by a folder standing in for it."""

    name: str | None = None
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.name) == bool(self.path):
            raise ValueError("a topic needs exactly one of `name` (broker) or `path` (folder)")

    @property
    def is_broker(self) -> bool:
        return self.name is not None

    # -- reading ---------------------------------------------------------------

    def read_stream(self, spark: SparkSession, starting_offsets: str | None = None) -> DataFrame:
        """The topic's records as a streaming DataFrame with a binary `value`.

        A broker topic starts from `starting_offsets` on the first run (Spark's
        default is the latest offset); later runs resume from the checkpoint.
        """
        if self.is_broker:
            reader = spark.readStream.format("kafka").option("subscribe", self.name).options(**self.options)
            if starting_offsets:
                reader = reader.option("startingOffsets", starting_offsets)
            return reader.load()
        return spark.readStream.schema(TOPIC_RECORD_SCHEMA).options(**ANY_AGE).options(**self.options).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record now on the topic, as a batch DataFrame."""
        if self.is_broker:
            return (
                spark.read.format("kafka")
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .options(**self.options)
                .load()
            )
        return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self.path)

    # -- publishing ------------------------------------------------------------

    def _records(self, df: DataFrame) -> DataFrame:
        key = F.col("key") if "key" in df.columns else F.lit(None).cast("binary")
        cols = [key.alias("key"), F.col("value").cast("binary").alias("value")]
        if not self.is_broker:
            cols.append(F.lit(None).cast("string").alias("topic"))
        return df.select(*cols)

    def publish(self, df: DataFrame, settings: Mapping | None = None) -> None:
        """Publishes every row's `value` (and `key`, NULL when absent) once.

        The broker writer takes its delivery options (acknowledgements, linger,
        batch size) from the settings; it retries failed sends, so delivery is
        at least once.
        """
        records = self._records(df)
        if self.is_broker:
            (
                records.write.format("kafka")
                .option("topic", self.name)
                .options(**producer_options(settings))
                .options(**self.options)
                .save()
            )
        else:
            records.write.mode("append").parquet(self.path)

    def publish_stream(
        self,
        df: DataFrame,
        checkpoint: str,
        settings: Mapping | None = None,
        *,
        interval: str = "60 seconds",
        available_now: bool = False,
    ) -> StreamingQuery:
        """Starts publishing a streaming DataFrame's `value` column, checkpointed."""
        records = self._records(df)
        writer = records.writeStream.option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        if self.is_broker:
            return (
                writer.format("kafka")
                .option("topic", self.name)
                .options(**producer_options(settings))
                .options(**self.options)
                .start()
            )
        return writer.format("parquet").option("path", self.path).start()
