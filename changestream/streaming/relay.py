"""Streaming feed relay: capture files arriving in a folder -> message payloads -> topic.

Each capture file is read whole as it arrives, framed, and its message frames'
data published unchanged with no key. The checkpoint records processed files,
so a restart resumes after the last committed file. With a folder standing in
for the topic, each record is written exactly once; a broker sink retries
failed sends, so delivery there is at least once.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changestream.operators.feed import capture_frames, message_payloads
from changestream.sources.files import read_captures
from changestream.sources.topic import Topic
from changestream.streaming.ingest import check_sink_and_checkpoint

log = logging.getLogger(__name__)


def start_relay_stream(
    spark: SparkSession,
    capture_folder: str,
    topic: Topic,
    checkpoint: str,
    settings: Mapping | None = None,
    *,
    interval: str = "60 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts relaying message payloads of newly arrived capture files to `topic`."""
    if not capture_folder or not checkpoint:
        raise ValueError("relay cannot start without a capture folder and a checkpoint")
    check_sink_and_checkpoint(spark, topic.path, checkpoint)
    captures = read_captures(spark, capture_folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
    frames = capture_frames(captures, keep=("source",))
    payloads = message_payloads(frames, keep=())
    return topic.publish_stream(payloads, checkpoint, settings, interval=interval, available_now=available_now)


def run_relay_stream(spark: SparkSession, capture_folder: str, topic: Topic, checkpoint: str, **kwargs) -> None:
    """Runs the relay stream until stopped; a failure is logged and raised again."""
    try:
        start_relay_stream(spark, capture_folder, topic, checkpoint, **kwargs).awaitTermination()
    except Exception:
        log.exception("feed relay into %s failed", topic.name or topic.path)
        raise
