"""changestream: Spark jobs for a stream of content-change events.

Decode change payloads into typed records, append them to a raw table with a
checkpointed stream or from landed JSON files, relay captured event-stream
feeds to the topic, and keep an hourly summary of edits per site that can be
rebuilt whole or refreshed one day or one hour at a time.
"""

from changestream.functions.decode import decode_changes
from changestream.operators.activity import daily_edit_counts, hourly_change_counts, hourly_edit_counts
from changestream.plans.summary import rebuild_summary, refresh_day, refresh_hour
from changestream.sources.tables import Table
from changestream.sources.topic import Topic

__all__ = [
    "Table",
    "Topic",
    "daily_edit_counts",
    "hourly_change_counts",
    "hourly_edit_counts",
    "rebuild_summary",
    "refresh_day",
    "refresh_hour",
]
