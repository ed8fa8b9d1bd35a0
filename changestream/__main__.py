"""Run a job from the command line:

    python -m changestream rebuild --settings jobs.yml
    python -m changestream refresh-day 2026-03-16 --settings jobs.yml
    spark-submit --py-files changestream.zip changestream/__main__.py ingest --settings jobs.yml

The session comes from the environment (spark-submit or spark-defaults), so the
master, executors and `spark.checkpoint.dir` are set by the cluster.

Jobs:
    ingest        stream the topic into the raw table (until stopped, or --available-now)
    ingest-files  stream landed JSON files into the raw table
    rebuild       replace the summary with hourly edit counts over the whole raw table
    refresh-day   recompute one UTC day (YYYY-MM-DD) of the summary
    refresh-hour  recompute one UTC hour (YYYY-MM-DDTHH) of the summary
    backfill      decode landed JSON files and append them to the batch table
    relay         publish the message frames of captured feed files to the topic
                  (once, or as a stream with --stream)
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from changestream.plans.backfill import backfill_json
from changestream.plans.relay import relay_captures
from changestream.plans.summary import rebuild_summary, refresh_day, refresh_hour
from changestream.settings import load_settings
from changestream.sources.files import read_captures, read_json_lines
from changestream.sources.tables import Table
from changestream.sources.topic import Topic
from changestream.streaming.ingest import IngestSettings, checkpoint_for, run_ingest
from changestream.streaming.relay import run_relay_stream
from changestream.workspace import shared_root

log = logging.getLogger("changestream")

JOBS = ("ingest", "ingest-files", "rebuild", "refresh-day", "refresh-hour", "backfill", "relay")


def _table(settings: Mapping, role: str) -> Table:
    spec = settings.get("tables", {}).get(role)
    if not spec:
        raise SystemExit(f"settings need tables.{role} (a name or a path)")
    return Table(path=spec.get("path"), name=spec.get("name"), format=spec.get("format", "parquet"),
                 options=spec.get("options", {}))


def _topic(settings: Mapping) -> Topic:
    spec = settings["topic"]
    if spec.get("path"):
        return Topic(path=spec["path"], options=spec.get("options", {}))
    return Topic(name=spec.get("name"), options=spec.get("options", {}))


def _folder(settings: Mapping, role: str) -> str:
    folder = settings.get("folders", {}).get(role)
    if not folder:
        raise SystemExit(f"settings need folders.{role}")
    return folder


def _checkpoint_root(spark: SparkSession, settings: Mapping) -> str:
    return settings["stream"].get("checkpoint_root") or shared_root(spark)


def run(job: str, spark: SparkSession, settings: Mapping, args: argparse.Namespace) -> None:
    interval = settings["stream"]["trigger_interval"]
    if job in ("ingest", "ingest-files"):
        raw = _table(settings, "raw")
        source = (
            _topic(settings).read_stream(spark, args.starting_offsets)
            if job == "ingest"
            else read_json_lines(spark, _folder(settings, "landing"), True, settings["stream"].get("max_files_per_trigger"))
        )
        checkpoint = checkpoint_for(_checkpoint_root(spark, settings), raw, job)
        run_ingest(source, IngestSettings(raw, checkpoint, interval, args.available_now))
    elif job == "rebuild":
        rebuild_summary(spark, _table(settings, "raw"), _table(settings, "summary"))
    elif job == "refresh-day":
        refresh_day(spark, _table(settings, "raw"), _table(settings, "summary"), dt.date.fromisoformat(args.when))
    elif job == "refresh-hour":
        hour = dt.datetime.strptime(args.when, "%Y-%m-%dT%H").replace(tzinfo=dt.timezone.utc)
        refresh_hour(spark, _table(settings, "raw"), _table(settings, "summary"), hour)
    elif job == "backfill":
        backfill_json(spark, _folder(settings, "landing"), _table(settings, "batch"))
    elif job == "relay":
        topic = _topic(settings)
        if args.stream:
            target = Table(name=topic.name) if topic.is_broker else Table(path=topic.path)
            checkpoint = checkpoint_for(_checkpoint_root(spark, settings), target, "relay")
            run_relay_stream(spark, _folder(settings, "captures"), topic, checkpoint, settings=settings,
                             interval=interval, available_now=args.available_now,
                             max_files_per_trigger=settings["stream"].get("max_files_per_trigger"))
        else:
            relay_captures(read_captures(spark, _folder(settings, "captures")), topic, settings)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changestream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("when", nargs="?", help="day or hour for the refresh jobs")
    parser.add_argument("--settings", help="YAML settings file")
    parser.add_argument("--available-now", action="store_true", help="process the input available now, then stop")
    parser.add_argument("--starting-offsets", help="first-run position of a broker topic (default: latest)")
    parser.add_argument("--stream", action="store_true", help="run the relay as a stream over arriving files")
    args = parser.parse_args(argv)
    if args.job.startswith("refresh") and not args.when:
        parser.error(f"{args.job} needs the day or hour to refresh")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    settings = load_settings(args.settings)
    spark = SparkSession.builder.appName(f"changestream-{args.job}").getOrCreate()
    try:
        run(args.job, spark, settings, args)
    except Exception:
        log.exception("job %s failed", args.job)
        raise
    return 0


if __name__ == "__main__":
    sys.exit(main())
