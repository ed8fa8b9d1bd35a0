"""Job settings, with defaults and an optional YAML file.

The file has the same sections a deployment keeps next to the jobs:

    topic:
      name: changes.recent     # or path: a folder standing in for the topic
      options:                 # reader and writer options, e.g. kafka.bootstrap.servers
        kafka.bootstrap.servers: broker-1:9098
      producer:                # passed to the topic writer as kafka.<name with dots>
        acks: all
        linger_ms: 5
        batch_size: 65536
    tables:                    # each a catalog name or a path, with a format
      raw: {name: lake.changes.recent_changes_stream, format: iceberg}
      batch: {name: lake.changes.recent_changes_batch, format: iceberg}
      summary: {path: s3a://bucket/summary/hourly_edits, format: parquet}
    stream:
      trigger_interval: 60 seconds
      checkpoint_root: s3a://bucket/checkpoints
      max_files_per_trigger: 1000     # bounds a micro-batch of the file streams
    folders:
      landing: s3a://bucket/landing/recentchange   # landed JSON files
      captures: s3a://bucket/captures               # captured feed files

Producer names use underscores in the file and dots on the wire, so
`linger_ms` becomes the writer option `kafka.linger.ms`.
"""

from __future__ import annotations

import copy
from collections.abc import Mapping
from typing import Any

# Defaults: delivery acknowledged by all replicas, 5 ms linger, 64 KiB batches,
# and one micro-batch of the ingest stream per minute.
DEFAULT_SETTINGS: dict[str, Any] = {
    "topic": {
        "name": "changes.recent",
        "producer": {"acks": "all", "linger_ms": 5, "batch_size": 65536},
    },
    "stream": {"trigger_interval": "60 seconds"},
    "tables": {},
    "folders": {},
}


def _merge(base: dict[str, Any], override: Mapping[str, Any]) -> dict[str, Any]:
    merged = copy.deepcopy(base)
    for key, value in override.items():
        if isinstance(value, Mapping) and isinstance(merged.get(key), dict):
            merged[key] = _merge(merged[key], value)
        else:
            merged[key] = value
    return merged


def load_settings(path: str | None = None, overrides: Mapping[str, Any] | None = None) -> dict[str, Any]:
    """Defaults, overlaid with a YAML file (if given) and then with `overrides`."""
    settings = copy.deepcopy(DEFAULT_SETTINGS)
    if path:
        import yaml

        with open(path, encoding="utf-8") as handle:
            settings = _merge(settings, yaml.safe_load(handle) or {})
    if overrides:
        settings = _merge(settings, overrides)
    return settings


def producer_options(settings: Mapping[str, Any] | None = None) -> dict[str, str]:
    """Topic writer options from the `topic.producer` section: `kafka.<name.with.dots>`."""
    producer = (settings or DEFAULT_SETTINGS)["topic"]["producer"]
    return {f"kafka.{key.replace('_', '.')}": str(value) for key, value in producer.items()}
