"""Named queries over a folder of archived tables.

Each query is a function of (spark, tables_dir) returning a DataFrame, where
`tables_dir` holds one Parquet table per name (`recent_changes.parquet`,
`topic_records.parquet`, ...). Queries that run a job (an ingest, a rebuild, a
refresh) do their writes in a new folder under the session's shared
checkpoint folder and return the resulting table.
"""

from changestream.queries.tables import given

__all__ = ["given"]
