"""File sources: landed JSON text files and captured event-stream files.

Landed JSON files hold one change document per line; each line is decoded on
its own, so a document spread over several lines gives one all-NULL row per
line. Capture files hold one raw event stream each and are read whole.

Both work as batch reads and as streams over a folder in which new files
arrive; a stream records the files it has processed in its checkpoint, so a
restart resumes after the last committed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A file stream skips files much older than the newest it has seen, by default after a
# week. Files here may land late and keep their old times, so none is ever too old.
ANY_AGE = {"maxFileAge": "36500d"}


def read_json_lines(spark: SparkSession, folder: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of the text files in `folder` (recursively) as `value`, blank lines included."""
    if streaming:
        reader = spark.readStream.options(**ANY_AGE).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.text(folder)
    return spark.read.option("recursiveFileLookup", "true").text(folder)


def read_captures(spark: SparkSession, folder: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per capture file in `folder`: its path in `source` and its text in `body`."""
    if streaming:
        reader = spark.readStream.options(**ANY_AGE).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.text(folder, wholetext=True)
    else:
        raw = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("source"), F.col("value").alias("body"))
