"""Payload decoding: topic bytes or landed text to typed change records.

The decode is `from_json` against the fixed change schema, in Spark's default
PERMISSIVE mode, with strict JSON (no single quotes, no NaN or Infinity). That
gives exactly the tolerance a change stream needs, without any Python in the
hot path:

* every input row yields exactly one output row; nothing is filtered;
* text that is not a single JSON object (empty, `null`, an array, cut short,
  not JSON at all, or an object followed by more text) yields a row whose every
  column is NULL;
* unknown keys are ignored, key names are case-sensitive and a repeated key keeps
  its last value;
* a wrongly typed or overflowing value nulls only its own column, while a number
  in a text column keeps its JSON text.

`from_json` alone stops reading after the first complete value, so the text is
read as the first element of a JSON array whose second one marks the end. A second
document, trailing junk or a bracket that closes the array early then breaks the
array or leaves the mark out of its place, and the row becomes all-NULL. The array
parse keeps the per-field tolerance above. The array is parsed once and folded to its
first element inside one expression,
so neither the projection nor a filter pushed below it parses a payload twice.

Bytes are turned into text with a cast rather than `decode(..., 'UTF-8')`, which
raises on invalid UTF-8 under ANSI mode; the cast never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.schema import CHANGE_COLUMNS, CHANGE_SCHEMA

# Strict JSON: Spark's reader would otherwise accept 'single quotes' and NaN.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# White space allowed around a JSON value.
_JSON_SPACE = " \t\n\r"

# The `wiki` of the object that marks the end of a payload.
_END = "end of the payload"


def payload_text(payload: Column) -> Column:
    """The payload as text; binary is read as UTF-8 and text passes through."""
    return payload.cast(T.StringType())


def _first_of_two(records: Column) -> Column:
    """The first element of an array that holds just one more, the end mark; else NULL."""
    start = F.struct(F.lit(0).alias("n"), F.lit(None).cast(CHANGE_SCHEMA).alias("first"), F.lit(False).alias("ended"))
    return F.aggregate(
        records,
        start,
        lambda acc, record: F.struct(
            (acc["n"] + 1).alias("n"),
            F.when(acc["n"] == 0, record).otherwise(acc["first"]).alias("first"),
            F.coalesce(record["wiki"] == _END, F.lit(False)).alias("ended"),
        ),
        lambda acc: F.when((acc["n"] == 2) & acc["ended"], acc["first"]),
    )


def decode_payload(payload: Column) -> Column:
    """A struct column holding the change record that `payload` decodes to."""
    text = payload_text(payload)
    framed = F.concat(F.lit("["), text, F.lit(f',{{"wiki":"{_END}"}}]'))
    records = F.from_json(framed, T.ArrayType(CHANGE_SCHEMA), JSON_OPTIONS)
    ends_an_object = F.rtrim(text, F.lit(_JSON_SPACE)).endswith("}")
    return F.when(ends_an_object, _first_of_two(records))


def decode_changes(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode `column` of every row into the eleven change columns.

    Works the same on batch and streaming DataFrames and never shuffles. Columns
    named in `keep` (for example a file path and line number) are carried in
    front of the record columns.
    """
    decoded = df.select(*keep, decode_payload(F.col(column)).alias("_change"))
    return decoded.select(*keep, *[F.col("_change")[name].alias(name) for name in CHANGE_COLUMNS])
