"""Export documents as JSON Lines and measure their JSON size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zoneless timestamps as ISO-8601 text truncated to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT}


def write_json_lines(docs: DataFrame, target: str) -> None:
    """One compact JSON object per document and line, NULL fields written as
    null and empty arrays as [], replacing the ``target`` folder."""
    writer = docs.write.mode("overwrite")
    for k, v in JSON_OPTIONS.items():
        writer = writer.option(k, v)
    writer.json(target)


def json_text(*cols: Column) -> Column:
    """The struct of ``cols`` as compact JSON text (fields in order)."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def json_size(*cols: Column) -> Column:
    """UTF-8 byte length of :func:`json_text`."""
    return F.octet_length(json_text(*cols)).cast("bigint")
