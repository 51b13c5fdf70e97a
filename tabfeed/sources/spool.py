"""Spool folders: text files dropped into a directory tree, picked up once each."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Suffix of files an earlier consumer has already taken.
CONSUMED_SUFFIX = ".COMPLETED"
# Spark leaves out files much older than the newest one seen; moved files keep old dates.
ANY_AGE = "36500d"


def spool_source(spark: SparkSession, directory: str, *, max_files: int | None = None,
                 max_bytes: int | None = None, skip_suffix: str | None = CONSUMED_SUFFIX,
                 path_glob: str | None = None) -> DataFrame:
    """Stream the lines of new files under ``directory``: ``file_path`` (URI) and ``value``.

    Each file is read once; the checkpoint of the query that consumes this stream records
    which files were taken, so a restart picks up only new ones, whatever their date. Each batch takes at most
    ``max_files`` files or about ``max_bytes`` bytes (Spark accepts one of the two). Files
    whose name ends in ``skip_suffix`` are left out. Line breaks (``\\n``, ``\\r\\n``) are
    not part of the text.
    """
    if max_files and max_bytes:
        raise ValueError("limit a batch by files or by bytes, not both")
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge=ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.text(directory)
    if skip_suffix:
        df = df.where(~F.col("_metadata.file_name").endswith(skip_suffix))
    return df.select(F.col("_metadata.file_path").alias("file_path"), "value")


def relative_path(uri: F.Column, root: str) -> F.Column:
    """The part of a file URI below the folder ``root`` (its last path component onward)."""
    name = root.rstrip("/").rsplit("/", 1)[-1]
    return F.regexp_extract(uri, f"/{re.escape(name)}/(.*)$", 1)
