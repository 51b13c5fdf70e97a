"""Batch readers for delimited text, Parquet and plain-text folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system the session reaches."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, on whatever file system; none if it is missing."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def table_stream_location(spark: SparkSession, base: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter that stream the Parquet table ``<base>/<name>.parquet``.

    A table stored as a directory of part files is streamed from that directory; a table
    stored as one file is streamed from ``base`` with a filter on its file name (a stream
    source must be a directory).
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return path, None
    return base, f"{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def scan_delimited(spark: SparkSession, path: str | Sequence[str], sep: str = "\t",
                   header: bool = True, infer: bool = True, **options) -> DataFrame:
    """Read delimited text files, taking names from the header and inferring types.

    Inference costs an extra pass over the files; pass ``infer=False`` (all strings) or use
    ``scan_with_schema`` when the layout is known.
    """
    reader = spark.read.options(sep=sep, header=header, inferSchema=infer, **options)
    return reader.csv(path)


def scan_with_schema(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
                     sep: str = "\t", header: bool = True, **options) -> DataFrame:
    """Read delimited text files under a declared schema, with no inference pass."""
    return spark.read.schema(schema).options(sep=sep, header=header, **options).csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder as a batch table.

    When the folder was written by a streaming file sink, Spark reads it through the sink's
    commit log (``_spark_metadata``), so files of batches that never committed stay
    invisible. Pass the folder itself, not a glob of its files, to keep that guarantee.
    """
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str, path_glob: str | None = None,
                    recursive: bool = True) -> DataFrame:
    """Lines of every text file under ``path``: ``file_path`` (full URI) and ``line``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; the line breaks are not part of the text.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later jobs start from the stored rows
    instead of recomputing them, and a lost executor costs a re-read, not a recomputation.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
