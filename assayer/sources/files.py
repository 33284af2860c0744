"""Reading a dataset from files, the reader chosen by file extension.

Supported: ``.csv`` / ``.tsv`` / ``.txt`` (header row; tab-separated for
``.tsv``), ``.json`` (a JSON array or object per file), ``.jsonl`` / ``.ndjson``
(one object per line) and ``.parquet``; text formats may be compressed with
``.gz`` (or ``.zst`` where the cluster has the Hadoop zstd codec). A glob reads
many part files as one table. Any other extension is refused.

Text is read unchanged: no trimming of leading or trailing spaces, Unicode
kept, and an empty CSV field reads as NULL. Object-store URLs (``s3://``,
``s3n://``) are rewritten to ``s3a://`` so the Hadoop S3A connector and its
default credential chain serve them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_FORMATS = {
    ".csv": ("csv", ","),
    ".txt": ("csv", ","),
    ".tsv": ("csv", "\t"),
    ".json": ("json", None),
    ".jsonl": ("jsonl", None),
    ".ndjson": ("jsonl", None),
}
COMPRESSIONS = (".gz", ".zst")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROWS_PER_FILE = 250_000
"""Rows in one written text file."""


class UnsupportedFormatError(ValueError):
    """The file extension names no supported format."""


def object_store_url(path: str) -> str:
    """``s3://`` and ``s3n://`` to ``s3a://``; other paths unchanged."""
    return re.sub(r"^s3n?://", "s3a://", path)


def format_of(path: str) -> tuple[str, str | None, str | None]:
    """(format, separator, compression) chosen from the path's extension."""
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    compression = None
    for c in COMPRESSIONS:
        if name.endswith(c):
            compression = c
            name = name[: -len(c)]
    if name.endswith(".parquet"):
        if compression:
            raise UnsupportedFormatError(f"{path}: parquet files are not wrapped in {compression}")
        return "parquet", None, None
    for ext, (fmt, sep) in TEXT_FORMATS.items():
        if name.endswith(ext):
            return fmt, sep, compression
    raise UnsupportedFormatError(
        f"{path}: unsupported file extension; expected one of "
        f"{sorted(list(TEXT_FORMATS) + ['.parquet'])} optionally with .gz/.zst"
    )


def read_dataset(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Read one file, a folder of part files or a glob as one DataFrame.

    With ``schema`` the columns are read with their declared types; otherwise
    CSV types are inferred (a header-only file yields its column names as
    strings and no rows). Set ``line_breaks_in_fields`` to false for CSV files
    whose quoted fields hold none: Spark then splits large files between tasks.
    """
    path = object_store_url(path)
    fmt, sep, compression = format_of(path)
    if compression == ".zst":
        codecs = spark.sparkContext._jsc.hadoopConfiguration().get("io.compression.codecs") or ""
        if "ZStandardCodec" not in codecs and "zstd" not in codecs.lower():
            raise UnsupportedFormatError(f"{path}: no zstd codec is configured on this cluster")
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", "true").option("sep", sep).option("multiLine", line_breaks_in_fields)
        reader = (
            reader.option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"')
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8")
        )
        if schema is not None:
            reader = reader.schema(schema)
        elif infer:
            reader = reader.option("inferSchema", "true")
        return reader.csv(path)
    reader = spark.read.option("multiLine", "true" if fmt == "json" else "false").option(
        "timestampFormat", TIMESTAMP_FORMAT
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_text_parts(
    df: DataFrame, path: str, fmt: str, compression: str | None = None, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``df`` as CSV/TSV/JSON-lines part files readable by :func:`read_dataset`.

    A compressed file, or a CSV file with line breaks in its fields, is read by one
    task, so files hold no more than ``rows_per_file`` rows.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if compression:
        writer = writer.option("compression", compression)
    if fmt in ("csv", "tsv"):
        writer = (
            writer.option("header", "true")
            .option("sep", "\t" if fmt == "tsv" else ",")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"')
            .option("timestampFormat", TIMESTAMP_FORMAT)
        )
        writer.csv(path)
    elif fmt == "jsonl":
        writer.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    else:
        raise UnsupportedFormatError(fmt)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any Hadoop file system; [] if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file this job wrote (used to give part files their extension)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def set_modified(spark: SparkSession, path: str, seconds: int) -> None:
    """Set the modification time of a file this job wrote; streams read files in that order."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, seconds * 1000, -1)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it is an error if the file exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on any Hadoop file system."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
