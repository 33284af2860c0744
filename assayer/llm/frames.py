"""What the text operators share: reading their tables, written intermediate tables, Arrow batches.

Text operators take a DataFrame and select only the columns they name, so other
columns of the input never clash with what they return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from assayer.config import new_work_dir

#: What Python holds of a column at a time grows with this, not with the table.
BATCH_BYTES = 1 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder.

    It cuts the lineage: later steps, and those repeated after a lost executor,
    read the written rows. Its size on disk also tells Spark how to join it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict[str, Iterable]], schema: str) -> DataFrame:
    """Apply ``rows`` to small Arrow batches; it returns the output columns by name."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            columns = rows(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def small(batches: Iterable[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in batches of about ``most`` bytes, a single longer row by itself."""
    for batch in batches:
        size = max(1, batch.num_rows * most // max(batch.nbytes, most))
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, null as empty."""
    return [x or "" for x in batch.column(column).to_pylist()]


def document_key(doc_id: str = "doc_id", text: str = "text") -> list:
    """Columns that tell documents apart even where ids repeat or are null.

    Rows that agree in id and text are one document.
    """
    return [F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key")]
