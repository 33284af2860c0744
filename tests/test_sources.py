"""Readers: format dispatch by extension, object-store URLs, connector plans, documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayer.sources.files import UnsupportedFormatError, format_of, object_store_url, read_dataset


@pytest.mark.parametrize(
    "path,fmt,sep,comp",
    [
        ("/d/a.csv", "csv", ",", None),
        ("/d/a.TSV", "csv", "\t", None),
        ("/d/a.txt", "csv", ",", None),
        ("/d/a.json", "json", None, None),
        ("/d/a.jsonl", "jsonl", None, None),
        ("/d/a.ndjson", "jsonl", None, None),
        ("/d/a.parquet", "parquet", None, None),
        ("/d/a.csv.gz", "csv", ",", ".gz"),
        ("/d/*.jsonl.zst", "jsonl", None, ".zst"),
        ("/d/part-*.parquet", "parquet", None, None),
    ],
)
def test_format_by_extension(path, fmt, sep, comp):
    assert format_of(path) == (fmt, sep, comp)


@pytest.mark.parametrize("path", ["/d/a.xlsx", "/d/a", "/d/a.parquet.gz", "/d/a.avro"])
def test_unknown_extensions_are_refused(path):
    with pytest.raises(UnsupportedFormatError):
        format_of(path)


def test_object_store_urls():
    assert object_store_url("s3://b/k/*.parquet") == "s3a://b/k/*.parquet"
    assert object_store_url("s3n://b/k") == "s3a://b/k"
    assert object_store_url("s3a://b/k") == "s3a://b/k"
    assert object_store_url("/local/k") == "/local/k"


def test_csv_round_trip_keeps_text(spark, tmp_path):
    from assayer.sources.files import write_text_parts

    # made-up rows for the test: spaces, Unicode, commas, quotes, newlines, nulls and empty text
    rows = [(1, "  lead", "café, \"quoted\"\nline"), (2, "trail  ", None), (3, "", "x")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    write_text_parts(df, str(tmp_path / "t"), "csv")
    back = read_dataset(spark, str(tmp_path / "t" / "*.csv"), df.schema)
    # text survives unchanged; an empty field reads back as null
    expected = [(1, "  lead", "café, \"quoted\"\nline"), (2, "trail  ", None), (3, None, "x")]
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == expected


def test_header_only_csv(spark, tmp_path):
    p = tmp_path / "h.csv"
    p.write_text("id,name\n")
    df = read_dataset(spark, str(p))
    assert df.columns == ["id", "name"] and df.count() == 0


def test_csv_without_line_breaks_in_fields(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('id,name\n1,"a, b"\n2,c\n')
    rows = read_dataset(spark, str(path), line_breaks_in_fields=False).collect()
    assert [tuple(r) for r in rows] == [(1, "a, b"), (2, "c")]


def test_written_text_files_are_small_enough_for_one_task(spark, tmp_path):
    from assayer.sources.files import write_text_parts

    # made-up rows for the test, with line breaks, all in one partition
    df = spark.range(1000, numPartitions=1).withColumn("note", F.format_string("a\n%d", "id"))
    for fmt, compression, names in (("csv", None, "*.csv"), ("csv", "gzip", "*.csv.gz")):
        folder = tmp_path / f"{fmt}-{compression}"
        write_text_parts(df, str(folder), fmt, compression, rows_per_file=100)
        assert len(list(folder.glob(names))) == 10
        back = read_dataset(spark, f"{folder}/{names}", df.schema)
        assert sorted(map(tuple, back.collect())) == [(i, f"a\n{i}") for i in range(1000)]
