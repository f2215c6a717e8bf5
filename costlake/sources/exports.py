"""Raw CSV export files: split into records, bind by header name, type, quarantine.

Each export file is one ``csv_text`` value. Splitting a file into records
(quotes, doubled quotes, line breaks inside quotes, CRLF, byte-order mark)
runs over Arrow batches with Python's csv reader, which reads a file line by
line and hands its records on a few at a time, so memory does not grow with
the files; typing and quarantining are Spark expressions over the records.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.schema import EXPORT_COLUMNS, EXPORT_COLUMN_NAMES
from costlake.session import small_batches
from costlake.sources.tables import read_table

# Date layouts accepted in export files.
DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy"]
# Numbers are written in decimal or exponent notation.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Records, and characters in them, that are handed on at a time.
BATCH_RECORDS, BATCH_CHARS = 2000, 4 << 20
# Stands for a carriage return that ends no line while a file is split.
_LONE_CR = "\ue00d"


def csv_rows(lines: Iterable[str], size: int) -> Iterator[list[str | None]]:
    """Header and records of one CSV file of at most ``size`` characters, given by its lines.

    Empty fields become None, blank lines at the end are no records. Records end with LF or CRLF; fields may have any length.
    """
    csv.field_size_limit(max(csv.field_size_limit(), size + 1))
    lone = False

    def marked() -> Iterator[str]:
        nonlocal lone
        line = "\n"
        for k, line in enumerate(lines):
            text = line.removesuffix("\n")
            if k == 0:
                text = text.removeprefix("\ufeff")
            if "\r" in text:
                ended = text.endswith("\r") and line.endswith("\n")
                text = text[:-1].replace("\r", _LONE_CR) + "\r" if ended else text.replace("\r", _LONE_CR)
                lone = lone or _LONE_CR in text
            yield text + "\n"
        if line.endswith("\n"):
            yield "\n"

    blank = 0
    for rec in csv.reader(marked(), strict=False):
        values = [v.replace(_LONE_CR, "\r") or None for v in rec] if lone else [v or None for v in rec]
        lone = False
        if values in ([], [None]):
            blank += 1
            continue
        for _ in range(blank):
            yield [None]
        blank = 0
        yield values


def split_csv(text: str | None) -> list[list[str | None]] | None:
    """Header and records of one CSV file (see ``csv_rows``)."""
    return None if text is None else list(csv_rows(io.StringIO(text, newline="\n"), len(text)))


def _file_rows(text: pa.Scalar) -> Iterator[list[str | None]]:
    """``csv_rows`` of an Arrow text, decoded as it is read; none for null."""
    if text.is_valid:
        data = text.as_buffer()
        yield from csv_rows(io.TextIOWrapper(pa.BufferReader(data), encoding="utf-8", newline="\n"), data.size)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of files, with the file's other columns, record_no and the text found for each export column."""
    for files in batches:
        rows: list[tuple] = []
        chars = 0

        def table() -> pa.RecordBatch:
            at, number, *values = zip(*rows)
            own = files.drop_columns(["csv_text"]).take(pa.array(at, pa.int64()))
            return pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(number, pa.int32()), *[pa.array(v, pa.string()) for v in values]],
                [*own.schema.names, "record_no", *EXPORT_COLUMN_NAMES])

        for at, text in enumerate(files["csv_text"]):
            records = _file_rows(text)
            header = next(records, [])
            places = [header.index(name) if name in header else sys.maxsize for name in EXPORT_COLUMN_NAMES]
            for number, rec in enumerate(records, 1):
                values = [rec[p] if p < len(rec) else None for p in places]
                rows.append((at, number, *values))
                chars += sum(len(v) for v in values if v)
                if len(rows) >= BATCH_RECORDS or chars >= BATCH_CHARS:
                    yield table()
                    rows, chars = [], 0
        if rows:
            yield table()


def _typed(raw: Column, kind: str) -> Column:
    if kind == "double":
        return F.when(raw.rlike(NUMBER), raw.try_cast("double"))
    if kind == "date":
        return F.coalesce(*[F.try_to_date(raw, fmt) for fmt in DATE_FORMATS])
    return raw


@F.arrow_udf(T.LongType())
def csv_record_count(texts: pa.Array) -> pa.Array:
    """Records of each file, without its header."""
    return pa.array([max(0, sum(1 for _ in _file_rows(text)) - 1) for text in texts], pa.int64())


def export_records(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(file_id, ``keep`` columns of the file, record_no, typed values, failing columns) per record.

    Whole files are heavy rows, so they are dealt evenly over tasks by their id before they are split.
    """
    small_batches(files.sparkSession)
    dealt = files.select("file_id", *keep, "csv_text").repartition("file_id")
    schema = T.StructType([*[f for f in dealt.schema if f.name != "csv_text"], T.StructField("record_no", T.IntegerType()),
                           *[T.StructField(name, T.StringType()) for name in EXPORT_COLUMN_NAMES]])
    cols = []
    fails = []
    for name, kind in EXPORT_COLUMNS:
        raw = F.col(name)
        typed = _typed(raw, kind)
        cols.append(typed.alias(name))
        if kind != "string":
            fails.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(name)))
    return dealt.mapInArrow(_records, schema).select(
        "file_id", *keep, "record_no", *cols, F.filter(F.array(*fails), lambda x: x.isNotNull()).alias("_bad_columns"))


def typed_export_rows(files: DataFrame) -> DataFrame:
    """Records whose every non-empty value fits its type."""
    recs = export_records(files)
    return recs.where(F.size("_bad_columns") == 0).select("file_id", "record_no", *EXPORT_COLUMN_NAMES)


def quarantined_records(files: DataFrame) -> DataFrame:
    """(file_id, record_no, column) for every value that failed its type."""
    recs = export_records(files)
    return recs.where(F.size("_bad_columns") > 0).select(
        "file_id", "record_no", F.explode("_bad_columns").alias("column"))


def export_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 41-column records of every export file; records failing their types are left out."""
    return typed_export_rows(read_table(spark, folder, "export_files"))


def export_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records of export files whose non-empty values fail their type, one row per failing column."""
    return quarantined_records(read_table(spark, folder, "export_files"))


def file_inventory(files: DataFrame) -> DataFrame:
    """export_file_stats: records (quarantined included, 0 when header-only) and KB per file."""
    small_batches(files.sparkSession)
    return (files.select("file_id", "file_name", "written_at", "csv_text").repartition("file_id")
            .select("file_id", "file_name", "written_at", csv_record_count(F.coalesce("csv_text", F.lit(""))).alias("records"),
                    (F.octet_length("csv_text") / 1024.0).alias("kb")))


def export_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every export file with its record count and size in KB."""
    return file_inventory(read_table(spark, folder, "export_files"))


def header_drift(files: DataFrame) -> DataFrame:
    """export_schema_drift: each distinct header with files, time span, missing and extra columns."""
    first_line = F.regexp_extract(F.regexp_replace("csv_text", "^﻿", ""), r"^([^\r\n]*)", 1)
    headers = files.select(F.split(first_line, ",", -1).alias("columns"), "written_at")
    known = F.array(*[F.lit(c) for c in EXPORT_COLUMN_NAMES])
    out = headers.groupBy("columns").agg(F.count(F.lit(1)).alias("files"),
                                         F.min("written_at").alias("first_written"),
                                         F.max("written_at").alias("last_written"))
    return out.select("columns", "files", "first_written", "last_written",
                      F.sort_array(F.array_except(known, F.col("columns"))).alias("missing"),
                      F.sort_array(F.array_except(F.col("columns"), known)).alias("extra"))


def export_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct export header with its files, time span, and missing and extra columns."""
    return header_drift(read_table(spark, folder, "export_files"))
