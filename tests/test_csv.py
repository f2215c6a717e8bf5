"""CSV export files and the CSV store: parsing, typing, quarantine and round trips."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F

from costlake.jobs.csv_load import DAILY_FILE_SCHEMA, csv_store_state, replay_csv_runs
from costlake.schema import DAILY_COLUMNS, EXPORT_COLUMN_NAMES
from costlake.sinks.csv_store import CsvStore
from costlake.sources.exports import BATCH_RECORDS, _records, file_inventory, header_drift, quarantined_records, \
    split_csv, typed_export_rows
from costlake.sources.tables import read_table

FILE_SCHEMA = "file_id bigint, file_name string, scope string, period_label string, written_at timestamp, csv_text string"


def bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_split_csv_handles_quotes_crlf_bom_and_blank_lines():
    text = '﻿A,B,C\r\n"x, y","say ""hi""","two\nlines"\r\n  pad ,NA,007\r\n,,\r\n\r\n'
    assert split_csv(text) == [["A", "B", "C"], ["x, y", 'say "hi"', "two\nlines"], ["  pad ", "NA", "007"],
                               [None, None, None]]
    assert split_csv("A,B\n") == [["A", "B"]]


def test_export_files_bind_by_name_type_and_quarantine(spark):
    wt = dt.datetime(2025, 7, 1)
    # Export texts made up for the test: shuffled columns, an extra column,
    # US dates, a bad number and a header-only file.
    f1 = "Quantity,Date,SubscriptionId,AdditionalInfo,CostCenter\r\n1.5e2,07/04/2025,sub-1,x,CC-1 \r\n"
    f2 = "Date,Quantity,ResourceName\n2025-07-05,abc,\"a,b\"\n2025-07-06,,007\n"
    f3 = "Date,Quantity\n"
    files = spark.createDataFrame([(1, "f1", "s", "l", wt, f1), (2, "f2", "s", "l", wt, f2),
                                   (3, "f3", "s", "l", wt, f3)], FILE_SCHEMA)
    rows = {(r["file_id"], r["record_no"]): r for r in typed_export_rows(files).collect()}
    assert set(rows) == {(1, 1), (2, 2)}
    assert rows[(1, 1)]["Quantity"] == 150.0 and rows[(1, 1)]["Date"] == dt.date(2025, 7, 4)
    assert rows[(1, 1)]["CostCenter"] == "CC-1 " and rows[(1, 1)]["ResourceId"] is None
    assert rows[(2, 2)]["ResourceName"] == "007" and rows[(2, 2)]["Quantity"] is None
    assert [tuple(r) for r in quarantined_records(files).collect()] == [(2, 1, "Quantity")]
    stats = {r["file_id"]: r["records"] for r in file_inventory(files).collect()}
    assert stats == {1: 1, 2: 2, 3: 0}
    drift = {tuple(r["columns"]): r for r in header_drift(files).collect()}
    assert drift[("Date", "Quantity")]["files"] == 1
    assert drift[("Quantity", "Date", "SubscriptionId", "AdditionalInfo", "CostCenter")]["extra"] == [
        "AdditionalInfo"]
    assert len(drift[("Date", "Quantity")]["missing"]) == len(EXPORT_COLUMN_NAMES) - 2


def test_csv_store_round_trips_awkward_text(spark, scratch):
    schema = "k string, v double, d date, t timestamp"
    # Values made up for the test: separators, quotes, line breaks, padding, codes.
    values = ["a,b", 'say "hi"', "two\nlines", "  padded  ", "NA", "007", "", None, "ünï"]
    rows = [(v, 1.25 + i, dt.date(2025, 1, 1 + i), dt.datetime(2025, 1, 1, 0, 0, 0, 123456), f"f{i % 2}.csv")
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"{schema}, file_name string")
    store = CsvStore(spark, os.path.join(scratch, "store"), schema)
    store.write(df)
    assert bag(store.read(), ["k", "v", "d", "t", "file_name"]) == bag(df, ["k", "v", "d", "t", "file_name"])
    assert sorted(os.listdir(os.path.join(scratch, "store", "file_name=f0.csv")))[-1].endswith(".csv")


def test_csv_store_replay_equals_single_pass(spark, sf001, scratch):
    runs = read_table(spark, sf001, "load_runs")
    pages = read_table(spark, sf001, "response_pages")
    csv_runs = (runs.where((F.col("sink") == "csv") & F.col("finished_at").isNotNull())
                .orderBy("started_at", "run_id").limit(4).select("run_id"))
    some = runs.join(csv_runs, "run_id", "left_semi")
    store = CsvStore(spark, os.path.join(scratch, "store"), DAILY_FILE_SCHEMA)
    replay_csv_runs(spark, some, pages, store)
    cols = ["file_name"] + DAILY_COLUMNS
    assert bag(store.read(), cols) == bag(csv_store_state(some, pages), cols)


def test_export_records_match_duckdb_csv_reader(spark, sf001, scratch):
    import duckdb

    files = read_table(spark, sf001, "export_files").orderBy("file_id").limit(12).collect()
    con = duckdb.connect()
    want = {}
    for f in files:
        path = os.path.join(scratch, f"{f['file_id']}.csv")
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f["csv_text"].lstrip("﻿"))
        rel = con.execute(
            "SELECT * FROM read_csv(?, header = true, all_varchar = true, quote = '\"', escape = '\"', "
            "delim = ',', strict_mode = false, null_padding = true, parallel = false)", [path])
        names = [d[0] for d in rel.description]
        for i, rec in enumerate(rel.fetchall(), start=1):
            want[(f["file_id"], i)] = dict(zip(names, rec))
    ids = [f["file_id"] for f in files]
    got = typed_export_rows(read_table(spark, sf001, "export_files").where(F.col("file_id").isin(ids)))
    rows = {(r["file_id"], r["record_no"]): r for r in got.collect()}
    assert set(rows) == set(want)
    for key, rec in want.items():
        for col in ["SubscriptionId", "ResourceId", "CostCenter", "Tags", "InvoiceSectionName", "ResourceName"]:
            if col in rec:
                assert rows[key][col] == (rec[col] if rec[col] != "" else None), (key, col)


def test_a_long_file_is_handed_on_in_parts():
    # A made-up export file of more records than are handed on at a time, behind one without any.
    text = "Quantity,ResourceName\n" + '1.5,"two\nlines"\n' * (2 * BATCH_RECORDS + 1)
    files = pa.RecordBatch.from_pydict({"file_id": [1, 2], "csv_text": ["Date\n", text]})
    parts = list(_records(iter([files])))
    assert [p.num_rows for p in parts] == [BATCH_RECORDS, BATCH_RECORDS, 1]
    assert parts[2].select(["file_id", "record_no", "Quantity", "ResourceName", "Date"]).to_pylist() == [
        {"file_id": 2, "record_no": 2 * BATCH_RECORDS + 1, "Quantity": "1.5", "ResourceName": "two\nlines", "Date": None}]
