"""Sources and sinks: suffix-based reading, calendars, workbooks, listings and log round trips."""

from __future__ import annotations

import json
import zipfile

from pyspark.sql import functions as F

from tideline.sources import payloads, workbooks
from tideline.sources.listing import latest_dataset
from tideline.sources.prediction_log import LOG_COLUMNS, append_prediction_log, prediction_log_rows
from tideline.sources.tables import read_table, write_table


def test_read_table_by_suffix(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    for suffix in (".parquet", ".csv"):
        write_table(df, str(tmp_path / f"t{suffix}"))
        back = read_table(spark, str(tmp_path / f"t{suffix}"))
        assert sorted((r["k"], r["v"]) for r in back.collect()) == [(1, "a"), (2, None)]
    (tmp_path / "rows.json").write_text(json.dumps([{"k": 1}, {"k": 2}]))
    assert read_table(spark, str(tmp_path / "rows.json")).count() == 2
    (tmp_path / "lines.json").write_text('{"k": 1}\n\n{"k": 2}\n{"k": 3}\n')
    assert read_table(spark, str(tmp_path / "lines.json")).agg(F.sum("k")).first()[0] == 6
    (tmp_path / "one.json").write_text(json.dumps({"k": 7}))
    assert read_table(spark, str(tmp_path / "one.json")).first()["k"] == 7


def test_event_calendar_forms(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps(["2024-01-15", "2024-02-30", "2024-01-15"]))
    (tmp_path / "b.json").write_text(json.dumps({"tax_dates": ["2024-03-25"]}))
    (tmp_path / "c.json").write_text(json.dumps({"date": ["2024-04-28", "bad"]}))
    got = {p: sorted(str(r["date"]) for r in payloads.read_event_calendar(spark, str(tmp_path / p)).collect())
           for p in ("a.json", "b.json", "c.json")}
    assert got == {"a.json": ["2024-01-15"], "b.json": ["2024-03-25"], "c.json": ["2024-04-28"]}
    write_table(spark.createDataFrame([("2024-05-15",), ("x",)], "when string"), str(tmp_path / "d.parquet"))
    assert [str(r["date"]) for r in payloads.read_event_calendar(spark, str(tmp_path / "d.parquet")).collect()] == ["2024-05-15"]


def _xlsx(path, rows):
    shared = sorted({v for r in rows for v in r if isinstance(v, str)})
    cells = []
    for i, r in enumerate(rows, start=1):
        cs = []
        for j, v in enumerate(r):
            ref = f"{chr(65 + j)}{i}"
            if isinstance(v, str):
                cs.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            elif v is not None:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{i}">{"".join(cs)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(cells)}</sheetData></worksheet>')


def test_workbooks_scan(spark, tmp_path):
    _xlsx(tmp_path / "a.xlsx", [["date", "balance"], ["2024-01-01", 10.5], ["2024-01-02", None]])
    _xlsx(tmp_path / "b.xlsx", [["date", "balance"], ["2024-02-01", -3]])
    cells = workbooks.read_workbooks(spark, str(tmp_path))
    wide = cells.groupBy("path", "row").pivot("column", ["date", "balance"]).agg(F.first("value"))
    got = sorted((r["date"], r["balance"]) for r in wide.collect())
    assert got == [("2024-01-01", "10.5"), ("2024-01-02", None), ("2024-02-01", "-3")]


def test_latest_dataset_prefers_parquet(spark):
    rows = [("raw/positions/a/1/positions.csv", 10, "2024-01-03"), ("raw/positions/a/1/positions.parquet", 10, "2024-01-01"),
            ("raw/positions/a/2/positions.parquet", 0, "2024-01-05"), ("raw/positions/b/1/x.json", 5, "2024-01-01"),
            ("raw/positions/b/1/_SUCCESS", 0, "2024-01-09"), ("raw/positions/c/", 0, "2024-01-01")]
    df = spark.createDataFrame(rows, "key string, size bigint, d string").withColumn("last_modified", F.to_timestamp("d"))
    got = {r["prefix"]: r["key"] for r in latest_dataset(df).collect()}
    assert got == {"raw/positions/a/": "raw/positions/a/1/positions.parquet", "raw/positions/b/": "raw/positions/b/1/x.json"}


def test_prediction_log_append_round_trip(spark, tmp_path):
    scored = spark.createDataFrame([("s1", "2024-10-01", 1.0, 2.0, 10.0), ("s2", "2024-10-01", 3.0, 4.0, 20.0)],
                                   "series string, d string, f1 double, f2 double, prediction double")
    scored = scored.withColumn("d", F.to_date("d"))
    rows = prediction_log_rows(scored, ["f1", "f2"], "series", "m", "3", "champion", "batch", date_col="d")
    append_prediction_log(rows, str(tmp_path / "log"))
    append_prediction_log(rows, str(tmp_path / "log"))
    back = spark.read.parquet(str(tmp_path / "log"))
    assert back.count() == 4 and set(LOG_COLUMNS) <= set(back.columns)
    payload = json.loads(back.first()["features"])
    assert payload["date"] == "2024-10-01" and {"f1", "f2"} <= set(payload)
