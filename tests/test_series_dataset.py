"""Datasets from several sources: the assembled series against its SQL, workbooks in every delivered form, and the relevance ranking."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from tideline.plans import selection, series_dataset

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows, second_first=False):
    """An .xlsx file whose listed first sheet holds ``rows``: text inline, numbers as they are."""
    cell = lambda v, ref: f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else f'<c r="{ref}"><v>{v}</v></c>'
    body = "".join(f'<row r="{i}">' + "".join(cell(v, f"{chr(65 + j)}{i}") for j, v in enumerate(r) if v is not None) + "</row>" for i, r in enumerate(rows, 1))
    out, name, other = io.BytesIO(), *(("sheet2", "sheet1") if second_first else ("sheet1", "sheet2"))
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{RELATIONS}"><sheets><sheet name="data" sheetId="1" r:id="r1"/><sheet name="notes" sheetId="2" r:id="r2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships><Relationship Id="r2" Target="worksheets/{other}.xml"/><Relationship Id="r1" Target="worksheets/{name}.xml"/></Relationships>')
        z.writestr(f"xl/worksheets/{name}.xml", f'<worksheet xmlns="{NS}"><sheetData>{body}</sheetData></worksheet>')
        z.writestr(f"xl/worksheets/{other}.xml", f'<worksheet xmlns="{NS}"><sheetData/></worksheet>')
    return out.getvalue()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_assembled_series_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = series_dataset.assemble_series_dataset(spark, data_dir)
    assert assert_matches(got, duck(data_dir), series_dataset.SERIES_DATASET_SQL, ["series_code", "date"]) > 0


def test_dropped_days_name_the_missing_source(spark, small_dir, tmp_path):
    kept = series_dataset.run_assemble_series_dataset(spark, small_dir, str(tmp_path))
    dropped = spark.read.parquet(str(tmp_path / "dropped.parquet"))
    flows = series_dataset.rollup_ledger_daily(spark, small_dir)
    assert kept.count() + dropped.count() == flows.count()
    weekends = dropped.filter("dayofweek(date) = 1").select(F.explode("missing").alias("source")).distinct().collect()
    assert "usd_rate" in {r.source for r in weekends} and dropped.filter("size(missing) = 0").isEmpty()


def test_workbooks_in_every_form(spark):
    day = dt.datetime(2024, 5, 1)
    a = _workbook([[" Position Date", None, "BALANCE", "portfolio_code", "income", "tax vat", "day_type"],
                   [45292, 1, 1.5, "p", "2.5", 1, "x"], ["2024-01-02 ", 2, None, "p", "7", None, None], ["2024-02-30", 3, 9, "p", "7", 0, None],
                   [45294, 4, 4, "p", None, 0, None], [45294, 5, 5, "p", None, 0, None], ["45295", 6, 5, "p", None, 0, None]], second_first=True)
    b = _workbook([["portfolio_code", "position_date", "balance"], ["p", 45293, 20], ["q", "2024-01-02", -3e2]])
    files = [("a.xlsx", day, a), ("b.xlsx", day, b), ("b0.xlsx", day - dt.timedelta(days=1), _workbook([["portfolio_code", "position_date", "balance"], ["p", 45293, 99]])),
             ("part.xlsx", day, a[:200]), ("empty.xlsx", day, b""), ("no_sheet.xlsx", day, _workbook([]))]
    for order in (files, files[::-1]):  # made-up files, two of them broken off
        clean, rejected = series_dataset.clean_workbooks(spark.createDataFrame(order, "file_name string, delivered_at timestamp, content binary"))
        got = {(r.portfolio_code, r.date.day): (r.balance, r.income, r.tax_vat, r.day_type, r.close) for r in clean.collect()}
        assert got == {("p", 1): (1.5, 2.5, 1, "x", None), ("p", 2): (20.0, None, None, None, None), ("p", 3): (5.0, None, 0, None, None),
                       ("q", 2): (-300.0, None, None, None, None)}
        assert sorted((r.file_name, r.row, r.reason) for r in rejected.filter("row is not null").collect()) == [("a.xlsx", 4, "invalid_date"), ("a.xlsx", 7, "invalid_date")]
        assert {r.file_name for r in rejected.filter("reason = 'unreadable_file'").collect()} == {"part.xlsx", "empty.xlsx"}


def test_delivered_workbooks_give_the_export_columns(spark, small_dir):
    from tideline.plans.positions import clean_position_export
    got = series_dataset.read_position_workbooks(spark, small_dir)
    assert got.count() > 0 and got.filter("balance is not null and income is not null").count() > 0.9 * got.count()
    assert dict(got.dtypes) == dict(clean_position_export(spark, small_dir).dtypes)


def test_relevance_ranks_surviving_features_together(spark, small_dir):
    columns = "portfolio_code string, feature string, position int, target_corr double, mi double"
    kept = spark.createDataFrame([("p", "a", 1, 0.2, 1.0), ("p", "b", 2, 0.6, None), ("p", "c", 3, None, 3.0), ("p", "d", 4, None, None), ("q", "a", 1, 0.5, 0.1)], columns)
    got = {(r.portfolio_code, r.feature): (r.combined_score, r["rank"], r.selected) for r in selection.ranked_by_relevance(kept, 2).collect()}
    assert got == {("p", "a"): (0.0, 3, False), ("p", "b"): (1.0, 1, True), ("p", "c"): (1.0, 2, True), ("p", "d"): (0.0, 4, False), ("q", "a"): (1.0, 1, True)}
    ranking = selection.top_features_by_relevance(spark, small_dir).collect()
    report = selection.select_features_job(spark, small_dir).filter("kept").count()
    assert len(ranking) == report and sum(r.selected for r in ranking) == sum(r["rank"] <= 15 for r in ranking) > 0
