"""The writing variants of the jobs produce the tables, reports and state they promise."""

from __future__ import annotations

import glob
import json
import os

from tideline.operators.pipeline import FeaturePipelineModel
from tideline.plans import features, positions


def test_clean_export_writes_rejects_and_report(spark, odd_dir, tmp_path):
    out = str(tmp_path / "clean")
    stored = positions.run_clean_position_export(spark, odd_dir, out)
    rejects = spark.read.parquet(f"{out}/rejects.parquet")
    report = spark.read.parquet(f"{out}/report.parquet").collect()
    assert stored.count() == positions.clean_position_export(spark, odd_dir).count()
    assert rejects.count() > 0 and {r["reason"] for r in rejects.collect()} == {"invalid_date"}
    assert all(r["rows_before"] == r["rows_after"] + r["invalid_dates"] + r["duplicate_rows"] for r in report)


def test_feature_pipeline_state_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "features")
    table = features.run_build_feature_table(spark, small_dir, out)
    model = FeaturePipelineModel.load(spark, f"{out}/pipeline")
    clean = positions.clean_position_export(spark, small_dir)
    again = model.transform(clean, drop_incomplete_rows=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))
