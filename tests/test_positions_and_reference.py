"""Position-export, reference-table and ledger jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duck
from tideline.plans import positions, reference_data as ref


def test_tax_flags_match_sql_and_export(spark, small_dir):
    flags = ref.tax_event_flags(spark, small_dir)
    assert assert_matches(flags, duck(small_dir), ref.TAX_EVENT_FLAGS_SQL, ["date"]) > 365
    clean = positions.clean_position_export(spark, small_dir)
    cols = [c for _, c in ref.TAX_TYPES]
    j = clean.select("date", *cols).join(flags.select("date", *[flags[c].alias("f_" + c) for c in cols]), "date")
    mism = j.filter(" OR ".join(f"{c} <> f_{c}" for c in cols)).count()
    assert mism == 0
