"""Relayout of flat files, junk in exported days, refused vendor imports and null storage locations."""

import pytest
from marketframe.operators.relayout import relayout_option_snapshots
from marketframe.operators.store import read_catalog, read_snapshots


def test_relayout_keeps_the_provider_and_header_only_files(spark, tmp_path):
    folder = tmp_path / "data" / "options" / "schwab"
    folder.mkdir(parents=True)
    (folder / "SPX_exp2026-03-20_2026-03-02_15-00-00.csv").write_text("contract_type,symbol,strike\nCALL,A,1\nPUT,B,2\n")
    (folder / "SPX_exp2026-03-20_2026-03-02_15-05-00.csv").write_text("contract_type,symbol,strike\n")
    store = str(tmp_path / "store")
    first = relayout_option_snapshots(spark, str(tmp_path / "data"), store)
    assert {r["action"] for r in first.collect()} == {"move"}
    assert {r["provider_name"] for r in read_snapshots(spark, store).collect()} == {"schwab"}
    counts = {r["path"]: r["row_count"] for r in read_catalog(spark, store).collect()}
    assert sorted(counts.values()) == [0, 2] and all("/2026/03/02/" in p for p in counts)
    relayout_option_snapshots(spark, str(tmp_path / "data"), store)
    assert read_snapshots(spark, store).count() == 2 and read_catalog(spark, store).count() == 2
