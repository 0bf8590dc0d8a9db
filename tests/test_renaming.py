"""Snapshot files get UTC names; chains of names are settled as if files moved one after the other."""

import os

import pytest

from marketframe.operators.renaming import rebase_snapshot_files, settle_renames
from marketframe.operators.store import read_catalog


def test_chains_circles_and_taken_names(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(20)]  # c20 is free
    blocked = [(f"b{i}", f"b{i + 1}") for i in range(9)]  # b9 stays
    renames = chain + blocked + [("x", "y"), ("y", "z"), ("z", "x"), ("p", "q"), ("r", "q"), ("s", "p"), ("same", "same")]
    existing = [(path,) for path, _ in renames] + [("b9",)]
    settled = settle_renames(spark.createDataFrame(renames, "path string, new_path string"), spark.createDataFrame(existing, "path string"))
    stay = {r.path for r in settled.collect() if not r.free}
    assert settled.count() == len(renames) and stay == {f"b{i}" for i in range(9)} | {"p", "r", "s"}
    nothing = spark.createDataFrame([], "path string, new_path string")
    assert settle_renames(nothing, nothing.select("path")).count() == 0


def test_files_are_copied_under_utc_names_once(spark, tmp_path):
    old, new, store = (str(tmp_path / name) for name in ("old", "new", "store"))

    def put(path, text):
        os.makedirs(os.path.dirname(f"{old}/{path}"), exist_ok=True)
        with open(f"{old}/{path}", "w") as out:
            out.write(f"contract_type,symbol,strike\nCALL,{text},1\n")

    def tree(root):
        return {os.path.relpath(os.path.join(folder, f), root): open(os.path.join(folder, f)).read().split(",")[-2]
                for folder, _, files in os.walk(f"{root}/options") for f in files if not f.endswith(".crc")}

    # Made-up samples in winter, six hours behind UTC: the first one's UTC name is the second one's local name.
    put("options/schwab/2026/01/05/SPXW_exp2026-01-09_2026-01-05_08-30-00.csv", "A")
    put("options/schwab/2026/01/05/SPXW_exp2026-01-09_2026-01-05_14-30-00.csv", "B")
    put("options/schwab/2026/01/05/SPXW_exp2026-01-09_2026-01-05_20-00-00.csv", "C")
    put("options/massive/2026/01/05/SPXW_exp2026-01-09_2026-01-05_08-30-00.csv", "D")
    before = tree(old)
    first = {r.path: r for r in rebase_snapshot_files(spark, old, new, store).collect()}
    assert {p[-12:-4]: r.reason for p, r in first.items() if "schwab" in p} == dict.fromkeys(["08-30-00", "14-30-00", "20-00-00"], "rename_to_utc")
    expected = {"options/schwab/2026/01/05/SPXW_exp2026-01-09_2026-01-05_14-30-00.csv": "A",
                "options/schwab/2026/01/05/SPXW_exp2026-01-09_2026-01-05_20-30-00.csv": "B",
                "options/schwab/2026/01/06/SPXW_exp2026-01-09_2026-01-06_02-00-00.csv": "C",
                "options/massive/2026/01/05/SPXW_exp2026-01-09_2026-01-05_08-30-00.csv": "D"}
    assert {p: v.split("\n")[-1] for p, v in tree(new).items()} == expected and tree(old) == before
    assert {r.path for r in read_catalog(spark, store).collect()} == set(expected)
    assert not any(r.copied for r in rebase_snapshot_files(spark, old, new, store).collect())
    with pytest.raises(ValueError):
        rebase_snapshot_files(spark, old, f"{old}/new", store)
