"""DTE expiration matching and file-catalog sync on small built inputs."""

import datetime as dt
import os
import time

from marketframe.operators.expirations import match_dte_expirations

BASE = dt.date(2026, 3, 2)


def test_dte_match_exact_root_case_sensitive_and_unmatched_dropped(spark):
    entries = spark.createDataFrame(
        [(1, "$SPX", "SPXW", [0, 7, 7, 30]), (2, "$spx", None, [0, 1]), (3, "$SPX", "spxw", [0]),
         (4, "KLMX", None, [])],
        "ordinal int, symbol string, option_root string, dte_buckets array<int>")
    listed = spark.createDataFrame(
        [("SPX", BASE, ["SPX", "SPXW"]), ("SPX", BASE + dt.timedelta(days=7), ["SPX"]),
         ("SPX", BASE + dt.timedelta(days=30), ["SPXW"]), ("SPX", BASE + dt.timedelta(days=1), ["SPXW"])],
        "underlying string, expiration_date date, roots array<string>")
    out = sorted(tuple(r) for r in match_dte_expirations(entries, listed, BASE).collect())
    assert out == [(1, "$SPX", "SPXW", 0, BASE), (1, "$SPX", "SPXW", 30, BASE + dt.timedelta(days=30)),
                   (2, "$spx", None, 0, BASE), (2, "$spx", None, 1, BASE + dt.timedelta(days=1))]


def test_dte_explicit_expiration_and_fallback_without_listing(spark):
    entries = spark.createDataFrame(
        [(1, "$SPX", "SPXW", [0, 7], None), (2, "RVQ", None, [3], None), (3, "$SPX", "SPX", [30], dt.date(2026, 3, 20))],
        "ordinal int, symbol string, option_root string, dte_buckets array<int>, expiration_date date")
    listed = spark.createDataFrame([("SPX", BASE, ["SPXW"])], "underlying string, expiration_date date, roots array<string>")
    plain = sorted(tuple(r) for r in match_dte_expirations(entries, listed, BASE).collect())
    assert plain == [(1, "$SPX", "SPXW", 0, BASE), (3, "$SPX", "SPX", 18, dt.date(2026, 3, 20))]
    with_fallback = sorted(tuple(r) for r in match_dte_expirations(entries, listed, BASE, True).collect())
    assert with_fallback == sorted(plain + [(2, "RVQ", None, 3, BASE + dt.timedelta(days=3))])


def _csv(path, n_rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("datetime,open,high,low,close,volume\n")
        for i in range(n_rows):
            fh.write(f"2026-03-02T15:{i:02d}:00Z,1,1,1,1,{i}\n")


def _brute_force_listing(root):
    out = {}
    for folder, _, names in os.walk(os.path.join(root, "history")):
        for name in names:
            full = os.path.join(folder, name)
            st = os.stat(full)
            out[os.path.relpath(full, root)] = (st.st_size, int(st.st_mtime))
    return out
