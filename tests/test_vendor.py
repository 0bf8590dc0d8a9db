"""Vendor option tickers: parsing, normalization and rejects, on built rows with malformed tickers."""

import datetime as dt

from marketframe.sources.vendor import build_option_contracts, vendor_import_rejects

AGGS = "ticker string, source_file string"


def test_tickers_parse_after_trim_and_upper_case(spark):
    # made-up tickers for the test, malformed ones among them
    rows = [(" o:spxw260320c05000000 ", "f1"), ("O:ABC260320P00218500", "f1"), ("O:SPX1260320C00100000", "f2"),
            ("O:SPXW261340C05000000", "f2"), ("O:SPXW260320X05000000", "f2"), ("O:SPXW260320C0500", "f2")]
    out = {r["ticker"]: r for r in build_option_contracts(spark.createDataFrame(rows, AGGS)).collect()}
    spxw = out["O:SPXW260320C05000000"]
    assert (spxw["valid"], spxw["option_root"], spxw["expiration_date"], spxw["contract_type"], spxw["strike"],
            spxw["description"]) == (True, "SPXW", dt.date(2026, 3, 20), "CALL", 5000.0, "SPXW 2026-03-20 CALL 5000")
    assert out["O:ABC260320P00218500"]["description"] == "ABC 2026-03-20 PUT 218.5"
    assert out["O:SPX1260320C00100000"]["option_root"] == "SPX1" and out["O:SPX1260320C00100000"]["strike"] == 100.0
    for bad in ("O:SPXW261340C05000000", "O:SPXW260320X05000000", "O:SPXW260320C0500"):
        assert out[bad]["valid"] is False and out[bad]["option_root"] is None
    rejects = sorted((r["source_file"], r["ticker"], r["bad_rows"])
                     for r in vendor_import_rejects(spark.createDataFrame(rows + rows[-1:], AGGS)).collect())
    assert rejects == [("f2", "O:SPXW260320C0500", 2), ("f2", "O:SPXW260320X05000000", 1),
                       ("f2", "O:SPXW261340C05000000", 1)]
