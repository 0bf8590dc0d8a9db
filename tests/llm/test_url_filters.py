"""URL lists as of the fetch time, on hand-built changes."""

from marketframe.llm import url_filters


def _changes(spark, rows):
    return spark.createDataFrame(rows, "list_name string, entry string, action string, changed_at string").selectExpr(
        "list_name", "entry", "action", "cast(changed_at as timestamp) changed_at")


CHANGES = [
    ("spam", "Example.org", "add", "2026-01-10"), ("spam", "example.org", "add", "2026-01-15"), ("spam", "example.org", "remove", "2026-02-01"),
    ("spam", "example.org", "add", "2026-03-05"), ("ads", "news.test/ads/", "add", "2026-01-01"), ("ads", "gone.test", "remove", "2026-01-01"),
    ("ads", "both.test", "remove", "2026-01-03"), ("ads", "both.test", "add", "2026-01-03"), ("ads", None, "add", "2026-01-01"), ("ads", "late.test", "add", None),
]


def test_captures_meet_the_entries_of_their_time(spark):
    pages = [(1, "https://www.example.org/a", "2026-01-09 23:59:59"), (2, "http://shop.example.org:80/x", "2026-01-10"), (3, "https://example.org", "2026-02-01"),
             (4, "https://example.org/", "2026-04-20"), (5, "https://news.test/ads/1?x=/y", "2026-02-02"), (6, "https://news.test/adsense", "2026-02-02"),
             (7, None, "2026-02-02"), (8, "https://both.test/", None), (9, "https://both.test/", "2026-01-03"), (10, "notexample.org", "2026-01-12"), (2, "http://shop.example.org:80/x", "2026-01-10")]
    captures = spark.createDataFrame(pages, "page_id long, url string, at string").selectExpr("page_id", "url", "cast(at as timestamp) fetched_at", "'x' entry")
    found = url_filters.match_url_lists(captures, _changes(spark, CHANGES)).collect()
    assert len(found) == len(pages)
    assert {r["page_id"] for r in found if r["listed"]} == {2, 4, 5, 9}
    assert {r["page_id"]: r["lists"] for r in found}[5] == ["ads"] and {r["page_id"]: r["entries"] for r in found}[6] == []


def test_deep_paths_and_their_case(spark):
    changes = _changes(spark, [("deep", "WWW.Example.org/a/b//c/d/", "add", "2026-01-01"), ("deep", "example.org/Ads", "add", "2026-01-01")])
    urls = ["https://example.org/a/b/c/d/e", "https://example.org/a/b/c/dd", "https://EXAMPLE.org/Ads/1", "https://example.org/ads/1"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("page_id", "url", "timestamp'2026-01-12' fetched_at")
    found = {r["page_id"]: r["entries"] for r in url_filters.match_url_lists(captures, changes).collect()}
    assert found == {0: ["example.org/a/b/c/d"], 1: [], 2: ["example.org/Ads"], 3: []}


def test_empty_tables(spark):
    changes = _changes(spark, CHANGES)
    captures = spark.createDataFrame([(1, "https://example.org", "x")], "page_id long, url string, at string").selectExpr("page_id", "url", "timestamp'2026-01-12' fetched_at")
    assert url_filters.match_url_lists(captures.where("false"), changes).count() == 0
    assert [r["listed"] for r in url_filters.match_url_lists(captures, changes.where("false")).collect()] == [False]
