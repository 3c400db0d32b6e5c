import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crashlens.llm.revisits import canonical_url, resolve_revisits

COLUMNS = "record_id long, kind string, url string, time timestamp, status int, headers map<string,string>, payload string"
START = datetime(2024, 1, 1)


def record(n, hours, headers, url="http://example.com/a", status=200, payload="page"):
    time = None if hours is None else START + timedelta(hours=hours)
    return n, "revisit" if status == 304 else "response", url, time, status, headers, None if status == 304 else payload


@pytest.mark.parametrize("url", ["http://example.com/a", "HTTPS://www.Example.com:443/a/#top", "http://example.com/a?utm_source=x", "example.com/a/?"])
def test_spellings_of_one_address(spark, url):
    assert spark.range(1).select(canonical_url(F.lit(url))).first()[0] == "example.com/a"


def test_latest_earlier_response(spark):
    rows = [
        record(1, 0, {"ETag": '"a"', "Content-Length": "4", "Age": "1"}, payload="old"),
        record(2, 30, {"ETag": '"b"', "etag": '"c"', "Content-Length": "4", "Age": "1"}, payload="new"),
        record(3, 30, {}, status=500),
        record(10, 1, {"etag": 'W/"a"', "Content-Length": "0", "Age": "9"}, "https://www.example.com/a/", 304),
        record(11, 30, {"etag": '"a"'}, status=304),
        record(12, 30.5, {"ETag": '"a"'}, status=304),
        record(13, 99, None, status=304),
        record(14, -1, None, status=304),
        record(15, None, None, status=304),
        record(16, 5, None, url=None, status=304),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {n: (r.outcome, r.response_id, r.payload) for n, r in found.items()} == {
        10: ("resolved", 1, "old"), 11: ("resolved", 1, "old"), 12: ("validators differ", 2, None), 13: ("resolved", 2, "new"),
        14: ("no earlier response", None, None), 15: ("no earlier response", None, None), 16: ("no earlier response", None, None)}
    assert found[10].headers == {"etag": 'W/"a"', "content-length": "4", "age": "9"}
    assert resolve_revisits(spark.createDataFrame([], COLUMNS)).count() == 0
    extra = spark.createDataFrame(rows, COLUMNS).withColumns({c: F.lit(1) for c in ("at", "slice", "near", "stored", "response_id")})
    assert resolve_revisits(extra).count() == 7


def test_equals_looking_through_all_records(spark):
    """A made-up crawl of few addresses at few times, with repeated records."""
    rng = random.Random(6)
    tags = lambda: rng.choice([{}, {"etag": "a"}, {"etag": "b"}, {"etag": "W/a"}, {"last-modified": "m"}])
    rows = [record(i, rng.choice([None, *range(12)]), tags(), rng.choice(["x.org/1", "x.org/2", None]), rng.choice([200, 200, 304, 500]), f"page {i}") for i in range(300)]
    rows += rng.choices(rows, k=60) + [(None, *record(0, 3, {}, "x.org/1")[1:])]

    def search(row):
        n, _, url, time, _, headers, _ = row
        earlier = [r for r in rows if r[0] is not None and r[4] == 200 and None not in (url, time, r[3]) and r[2] == url and r[3] < time]
        if not earlier:
            return n, "no earlier response", None, None
        best = max(earlier, key=lambda r: (r[3], r[0]))
        bare = lambda h: h.get("etag", "").removeprefix("W/")
        agree = bare(headers) == bare(best[5]) if "etag" in headers else headers.get("last-modified") in (None, best[5].get("last-modified"))
        return n, "resolved" if agree else "validators differ", best[0], best[6] if agree else None

    got = [(r.record_id, r.outcome, r.response_id, r.payload) for r in resolve_revisits(spark.createDataFrame(rows, COLUMNS), slice_seconds=7200).collect()]
    assert sorted(got, key=str) == sorted((search(r) for r in rows if r[4] == 304), key=str)
