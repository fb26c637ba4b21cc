"""The parallel paged reader against a fake API, and against replayed landed pages."""

from __future__ import annotations

import json
import tempfile

import pytest

from farebox.plans import slices
from farebox.sources.http import paged_api_scan, paged_scan, read_pages

FAKE = "tests.fake_api:serve"


def _scan(spark, log=None, **kw):
    opts = {"rows": 25, "log": log or ""}
    return paged_scan(spark, "https://api.example", "abcd-1234", page_size=10, transport=FAKE,
                      transport_options=opts, **kw)


@pytest.mark.parametrize(
    "start,max_pages,want",
    [(0, None, range(0, 25)), (0, 2, range(0, 20)), (10, 2, range(10, 20)), (5, 2, range(5, 25)), (20, 2, range(0))],
)
def test_window_rules(spark, start, max_pages, want):
    got = sorted(r.src_seq for r in _scan(spark, page_offset=start, max_pages=max_pages).collect())
    assert got == list(want)


def test_requests_carry_order_tiebreak_headers_and_credentials(spark):
    log = tempfile.mktemp(prefix="run-api-", suffix=".log")
    rows = _scan(spark, log=log, query_params={"$order": "transit_timestamp DESC", "$where": "x > 1"},
                 headers={"X-App-Token": "made-up-token"}, credentials=("made-up-user", "made-up-pass"), partitions=3)
    assert rows.count() == 25
    calls = [json.loads(line) for line in open(log)]
    assert {c["params"]["$offset"] for c in calls} >= {0, 10, 20}
    for c in calls:
        assert c["url"] == "https://api.example/abcd-1234.json"
        assert c["params"]["$order"] == "transit_timestamp DESC, :id"
        assert c["params"]["$where"] == "x > 1"
        assert c["headers"] == {"X-App-Token": "made-up-token"}
        assert c["auth"] == ["made-up-user", "made-up-pass"]


def test_callers_cannot_override_paging(spark):
    with pytest.raises(ValueError):
        _scan(spark, query_params={"$offset": 3})


def test_failed_request_fails_the_scan(spark):
    with pytest.raises(Exception):
        paged_scan(spark, "https://api.example", "abcd-1234", page_size=10, transport=FAKE,
                   transport_options={"fail_status": 500}).collect()


def test_replayed_landed_pages_equal_the_page_window(spark, data_dir):
    got = sorted(r.src_seq for r in paged_api_scan(spark, data_dir).collect())
    want = sorted(r.src_seq for r in slices.page_window_records(spark, data_dir).collect())
    assert got == want and got


def test_several_resources_are_read_in_one_scan(spark, tmp_path):
    rows = read_pages(spark, "https://api.example", {"abcd": (0, 10), "efgh": (20, 2)}, ["ridership"], transport=FAKE,
                      transport_options={"rows": 25}, partitions=2).collect()
    got = {f: sorted(r.src_seq for r in rows if r.resource_id == f) for f in ("abcd", "efgh")}
    assert got == {"abcd": list(range(25)), "efgh": list(range(20, 25))}
