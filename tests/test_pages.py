"""Paging through stored page responses."""

from __future__ import annotations

import datetime
import json

from aerolog.schemas import API_PAGES
from aerolog.sources.pages import paged_records, record_matches, unnest_page_records

T0 = datetime.datetime(2025, 10, 1, 0, 0, 0)


def _body(n, start=0):
    # Made-up feed records for the test.
    return json.dumps({"records": [{"station": f"S{start + i}", "state": "X" if i % 2 else "Y"}
                                   for i in range(n)]})


def _pages(spark, polls):
    rows, pid = [], 0
    for poll_id, bodies in polls.items():
        for i, body in enumerate(bodies):
            status = 200
            if isinstance(body, tuple):
                status, body = body
            rows.append((pid, poll_id, "res", i * 2, 2, None, T0, status, body))
            pid += 1
    return spark.createDataFrame(rows, API_PAGES)


def test_paging_rules(spark):
    pages = _pages(spark, {
        1: [_body(2), _body(2), _body(1), _body(0)],
        2: [_body(2), _body(1), _body(2), json.dumps({"records": []})],
        3: ["{}"],
        4: [json.dumps({"records": None})],
        5: [_body(2), (502, "<html>upstream error</html>")],
        6: [_body(2), json.dumps({"records": []}), (502, "<html>late</html>")],
    })
    records, polls = paged_records(pages)
    per_poll = {r.poll_id: r["count"] for r in records.groupBy("poll_id").count().collect()}
    assert per_poll == {1: 5, 2: 5, 6: 2}
    status = {r.poll_id: (r.failed, r.fetched) for r in polls.collect()}
    assert status[5] == (True, 0)
    assert status[6] == (False, 2)
    assert status[3] == (False, 0)
    seqs = sorted(r.seq for r in records.where("poll_id = 2").collect())
    assert seqs == [0, 1, 2, 4, 5]


def test_page_budget(spark):
    pages = _pages(spark, {1: [_body(2), _body(2), _body(1), _body(0)]})
    records, _ = paged_records(pages, max_pages=2)
    assert records.count() == 4
    none, _ = paged_records(pages, max_pages=0)
    assert none.count() == 0


def test_unnest_keeps_repeats_and_skips_errors(spark):
    dup = json.dumps({"records": [{"a": 1}, {"a": 1}, {"b": 0.0001}]})
    pages = _pages(spark, {1: [dup, (429, None), "not json", json.dumps({"records": []})]})
    rows = unnest_page_records(pages).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position) for r in rows] == [(0, 0), (0, 1), (0, 2)]
    assert json.loads(rows[2].record) == {"b": 0.0001}
    assert '"b": 0.0001' in rows[2].record


def test_filter_matches_string_values_exactly(spark):
    # Made-up records for the test.
    recs = [{"state": "X"}, {"state": "x"}, {"state": None}, {}, {"state": "X "}, {"state": 5}]
    pages = _pages(spark, {1: [json.dumps({"records": recs}), json.dumps({"records": []})]})
    records, _ = paged_records(pages)
    from pyspark.sql import functions as F
    got = records.where(record_matches(F.col("record"), {"state": "X"})).collect()
    assert [r.position for r in got] == [0]


def test_poll_page_anomalies(spark):
    from aerolog.plans.landing import poll_page_anomalies
    dup = json.dumps({"records": [{"a": 1}, {"a": 1}]})
    pages = _pages(spark, {
        1: [_body(2), _body(1), _body(2), _body(0)],
        2: [dup, _body(0)],
        3: [_body(2), (504, None)],
    })
    got = {r.poll_id: (r.n_pages, r.n_error_pages, r.n_short_pages, r.n_records,
                       r.n_repeated_records, r.failed)
           for r in poll_page_anomalies(pages).collect()}
    # Poll 1's pages all start at station S0, so 3 of its 5 records repeat.
    assert got == {1: (4, 0, 1, 5, 3, False), 2: (2, 0, 0, 2, 1, False),
                   3: (2, 1, 0, 0, 0, True)}


def test_long_pages_reach_python_a_few_at_a_time(spark, capsys):
    pages = _pages(spark, {1: [_body(2), _body(1)]})
    records = unnest_page_records(pages)
    records.explain()
    plan = capsys.readouterr().out
    assert records.count() == 3 and "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
