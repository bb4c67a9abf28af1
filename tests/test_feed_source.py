"""The feed data source over stored page files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from aerolog.sources.feed import register


def _write_pages(folder, sizes, limit=2):
    # Made-up feed records for the test.
    n = 0
    for i, size in enumerate(sizes):
        recs = [{"station": f"S{n + j}", "state": "X" if (n + j) % 2 else "Y",
                 "avg_value": 0.0001} for j in range(size)]
        n += size
        (folder / f"page-{i * limit}.json").write_text(json.dumps({"records": recs}))


def _read(spark, folder, **opts):
    register(spark)
    reader = spark.read.format("aqfeed").option("pages_dir", str(folder)).option("limit", 2) \
        .option("polite_sleep", 0)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def test_reads_until_empty_page_in_parallel_stripes(spark, tmp_path):
    _write_pages(tmp_path, [2, 1, 2, 0])
    for parts in (1, 2, 3):
        rows = _read(spark, tmp_path, partitions=parts).orderBy("seq").collect()
        assert len(rows) == 5, parts
        assert [r.seq for r in rows] == [0, 1, 2, 4, 5]
    rec = _read(spark, tmp_path).first().record
    assert '"avg_value": 0.0001' in rec


def test_page_budget(spark, tmp_path):
    _write_pages(tmp_path, [2, 2, 1, 0])
    assert _read(spark, tmp_path, max_pages=2, partitions=2).count() == 4
    assert _read(spark, tmp_path, max_pages=0).count() == 0


def test_equality_filter_reaches_the_feed(spark, tmp_path):
    _write_pages(tmp_path, [2, 2, 1, 0])
    got = _read(spark, tmp_path, partitions=2).where(F.col("state") == "X")
    assert sorted(r.record for r in got.collect()) == sorted(
        r.record for r in _read(spark, tmp_path).collect() if json.loads(r.record)["state"] == "X")


@pytest.mark.parametrize("body", ['["error"]', '{"records": "none"}', '"over"', "<html>"])
def test_a_page_without_a_list_of_records_fails_the_read(spark, tmp_path, body):
    _write_pages(tmp_path, [2, 2, 2, 0])
    (tmp_path / "page-2.json").write_text(body)
    with pytest.raises(Exception, match="page at offset 2"):
        _read(spark, tmp_path).collect()


def test_a_missing_folder_fails_the_read_and_null_records_end_it(spark, tmp_path):
    with pytest.raises(Exception, match="there is no folder"):
        _read(spark, tmp_path / "nowhere").collect()
    _write_pages(tmp_path, [2, 2, 2])
    (tmp_path / "page-2.json").write_text('{"records": null}')
    assert _read(spark, tmp_path).count() == 2
