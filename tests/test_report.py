"""The report: one UTF-8 JSON object whose answers equal the standalone
queries."""

import glob
import json
import os

from shelfwise.plans import jobs
from shelfwise.plans.report import run_report
from shelfwise.plans.wide import wide_from_source


def test_report_matches_queries(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    doc = run_report(spark, wide_from_source(spark, src), scratch).first()
    files = glob.glob(f"{scratch}/report/version-*/part-*.json")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = [line for line in fh if line.strip()]
    assert len(lines) == 1
    parsed = json.loads(lines[0])
    assert len(parsed) == 14
    assert [tuple(r) for r in doc.family_share] == [tuple(r) for r in jobs.family_share(spark, src).collect()]
    assert sorted(tuple(r) for r in doc.store_ranking) == sorted(
        tuple(r) for r in jobs.store_ranking(spark, src).collect()
    )
    assert tuple(doc.holiday_impact) == tuple(jobs.holiday_impact(spark, src).first())


def test_every_answer_equals_its_query_on_odd_tables(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    doc = run_report(spark, wide_from_source(spark, src), scratch).first()
    for name, got in doc.asDict().items():
        expected = sorted(tuple(r) for r in getattr(jobs, name)(spark, src).collect())
        if isinstance(got, list):
            got_rows = sorted(tuple(r) for r in got)
        else:
            got_rows = [] if got is None else [tuple(got)]
        assert got_rows == expected, name
