"""Audits against DuckDB statements of their definitions, on regular and odd data."""

from __future__ import annotations

import pytest

from leasefunnel.plans import audits as jobs
from leasefunnel.plans import audits_sql as sql
from leasefunnel.sources.snapshot import load_snapshot
from tests.compare import assert_matches_sql

CASES = [
    (jobs.run_duration_outliers, sql.DURATION_OUTLIERS),
    (jobs.run_late_comment_audit, sql.LATE_COMMENTS),
    (jobs.run_duplicate_comment_audit, sql.DUPLICATE_COMMENTS),
    (jobs.run_membership_duplicates, sql.MEMBERSHIP_DUPLICATES),
    (jobs.run_mall_code_conflicts, sql.MALL_CODE_CONFLICTS),
    (jobs.run_label_value_profile, sql.LABEL_VALUE_PROFILE),
    (jobs.run_unknown_team_tasks, sql.UNKNOWN_TEAM_TASKS),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_root, folder, job, statement):
    source = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, source), statement, source)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_validation_counts_and_quarantine(spark, data_root, folder, tmp_path):
    source = f"{data_root}/{folder}"
    quarantine = str(tmp_path / "quarantine")
    counts = jobs.validate_sources(spark, load_snapshot(spark, source), quarantine)
    assert counts.count() == 40
    assert_matches_sql(counts, sql.SOURCE_RULE_COUNTS, source)
    stored = spark.read.parquet(quarantine)
    assert stored.count() == sum(r["bad_rows"] for r in counts.collect())


def test_references_are_looked_up_once_per_table(spark, tiny):
    bad = jobs.bad_rows(load_snapshot(spark, tiny))
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") <= len(jobs.REFERENCES)
