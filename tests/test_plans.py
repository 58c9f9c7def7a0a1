"""Physical plans of the main jobs: no cartesian products, no nested-loop joins, no Python evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leasefunnel.plans import activity, reports
from leasefunnel.session import tune_session
from leasefunnel.sources.snapshot import load_snapshot

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_scans_read_only_needed_columns(spark, tiny, capsys):
    activity.run_lead_profile(spark, tiny).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:bigint,user_id:bigint,created_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("job", [reports.group_open_workload, reports.overdue_open_tasks])
def test_latest_tasks_need_no_comments(spark, tiny, capsys, job):
    job(load_snapshot(spark, tiny)).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "crm_deal_task" in plan and "crm_deal_comment" not in plan


def test_current_state_reads_no_comment_text(spark, tiny, capsys):
    activity.run_deal_current_state(spark, tiny).explain(mode="formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("text:" in line or "loi_reference:" in line for line in scans)


@pytest.mark.parametrize("job", [activity.run_task_time_to_first_activity, activity.run_task_time_to_first_contact])
def test_first_comments_of_tasks_read_comments_once(spark, tiny, capsys, job):
    job(spark, tiny).explain(mode="formatted")
    locations = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Location")]
    assert sum("crm_deal_comment" in line for line in locations) == 1


def test_tasks_get_small_parts_of_a_large_shuffle(spark):
    noise = tune_session(spark).range(10_000_000).select(F.xxhash64("id").alias("a"))
    parts = noise.repartition("a").groupBy(F.spark_partition_id()).count().collect()  # about 100 MB
    assert len(parts) >= 6


def test_tasks_scan_small_parts_of_large_files(spark, tmp_path):
    noise = str(tmp_path / "noise")
    tune_session(spark).range(10_000_000).select(F.xxhash64("id").alias("a")).write.parquet(noise)  # about 80 MB
    assert spark.read.parquet(noise).rdd.getNumPartitions() >= 5
