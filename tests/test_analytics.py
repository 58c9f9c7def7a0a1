"""Sketches, team components and the outcome model, checked against brute force and held-out quality."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from leasefunnel.operators.quantiles import exact_percentiles
from leasefunnel.plans import graph, model, sketches
from leasefunnel.sources.snapshot import load_snapshot
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_commenters_within_bounds(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {r["group_id"]: (r["comments"], r["approx_authors"]) for r in sketches.run_approx_distinct_commenters(spark, source).collect()}
    exact = duck(source).execute(
        "SELECT t.group_id, count(*), count(DISTINCT c.user_id) FROM crm_deal_comment c "
        "JOIN crm_deal_task t ON t.id = c.deal_task_id GROUP BY t.group_id"
    ).fetchall()
    assert len(got) == len(exact)
    for g, n, authors in exact:
        comments, approx = got[g]
        assert comments == n
        assert abs(approx - authors) <= (1 if authors < 20 else 0.05 * authors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_commenters_guarantees(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    counts = dict(duck(source).execute(
        "SELECT user_id, count(*) FROM crm_deal_comment WHERE user_id IS NOT NULL GROUP BY user_id"
    ).fetchall())
    n = sum(counts.values())
    got = {r["user_id"]: r["est_comments"] for r in sketches.run_approx_top_commenters(spark, source).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.009 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * n


def test_top_commenters_on_skewed_input_with_many_partitions(spark, tiny):
    # Made-up authors: one writes a third of the comments, the rest are spread thin.
    authors = [7] * 30_000 + [i % 5000 + 100 for i in range(60_000)] + [None] * 1000
    comments = spark.createDataFrame([(a,) for a in authors], "user_id long").repartition(16)
    found = sketches.approx_top_commenters(replace(load_snapshot(spark, tiny), deal_comment=comments)).collect()
    assert [r["user_id"] for r in found] == [7] and abs(found[0]["est_comments"] - 30_000) <= 90


def test_components_of_a_long_chain_of_teams(spark, tiny):
    # Made-up staff: user i belongs to teams i and i + 1, so 1,500 teams hang together; the last team is alone.
    teams = spark.range(1, 1502).select("id")
    access = spark.range(1, 1500).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("group_id"), F.col("id").alias("user_id"))
    s = replace(load_snapshot(spark, tiny), group=teams, user=spark.range(1, 1500), user_access=access)
    found = graph.team_components(s).groupBy("component_id", "component_size").count().collect()
    assert sorted(tuple(r) for r in found) == [(1, 1500, 1500), (1501, 1, 1)]


def test_percentiles_of_a_large_group(spark):
    values = [(("a", float((i * 7919) % 100_003))) for i in range(100_000)] + [("b", 1.0), ("b", None), ("b", 4.0), (None, None)]
    df = spark.createDataFrame(values, "k string, v double").repartition(8)
    found = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", [0.5, 0.9]).collect()}
    large = [v for k, v in values if k == "a"]
    assert [found["a"]["p50"], found["a"]["p90"]] == pytest.approx(list(np.percentile(large, [50, 90])))
    assert (found["b"]["rows"], found["b"]["n"], found["b"]["p50"], found["b"]["mean"]) == (3, 2, 2.5, 2.5)
    assert found[None]["n"] == 0 and found[None]["p50"] is None


def _brute_components(con):
    groups = [r[0] for r in con.execute("SELECT id FROM crm_group").fetchall()]
    parent = {g: g for g in groups}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    memberships = con.execute(
        "SELECT a.user_id, a.group_id FROM crm_user_access a JOIN crm_user u ON u.id = a.user_id "
        "JOIN crm_group g ON g.id = a.group_id"
    ).fetchall()
    first_group = {}
    for user, group in memberships:
        if user in first_group:
            a, b = find(first_group[user]), find(group)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_group[user] = group
    comp = {g: find(g) for g in groups}
    members = {}
    for g, c in comp.items():
        members.setdefault(c, []).append(g)
    return {g: (min(members[c]), len(members[c])) for g, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_team_components_match_union_find(spark, data_root, folder, tmp_path):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path / "ckpt"))
    source = f"{data_root}/{folder}"
    got = {r["group_id"]: (r["component_id"], r["component_size"]) for r in graph.run_group_overlap_components(spark, source).collect()}
    assert got == _brute_components(duck(source))


def test_outcome_model_holdout_quality(spark, data_root):
    source = f"{data_root}/sf0.1"
    scored = model.score_holdout(load_snapshot(spark, source))
    n = scored.count()
    assert n >= 1000
    assert scored.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
    assert model.holdout_auc(scored) >= 0.60
    means = scored.agg(F.avg("win_probability"), F.avg("label")).first()
    assert abs(means[0] - means[1]) <= 0.05


def test_outcome_model_trains_outside_holdout_only(spark, data_root):
    source = f"{data_root}/sf0.01"
    scored = model.score_holdout(load_snapshot(spark, source))
    assert scored.where(F.col("deal_id") % 5 != 0).count() == 0
    labelled = model.labelled_deals(load_snapshot(spark, source)).where(F.col("deal_id") % 5 == 0).count()
    assert scored.count() == labelled
    assert model.holdout_auc(scored) >= 0.55


def test_outcome_quality_report(spark, data_root):
    row = model.run_deal_outcome_quality(spark, f"{data_root}/sf0.1").first()
    assert row["scored_deals"] >= 1000 and row["holdout_auc"] >= 0.60
    assert abs(row["mean_win_probability"] - row["win_rate"]) <= 0.05
