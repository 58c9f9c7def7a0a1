"""Open tasks get one member each: the right tasks, members of the right team, and no member much busier than another."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from leasefunnel.plans import activity_sql
from leasefunnel.plans.assignment import balanced_shares, deal_out, fill_evenly, run_open_task_assignment
from tests.compare import duck

OPEN_LATEST_TASKS = """
SELECT t.id, t.deal_id, t.group_id
FROM crm_deal_task t JOIN crm_deal d ON d.id = t.deal_id JOIN crm_lead l ON l.id = d.lead_id
WHERE t.id = (SELECT max(id) FROM crm_deal_task o WHERE o.deal_id = t.deal_id) AND t.status = 'new' AND t.task_status = 'active'
"""


def assert_fair(rows: list[tuple], candidates: dict[int, set[int]]):
    load = Counter(user for *_, user in rows)
    for _, _, team, user in rows:
        if not candidates.get(team):
            assert user is None
            continue
        assert user in candidates[team]
        assert load[user] - min(load[u] for u in candidates[team]) <= max(1, 0.05 * load[user])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_open_tasks_are_spread_fairly(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = [tuple(r) for r in run_open_task_assignment(spark, source).collect()]
    con = duck(source)
    assert sorted(r[:3] for r in rows) == sorted(con.execute(OPEN_LATEST_TASKS).fetchall())
    candidates = defaultdict(set)
    for team, user in con.execute(f"SELECT group_id, user_id FROM ({activity_sql.MEMBER_DIRECTORY}) WHERE user_id IS NOT NULL").fetchall():
        candidates[team].add(user)
    assert_fair(rows, candidates)


def test_a_large_team_a_shared_member_and_tasks_without_members(spark):
    # Team 1 has most tasks; user 9 belongs to all teams; team 4 has no members, and one task has no team.
    members = {1: {1, 2, 9}, 2: {2, 3, 9}, 3: {9}, 5: {7}}
    teams = [1] * 2000 + [2] * 31 + [3] * 500 + [4] * 3 + [None]
    tasks = spark.createDataFrame([(i, i + 10, t) for i, t in enumerate(teams)], "deal_task_id long, deal_id long, group_id long")
    links = spark.createDataFrame([(g, u) for g, us in members.items() for u in us], "group_id long, user_id long")
    shares = balanced_shares(links, tasks.groupBy("group_id").count().withColumnRenamed("count", "tasks"))
    rows = [tuple(r) for r in deal_out(tasks, shares).collect()]
    assert sorted(r[0] for r in rows) == list(range(len(teams)))
    assert_fair(rows, members)


def test_no_tasks(spark):
    tasks = spark.createDataFrame([], "deal_task_id long, deal_id long, group_id long")
    links = spark.createDataFrame([(1, 1)], "group_id long, user_id long")
    shares = balanced_shares(links, tasks.groupBy("group_id").count().withColumnRenamed("count", "tasks"))
    assert deal_out(tasks, shares).collect() == []


def test_a_team_is_filled_up_in_one_shuffle(spark):
    members = spark.createDataFrame([(1, 1, 0, 7), (1, 2, 3, 7), (1, 3, 9, 7)], "group_id long, user_id long, others long, pool long")
    filled = fill_evenly(members)
    assert sorted(tuple(r) for r in filled.collect()) == [(1, 1, 5), (1, 2, 2), (1, 3, 0)]
    plan = filled._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    assert filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
