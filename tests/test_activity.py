"""Activity-row jobs against DuckDB statements of the same definitions, on regular and odd data."""

from __future__ import annotations

import pytest

from leasefunnel.plans import activity as jobs
from leasefunnel.plans import activity_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    (jobs.run_activity_timeline, sql.ACTIVITY_TIMELINE),
    (jobs.run_lead_location, sql.PAIR_LOCATION),
    (jobs.run_lead_profile, sql.LEAD_SENDER_AND_WEEKDAY),
    (jobs.run_display_labels, sql.LEAD_DISPLAY_LABELS),
    (jobs.run_deal_time_to_close, sql.FIRST_CLOSE_PER_DEAL),
    (jobs.run_deal_time_to_first_activity, sql.FIRST_ACTIVITY_PER_DEAL),
    (jobs.run_deal_time_to_first_contact, sql.FIRST_CONTACT_PER_DEAL),
    (jobs.run_deal_current_state, sql.LAST_ROW_PER_PAIR),
    (jobs.run_tasks_per_deal, sql.TASKS_PER_DEAL),
    (jobs.run_task_time_to_close, sql.CLOSE_HOURS_PER_TASK_COMMENT),
    (jobs.run_task_time_to_first_activity, sql.FIRST_ACTIVITY_PER_TASK),
    (jobs.run_task_time_to_first_contact, sql.FIRST_CONTACT_PER_TASK),
    (jobs.run_task_time_doing, sql.TIME_DOING_PER_ROW),
    (jobs.run_recent_task_flag, sql.RECENT_STEP_FLAG),
    (jobs.run_latest_task_activity, sql.LATEST_TASK_ROWS),
    (jobs.run_team_member_directory, sql.MEMBER_DIRECTORY),
    (jobs.run_task_ownership, sql.TEAM_AND_MALL_PER_ROW),
    (jobs.run_open_task_fanout, sql.OPEN_TASK_CREDITS),
    (jobs.run_user_attribution, sql.COMMENT_AUTHORS),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, statement):
    source = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, source), statement, source)


def test_group_roster_members(spark, odd):
    from tests.compare import duck

    df = jobs.run_group_roster(spark, odd)
    got = {r["group_id"]: (r["member_count"], [m["user_id"] for m in r["members"]]) for r in df.collect()}
    want = {
        r[0]: (r[4], list(r[5]))
        for r in duck(odd).execute(sql.GROUP_MEMBER_COUNTS).fetchall()
    }
    assert got == want
