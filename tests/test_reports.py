"""Dashboard reports against DuckDB statements of their definitions, on regular and odd data."""

from __future__ import annotations

import pytest

from leasefunnel.plans import reports as jobs
from leasefunnel.plans import reports_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    (jobs.run_funnel_by_source, sql.FUNNEL_PER_SOURCE),
    (jobs.run_win_rate_by_mall, sql.WIN_RATE_PER_MALL),
    (jobs.run_close_time_by_mall_type, sql.CLOSE_TIME_PER_MALL_TYPE),
    (jobs.run_staff_leaderboard, sql.STAFF_LEADERBOARD),
    (jobs.run_group_open_workload, sql.GROUP_OPEN_WORKLOAD),
    (jobs.run_overdue_open_tasks, sql.OVERDUE_OPEN_TASKS),
    (jobs.run_weekday_lead_volume, sql.WEEKDAY_LEAD_VOLUME),
    (jobs.run_lead_cohort_conversion, sql.LEAD_COHORTS),
    (jobs.run_monthly_deal_trend, sql.MONTHLY_DEAL_TREND),
    (jobs.run_province_demand, sql.PROVINCE_DEMAND),
    (jobs.run_kpi_gauges, sql.KPI_GAUGES),
    (jobs.run_loi_status_by_state, sql.LOI_STATUS_PER_STATE),
    (jobs.run_area_demand_by_mall, sql.AREA_DEMAND_PER_MALL),
    (jobs.run_staff_response_times, sql.STAFF_RESPONSE_TIMES),
    (jobs.run_mall_funnel_by_region, sql.MALL_FUNNEL_PER_REGION),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, job, statement):
    source = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, source), statement, source, tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_close_quantiles_within_rank_bound(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = {
        r["mall_type"]: r for r in jobs.run_close_time_by_mall_type(spark, source).collect()
    }
    from tests.compare import duck

    con = duck(source)
    values = {}
    for mall_type, h in con.execute(
        f"WITH {sql.DEAL_OUTCOMES}, {sql.DEAL_LOCATIONS.strip()} "
        "SELECT d.mall_type, o.deal_time_used FROM deal_loc d JOIN outcomes o ON o.deal_id = d.deal_id "
        "WHERE o.deal_time_used IS NOT NULL"
    ).fetchall():
        values.setdefault(mall_type, []).append(h)
    for r in jobs.run_approx_close_time_quantiles(spark, source).collect():
        assert r["closed_deals"] == exact[r["mall_type"]]["closed_deals"]
        xs = sorted(values.get(r["mall_type"], []))
        n = len(xs)
        if n == 0:
            assert r["approx_median"] is None and r["approx_p90"] is None
            continue
        for p, v in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            assert xs[0] <= v <= xs[-1]
            at_most = sum(1 for x in xs if x <= v)
            assert abs(at_most - p * n) <= max(0.01 * n, 1)
