"""Tenant and outcome reports against DuckDB statements, plain Python and small cases worked by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from leasefunnel.plans import outcomes, outcomes_sql, tenants, tenants_sql
from leasefunnel.sources.snapshot import read_source
from tests.compare import assert_matches_sql

CASES = [
    (tenants.run_returning_tenants, tenants_sql.BRANDS_WITH_SEVERAL_LEADS),
    (tenants.run_lead_intake_anomalies, tenants_sql.DAILY_INTAKE_LEVELS),
    (outcomes.run_win_credit_by_staff, outcomes_sql.CREDIT_PER_USER),
    (outcomes.run_lost_deal_words, outcomes_sql.WORDS_ON_CLOSED_DEALS),
]
LEAD = "id long, brand_name string, created_at timestamp_ntz"


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, job, statement):
    source = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, source), statement, source)


def within_one_edit(a: str, b: str) -> bool:
    """Cut the common start off; what is left may differ in one code point on either or both sides."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    return a == b or a[1:] == b or a == b[1:] or (a[1:] == b[1:])


def expected_repeats(rows) -> dict[int, tuple]:
    leads = [(at, i, re.sub(r"[ \t\n\r]+", " ", name.lower()).strip(" ")) for i, name, at in rows if name is not None and at is not None]
    leads = sorted(lead for lead in leads if lead[2])
    found = {}
    for n, (at, i, brand) in enumerate(leads):
        for earlier, j, other in reversed(leads[:n]):
            if at - earlier > dt.timedelta(days=30):
                break
            if abs(len(brand) - len(other)) <= 1 and within_one_edit(brand, other):
                found[i] = (j, brand == other, (at - earlier) / dt.timedelta(hours=1))
                break
    return found


def assert_repeats(leads):
    rows = [tuple(r) for r in leads.select("id", "brand_name", "created_at").collect()]
    found = tenants.duplicate_leads(leads).collect()
    repeats = {r["lead_id"]: (r["repeats_lead_id"], r["same_brand"], pytest.approx(r["hours_apart"])) for r in found}
    assert len(found) == len(repeats) and repeats == expected_repeats(rows)
    return repeats


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_leads(spark, data_root, folder):
    assert assert_repeats(read_source(spark, f"{data_root}/{folder}", "lead"))


def test_repeated_leads_of_odd_names(spark):
    # Made-up names: typing errors, emoji, Thai, names around the length from which halves are compared, and blanks.
    long = "".join(chr(97 + i * i % 23) for i in range(203))
    names = ["Cafe One", "cafe  one ", "Cafe Onee", "Cfe One", "Cafe Ome", "aCfe One", "😀", "😀😀", "x", "y", "ร้านกาแฟ", "ร้านกาแฟฟ", "", " ", None]
    names += [long[:n] for n in (198, 199, 200, 201, 202)] + ["?" + long[1:200], long[:100] + "?" + long[101:201], long[1:201], long[:150] + long[151:202]]
    start = dt.datetime(2024, 1, 1)
    rows = [(i, names[i * 7 % len(names)], start + dt.timedelta(hours=i * 5 // 2 * 2)) for i in range(1, 400)]
    rows += [(1000, "edge", start), (1001, "edge", start + dt.timedelta(days=30)), (1002, "edge", start + dt.timedelta(days=60, microseconds=1)), (1003, "edge", None)]
    repeats = assert_repeats(spark.createDataFrame(rows, LEAD))
    assert repeats[1001][0] == 1000 and 1002 not in repeats
    assert tenants.duplicate_leads(spark.createDataFrame([], LEAD)).count() == 0
