"""Data-quality audits of the source snapshot.

They find the rows that make the marts surprising: broken keys and codes,
durations too large for the hour columns, comments whose id order disagrees
with their time order, double-submitted comments, repeated memberships,
ambiguous mall codes, label variants and tasks of unknown teams.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.functions import hours_between, recode_column
from leasefunnel.functions.scalar import HOURS_LIMIT
from leasefunnel.operators.location import LEAD_CODE_COLUMNS
from leasefunnel.operators.relational import ranged_positions
from leasefunnel.schemas import SOURCE_SCHEMAS, stored_name
from leasefunnel.session import checkpoint_root, settle_compactly, tune_session
from leasefunnel.sources.snapshot import Snapshot, load_snapshot

# Columns that identify a row's parent and must not be NULL.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "deal": ("lead_id",),
    "deal_task": ("deal_id",),
    "deal_comment": ("deal_id",),
    "area": ("lead_id",),
    "area_deal": ("area_id",),
    "user_access": ("user_id",),
}

# Id references between source tables: (table, column) -> parent table (matched on its id).
REFERENCES: dict[tuple[str, str], str] = {
    ("deal", "lead_id"): "lead",
    ("area", "lead_id"): "lead",
    ("deal_task", "deal_id"): "deal",
    ("deal_comment", "deal_id"): "deal",
    ("area_deal", "deal_id"): "deal",
    ("deal_comment", "deal_task_id"): "deal_task",
    ("area_deal", "area_id"): "area",
    ("area", "mall_id"): "mall",
    ("deal", "group_id"): "group",
    ("deal_task", "group_id"): "group",
    ("user_access", "group_id"): "group",
    ("lead", "user_id"): "user",
    ("deal", "user_id"): "user",
    ("deal_comment", "user_id"): "user",
    ("user_access", "user_id"): "user",
}

# Status codes the marts test for, per (table, column).
KNOWN_CODES: dict[tuple[str, str], tuple[str, ...]] = {
    ("deal_task", "status"): ("new", "in_progress", "done"),
    ("deal_task", "task_status"): ("active", "transfer", "expired", "done"),
    ("deal_comment", "status"): ("contacted", "win", "lose", "note"),
}

RULES = ("null_key", "dangling", "unknown_code", "repeated_row")


def _flagged(s: Snapshot, table: str) -> DataFrame:
    """The table's rows with one boolean column per rule (repeated rows handled apart).

    Only the distinct keys of a reference are compared with its parent table; the few that are missing there then mark rows.
    """
    tables = s.tables()
    df = tables[table]
    cols = df.columns
    null_key = F.lit(False)
    for c in REQUIRED_KEYS.get(table, ()):
        null_key = null_key | F.col(c).isNull()
    unknown = F.lit(False)
    for (t, c), codes in KNOWN_CODES.items():
        if t == table:
            unknown = unknown | F.coalesce(~F.col(c).isin(list(codes)), F.lit(False))
    dangling = F.lit(False)
    for i, ((t, c), parent) in enumerate(REFERENCES.items()):
        if t != table:
            continue
        key = f"_missing{i}"
        keys = tables[table].select(F.col(c).alias(key)).where(F.col(key).isNotNull()).distinct()
        missing = settle_compactly(keys.join(tables[parent].select(F.col("id").alias("_pid")), F.col(key) == F.col("_pid"), "left_anti"))
        df = df.join(missing, F.col(c) == F.col(key), "left")
        dangling = dangling | F.col(key).isNotNull()
    return df.select(
        *cols,
        null_key.alias("null_key"),
        dangling.alias("dangling"),
        unknown.alias("unknown_code"),
    )


def _repeated(df: DataFrame, has_id: bool) -> DataFrame:
    """Copies beyond the first of rows equal in every column.

    With an id column only rows sharing an id can be equal, so just the ids
    are shuffled first and whole rows only for repeated ids.
    """
    cols = df.columns
    if has_id:
        dup_ids = df.groupBy("id").count().where(F.col("count") > 1).select(F.col("id").alias("_dup_id"))
        df = df.join(settle_compactly(dup_ids), F.col("id") == F.col("_dup_id"), "left_semi")
    counted = df.groupBy(*cols).count().where(F.col("count") > 1)
    # Emit count - 1 copies per repeated row value.
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("count"))).alias("_copy")).drop("_copy")


def bad_rows(s: Snapshot) -> DataFrame:
    """Every offending row once per broken rule: ``table_name``, ``rule`` and the row as JSON."""
    parts = []
    for table in SOURCE_SCHEMAS:
        flagged = _flagged(s, table)
        row = F.to_json(F.struct(*[F.col(c) for c in s.tables()[table].columns]))
        broken = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in ("null_key", "dangling", "unknown_code")]))
        parts.append(
            flagged.withColumn("_rule", F.explode(broken)).select(
                F.lit(stored_name(table)).alias("table_name"), F.col("_rule").alias("rule"), row.alias("row")
            )
        )
        has_id = "id" in s.tables()[table].columns
        rep = _repeated(s.tables()[table], has_id)
        parts.append(
            rep.select(
                F.lit(stored_name(table)).alias("table_name"),
                F.lit("repeated_row").alias("rule"),
                F.to_json(F.struct(*[F.col(c) for c in rep.columns])).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_counts(spark: SparkSession, bad: DataFrame) -> DataFrame:
    """``bad_rows`` counted per (table_name, rule), with zeros for clean combinations."""
    grid = spark.createDataFrame(
        [(stored_name(t), r) for t in SOURCE_SCHEMAS for r in RULES], "table_name string, rule string"
    )
    counts = bad.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    return grid.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows")
    )


def validate_sources(spark: SparkSession, s: Snapshot, quarantine_dir: str) -> DataFrame:
    """Write offending rows to ``quarantine_dir`` (Parquet) and return the per-rule counts read back."""
    bad_rows(s).write.mode("errorifexists").parquet(quarantine_dir)
    return rule_counts(spark, spark.read.parquet(quarantine_dir))


def run_source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the snapshot in ``source_dir``, quarantining bad rows under the shared checkpoint folder."""
    s = load_snapshot(tune_session(spark), source_dir)
    quarantine = f"{checkpoint_root(spark)}/quarantine/{uuid.uuid4().hex}"
    return validate_sources(spark, s, quarantine)


def duration_outliers(s: Snapshot) -> DataFrame:
    def problem(h):
        return F.when(h < 0, F.lit("negative")).when(h >= F.lit(float(HOURS_LIMIT)), F.lit("overflow"))

    tasks = s.deal_task.select(
        F.lit("crm_deal_task").alias("table_name"),
        F.col("id").alias("row_id"),
        hours_between("created_at", "updated_at").alias("hours"),
    )
    parents = s.deal_task.select(F.col("id").alias("t_id"), F.col("created_at").alias("t_created_at"))
    comments = s.deal_comment.join(parents, F.col("deal_task_id") == F.col("t_id")).select(
        F.lit("crm_deal_comment").alias("table_name"),
        F.col("id").alias("row_id"),
        hours_between("t_created_at", "created_at").alias("hours"),
    )
    both = tasks.unionByName(comments).withColumn("problem", problem(F.col("hours")))
    return both.where(F.col("problem").isNotNull())


def late_comment_audit(s: Snapshot) -> DataFrame:
    """Comments dated strictly before the comment just before them, in id order on the same task.

    Comments are range-partitioned on (task, id), so a task with very many
    comments spreads over several ranges.  Each range finds predecessors
    within itself; the first row of a range takes the last row of the nearest
    earlier non-empty range, from a table with one row per range.
    """
    spark = s.deal_comment.sparkSession
    comments = s.deal_comment.where(F.col("deal_task_id").isNotNull()).select(
        F.col("id").alias("comment_id"), "deal_task_id", "created_at"
    )
    pos = ranged_positions(comments, ["deal_task_id", "comment_id"])
    w = Window.partitionBy("_pid").orderBy("_local")
    within = pos.select(
        "*",
        F.lag("deal_task_id").over(w).alias("_prev_task"),
        F.lag("comment_id").over(w).alias("_prev_id"),
        F.lag("created_at").over(w).alias("_prev_at"),
    )
    lasts = sorted(
        (r["_pid"], r["last"])
        for r in pos.groupBy("_pid")
        .agg(F.max_by(F.struct("deal_task_id", "comment_id", "created_at"), "_local").alias("last"))
        .collect()
    )
    carried = [(lasts[i][0], *lasts[i - 1][1]) for i in range(1, len(lasts))]
    boundary = spark.createDataFrame(
        carried, "_bpid long, _b_task long, _b_id long, _b_at timestamp_ntz"
    )
    joined = within.join(F.broadcast(boundary), (F.col("_pid") == F.col("_bpid")) & (F.col("_local") == 0), "left")
    prev_task = F.coalesce(F.col("_prev_task"), F.col("_b_task"))
    return joined.where(
        (prev_task == F.col("deal_task_id")) & (F.col("created_at") < F.coalesce(F.col("_prev_at"), F.col("_b_at")))
    ).select(
        "comment_id",
        "deal_task_id",
        "created_at",
        F.coalesce(F.col("_prev_id"), F.col("_b_id")).alias("prev_comment_id"),
        F.coalesce(F.col("_prev_at"), F.col("_b_at")).alias("prev_created_at"),
    )


DUPLICATE_FIELDS = ("deal_id", "deal_task_id", "user_id", "text", "status", "loi_reference", "created_at")


def duplicate_comment_audit(s: Snapshot) -> DataFrame:
    """Groups of comments equal in every content field, NULL equal to NULL.

    A 64-bit hash of the fields is grouped first, so only hashes and ids are
    shuffled for all comments; whole rows move only for candidate copies, and
    the exact grouping on the fields removes hash collisions.
    """
    fields = [F.col(c) for c in DUPLICATE_FIELDS]
    hashed = s.deal_comment.withColumn("_h", F.xxhash64(*fields))
    candidates = hashed.groupBy("_h").count().where(F.col("count") > 1).select(F.col("_h").alias("_ch"))
    rows = hashed.join(candidates, F.col("_h") == F.col("_ch"), "left_semi")
    groups = rows.groupBy(*DUPLICATE_FIELDS).agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("id")).alias("ids"),
    )
    return groups.where(F.col("copies") > 1).select("first_id", "copies", "ids")


def membership_duplicates(s: Snapshot) -> DataFrame:
    return (
        s.user_access.where(F.col("group_id").isNotNull())
        .groupBy("user_id", "group_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("access_ids"))
        .where(F.col("copies") > 1)
    )


MALL_TEAM_TYPE = "mall"


def mall_code_conflicts(s: Snapshot) -> DataFrame:
    malls = s.mall.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("malls"))
    teams = (
        s.group.where(F.col("code").isNotNull() & (F.col("type") == F.lit(MALL_TEAM_TYPE)))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("mall_teams"))
    )
    both = malls.join(teams, "code", "full")
    return both.select(
        "code",
        F.coalesce(F.col("malls"), F.lit(0)).cast("long").alias("malls"),
        F.coalesce(F.col("mall_teams"), F.lit(0)).cast("long").alias("mall_teams"),
    ).where(F.col("malls") != 1)


def label_value_profile(s: Snapshot) -> DataFrame:
    pairs = ", ".join(f"'{c}', {c}" for c in LEAD_CODE_COLUMNS)
    long = s.lead.selectExpr(f"stack({len(LEAD_CODE_COLUMNS)}, {pairs}) AS (column_name, value)")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    display = recode_column("value")
    return counts.select(
        "column_name", "value", "rows", display.alias("display"),
        F.when(F.col("value").isNotNull(), display != F.col("value")).alias("recoded"),
    )


def unknown_team_tasks(s: Snapshot) -> DataFrame:
    tasks = s.deal_task.where(F.col("group_id").isNotNull())
    unknown = tasks.join(s.group.select(F.col("id").alias("g_id")), F.col("group_id") == F.col("g_id"), "left_anti")
    return unknown.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_distinct("deal_id").alias("deals"),
        F.max("created_at").alias("last_task_at"),
    )


def _job(audit):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return audit(load_snapshot(tune_session(spark), source_dir))

    run.__name__ = f"run_{audit.__name__}"
    run.__doc__ = audit.__doc__
    return run


run_duration_outliers = _job(duration_outliers)
run_late_comment_audit = _job(late_comment_audit)
run_duplicate_comment_audit = _job(duplicate_comment_audit)
run_membership_duplicates = _job(membership_duplicates)
run_mall_code_conflicts = _job(mall_code_conflicts)
run_label_value_profile = _job(label_value_profile)
run_unknown_team_tasks = _job(unknown_team_tasks)
