"""Sources, sinks and sink-side transforms: round trips, overwrite, catalog DDL and releases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leasefunnel.operators.relational import surrogate_id
from leasefunnel.plans import transforms, transforms_sql
from leasefunnel.schemas import SOURCE_SCHEMAS
from leasefunnel.sources import catalog, csv
from leasefunnel.sources.snapshot import MissingColumnError, conform_source, snapshot_summary, stage_snapshot
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "job,statement",
    [
        (transforms.run_conform_schema, transforms_sql.TASK_SLICE),
        (transforms.run_surrogate_id, transforms_sql.COMMENT_ROW_NUMBERS),
        (transforms.run_normalize_nulls, transforms_sql.COMMENTS_WITHOUT_PLACEHOLDERS),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transform_matches_sql(spark, data_root, folder, job, statement):
    source = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, source), statement, source)


def test_surrogate_id_is_dense_for_any_partitioning(spark):
    rows = [(i % 7 if i % 5 else None, i) for i in range(500)] + [(3, 10_000)] * 3
    df = spark.createDataFrame(rows, "k long, v long")
    for parts in (1, 5, 13):
        numbered = surrogate_id(df.repartition(parts), ["k", "v"], partitions=4).collect()
        ids = sorted(r["id"] for r in numbered)
        assert ids == list(range(1, len(rows) + 1))
        by_id = [(r["k"], r["v"]) for r in sorted(numbered, key=lambda r: r["id"])]
        expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
        assert by_id == expected


def test_surrogate_id_splits_a_hot_first_key(spark):
    from leasefunnel.operators.relational import ranged_positions

    # A third of the rows share one first key.
    rows = [(1, i) for i in range(3000)] + [(i % 50 + 2, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k long, v long")
    positions = ranged_positions(df, ["k", "v"], partitions=8)
    assert positions.where("k = 1").select("_pid").distinct().count() > 1
    numbered = surrogate_id(df, ["k", "v"], partitions=8)
    by_id = [(r["k"], r["v"]) for r in numbered.orderBy("id").collect()]
    assert by_id == sorted(rows)
    assert [r["id"] for r in numbered.orderBy("id").select("id").collect()] == list(range(1, len(rows) + 1))


def test_snapshot_rejects_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "id long, lead_id long")
    with pytest.raises(MissingColumnError):
        conform_source(df, "deal")


def test_stage_snapshot_keeps_rows(spark, odd, tmp_path):
    staged = stage_snapshot(spark, odd, str(tmp_path / "stage"))
    assert_matches_sql(snapshot_summary(spark, staged), transforms_sql.SNAPSHOT_SUMMARY, odd)


def test_scan_csv_round_trip_and_tokens(spark, tmp_path):
    schema = SOURCE_SCHEMAS["deal_comment"]
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    # Made-up comment rows for the test, with awkward text.
    rows = [
        (1, 10, None, 5, 'say "hi", then\nleave', "note", None, ts),
        (2, 10, 7, None, "NaN", "N/A", "LOI-1", ts),
        (3, None, 7, 1, " ", "NaT", "OK", ts),
        (4, 11, 8, 2, "สวัสดี 🙂", "win", "", ts),
    ]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "comments_csv")
    csv.write_csv(df, path)
    back = {r["id"]: r for r in csv.scan_csv(spark, path, schema).collect()}
    assert back[1]["text"] == 'say "hi", then\nleave' and back[1]["deal_task_id"] is None
    assert back[2]["text"] is None and back[2]["status"] is None and back[2]["user_id"] is None
    assert back[3]["text"] == " " and back[3]["status"] == "NaT" and back[3]["deal_id"] is None
    assert back[4]["text"] == "สวัสดี 🙂" and back[4]["loi_reference"] is None
    assert back[1]["created_at"] == ts


def test_csv_without_line_ends_in_fields_is_split_over_tasks(spark, tmp_path):
    # Made-up rows for the test: quotes, commas and blanks, but no line ends.
    rows = spark.range(20_000).select("id", F.concat(F.lit(' "x", '), F.col("id").cast("string")).alias("note"))
    path = str(tmp_path / "flat_csv")
    csv.write_csv(rows.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = csv.scan_csv(spark, path, rows.schema)
        assert back.rdd.getNumPartitions() > 2
        assert back.exceptAll(rows).isEmpty() and back.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_line_ends_in_fields_is_split_over_tasks(spark, tmp_path, line_end):
    # Made-up rows for the test: line ends, quotes and commas, blank lines, and one text longer than a part of the file.
    texts = ['one\n"two",\n\nthree', "plain", "", '"', "\n", 'a\r\n"\n"', "x,\n" * 60_000, "end\n"]
    rows = [(i, texts[6] if i == 700 else texts[i % 8 if i % 8 != 6 else 0]) for i in range(6000)]
    records = ["id,note"] + [f'{i},"{t.replace(chr(34), chr(34) * 2)}"' for i, t in rows]
    folder = tmp_path / "long_csv"
    folder.mkdir()
    for name in ("a.csv", "b.csv"):
        (folder / name).write_bytes((line_end.join(records) + line_end).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        text = csv.read_csv_text(spark, str(folder))
        assert not any(f.endswith(".csv") for f in text.inputFiles())
        assert sorted((int(r["id"]), r["note"] or "") for r in text.collect()) == sorted(rows * 2)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_with_quotes_inside_unquoted_fields(spark, tmp_path):
    path = tmp_path / "inches.csv"
    path.write_text('id,size,note\n1,5" pipe,"a\nb"\n2,7,c\n')
    assert sorted(tuple(r) for r in csv.read_csv_text(spark, str(path)).collect()) == [("1", '5" pipe', "a\nb"), ("2", "7", "c")]
