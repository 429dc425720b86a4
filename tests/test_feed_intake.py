"""The gated intake of site-level files, CSV feeds of differing layout, and reports over revisions.
All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from kpiforge.operators.revisions import changes_by_slot, totals_as_known
from kpiforge.sources.files import csv_export, csv_feed, csv_sink
from kpiforge.streaming.intake import held_files, run_site_intake

SITE = "period string, trust_code string, trust_name string, site_code string, ae_type string, " \
       "total_attendances string, seen_within_4hrs string, emergency_admissions string, submission_id bigint, line_no int"


def land(spark, folder, submission, lines, first_line=2):
    """``lines`` of one file: (period, site, attendances)."""
    rows = [(period, "T00001", "Alpha", site, "Type 1", total, "1", "1", submission, first_line + i) for i, (period, site, total) in enumerate(lines)]
    spark.createDataFrame(rows, SITE).coalesce(1).write.parquet(os.path.join(folder, f"f{submission}-{first_line}"))


def manifest(spark, *files):
    """Files as (submission, declared rows), which landed on days one after another."""
    rows = [(s, f"f{s}.csv", f"2024-06-{i + 1:02d} 08:00:00", n) for i, (s, n) in enumerate(files)]
    return spark.createDataFrame(rows, "submission_id bigint, file_name string, t string, declared_rows bigint") \
        .select("submission_id", "file_name", F.to_timestamp("t").alias("landed_at"), "declared_rows")


def totals(df):
    return {(r.site_code, str(r.period_date)[:7]): r.total_attendances for r in df.collect()}


def test_faulty_site_files_wait_until_they_are_sent_again(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    files = manifest(spark, (1, 2), (2, 3), (3, 1), (4, None), (5, 4), (6, 3), (7, 0), (8, 2))
    land(spark, landing, 1, [("2024-01", "S1", "10"), ("2024-01", "S2", "20")])
    land(spark, landing, 2, [("2024-01", "S1", "99"), ("2024-02", "S1", "30")])        # one of three rows is missing
    land(spark, landing, 3, [("Jan 2024", "S1", "98")])                                # unreadable
    land(spark, landing, 4, [("2024-01", "S2", "21")])                                 # declares nothing: a revision
    result = run_site_intake(spark, landing + "/*", files, root, rows_per_step=1)
    assert totals(result) == {("S1", "2024-01"): 10, ("S2", "2024-01"): 21}
    held = {r.submission_id: (r.reason, r.file_rows) for r in held_files(spark, files, root).collect()}
    assert held == {2: ("row_count", 2), 3: ("unreadable_period", 1), 5: ("row_count", 0), 6: ("row_count", 0), 8: ("row_count", 0)}
    land(spark, landing, 2, [("2024-03", "S1", "40")], first_line=4)                   # the rest of file 2
    land(spark, landing, 6, [("2024-01", "S1", "11")] * 3)                             # sent again, a line repeated
    result = run_site_intake(spark, landing + "/*", files, root, rows_per_step=1)
    expected = {("S1", "2024-01"): 11, ("S2", "2024-01"): 21, ("S1", "2024-02"): 30, ("S1", "2024-03"): 40}
    assert totals(result) == expected
    assert {r.submission_id for r in held_files(spark, files, root).collect()} == {3, 5, 8}
    assert totals(run_site_intake(spark, landing + "/*", files, root)) == expected


def test_csv_files_are_matched_by_header(spark, scratch):
    folder = os.path.join(scratch, "csv")
    text = 'a "b", ü\nc '
    csv_sink(spark.createDataFrame([("1", text, "x"), (None, "trust code", "y")], "a string, trust_code string, extra string"), f"{folder}/1")
    csv_sink(spark.createDataFrame([(text, "2"), ("", "3")], "` Trust  Code ` string, `A!` string"), f"{folder}/2")
    rows = csv_feed(spark, f"{folder}/*", ["trust_code", "a"]).collect()
    assert sorted(((r.trust_code or "", r.a or "") for r in rows)) == sorted([(text, "1"), ("trust code", ""), (text, "2"), ("", "3")])
    csv_sink(spark.createDataFrame([("1",)], "a string"), f"{folder}/3")
    with pytest.raises(Exception, match="no header line"):
        csv_feed(spark, f"{folder}/*", ["trust_code", "a"]).collect()


def test_exported_part_files_are_one_csv(spark, scratch):
    rows = [(i, None if i % 7 == 0 else f"name, {i}", i % 2 == 0) for i in range(500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        csv_export(spark.createDataFrame(rows, "n int, name string, even boolean"), f"{scratch}/csv", [F.desc("n")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(f for f in os.listdir(f"{scratch}/csv") if f.startswith("part-"))
    lines = "".join(open(f"{scratch}/csv/{part}", encoding="utf-8").read() for part in parts).splitlines()
    assert len(parts) > 1
    assert lines == ["n,name,even"] + [f"{n},{'' if name is None else chr(34) + name + chr(34)},{str(even).lower()}" for n, name, even in reversed(rows)]


def test_later_revisions_change_no_earlier_total(spark):
    # Key a is revised twice in slot 2, key b appears in slot 3; no revision belongs to slot 1.
    rows = [("a", 1, 0, "m", 10), ("a", 2, 2, "m", 12), ("a", 3, 2, "m", 7), ("b", 4, 3, "m", 5), ("c", 5, 1, "n", None)]
    table = spark.createDataFrame(rows, "key string, seq int, slot int, grp string, value int")
    history = lambda df: {(r.grp, r.slot): (r.n, r.value) for r in totals_as_known(
        changes_by_slot(df, ["key", "grp"], ["seq"], "slot", "grp", {"n": F.lit(1), "value": F.col("value")}), "grp", "slot", 4, ["n", "value"]).collect()}
    whole = history(table)
    assert whole == {("m", 0): (1, 10), ("m", 1): (1, 10), ("m", 2): (1, 7), ("m", 3): (2, 12), ("m", 4): (2, 12)} | {("n", s): (1, 0) for s in range(1, 5)}
    before = history(table.where("slot < 3"))
    assert all(whole[k] == v for k, v in before.items() if k[1] < 3)


def test_changes_for_every_selectable_month(spark):
    from kpiforge.operators.measures import mom_change_by_month

    rows = [("2024-01-01", 80.0), ("2024-02-01", 60.0), ("2024-02-01", 100.0), ("2024-04-01", None), ("2024-05-01", 50.0), ("2024-06-01", 0.0), ("2024-07-01", 9.0)]
    mart = spark.createDataFrame(rows, "m string, r double").selectExpr("CAST(m AS DATE) reporting_month", "CAST(r AS DECIMAL(6,2)) compliance_rate_pct")
    got = {r.reporting_month.month: (r.current_avg, r.previous_avg, r.pct_change) for r in mom_change_by_month(mart).collect()}
    assert got == {1: (80.0, None, None), 2: (80.0, 80.0, 0.0), 4: (None, None, None), 5: (50.0, None, None), 6: (0.0, 50.0, -100.0), 7: (9.0, 0.0, None)}
