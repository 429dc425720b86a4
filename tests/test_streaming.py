"""Streaming jobs on landing folders built here: resume after a stop, refuse
a bad file, merge order independence. The rows are made up for the test."""

import os
from pathlib import Path

import pyspark.sql.functions as F
import pytest

from kpiforge.plans import hospital as H
from kpiforge.session import materialize
from kpiforge.streaming import ingest
from kpiforge.streaming.ingest import ACTIVITY, run_incremental
from kpiforge.streaming.totals import monthly_totals
from kpiforge.streaming.upsert import ACTIVITY_CURRENT, ACTIVITY_KEY, cleaned_activity_lines, latest_by_key

COLS = "period string, trust_code string, trust_name string, site_code string, ae_type string, " \
       "total_attendances string, seen_within_4hrs string, emergency_admissions string, " \
       "submission_id bigint, line_no int"

FILES = {
    1: [("2024-01", "T00001", "Alpha", None, "Type 1", "100", "90", "10"),
        ("2024-01", "T00001", "Alpha", None, "Type 1", "100", "90", "10"),   # repeated line
        ("2024-01", "NA", "Nobody", None, "Type 1", "5", "5", "1")],
    2: [("2024-02", " t00001 ", "Alpha ", None, "type 1", "120", "100", "20"),
        ("2024-02", "T00002", "Beta", "S1", "Type 3", "-4", "1", "1")],
    3: [("2024-01", "T00001", "Alpha", None, "Type 1", "100", "90", "10"),   # repeat of file 1
        ("2024-03", "T00002", "Beta", None, "Type 1", "50", "oops", "N/A")],
    4: [("2024-13", "T00003", "Gamma", None, "Type 1", "10", "9", "1"),      # unreadable month
        ("2024-03", "T00003", "Gamma", None, "Type 1", "10", "9", "1")],
    5: [("2024-03", "T00002", "Beta", None, "Type 1", "60", "59", "5")],
}


def land(spark, folder, sid):
    rows = [(*r, sid, i + 2) for i, r in enumerate(FILES[sid])]
    spark.createDataFrame(rows, COLS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"f{sid}"))


def landed_union(spark, folder, sids):
    return spark.read.parquet(*[os.path.join(folder, f"f{s}") for s in sids])


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "state")
    for sid in (1, 2):
        land(spark, landing, sid)
    run_incremental(spark, landing + "/*", ACTIVITY, root, max_files_per_trigger=1)
    for sid in (3, 4, 5):
        land(spark, landing, sid)
    cleaner = run_incremental(spark, landing + "/*", ACTIVITY, root, max_files_per_trigger=1)
    run_incremental(spark, landing + "/*", ACTIVITY, root, max_files_per_trigger=1)  # nothing new
    expected = H.clean_activity(landed_union(spark, landing, [1, 2, 3, 5]))
    assert rows_of(cleaner.result(spark)) == rows_of(expected.select(*H.ACTIVITY_CLEAN))
    refused = spark.read.parquet(os.path.join(root, "refused")).select("submission_id").collect()
    assert [r.submission_id for r in refused] == [4]


def test_batch_clean_fails_on_an_unreadable_month(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, 4)
    with pytest.raises(Exception, match="unparsable period"):
        H.run_clean_activity(spark, landed_union(spark, landing, [4]), os.path.join(scratch, "out"), profile=False)


def test_upsert_is_order_independent_and_idempotent(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for sid in FILES:
        land(spark, landing, sid)
    files = spark.createDataFrame([(sid, f"2024-0{sid}-15 00:00:00") for sid in FILES], "submission_id bigint, t string") \
        .select("submission_id", F.to_timestamp("t").alias("landed_at"))
    lines = cleaned_activity_lines(landed_union(spark, landing, list(FILES)), files)
    whole = rows_of(latest_by_key(lines, ACTIVITY_KEY, ACTIVITY_CURRENT).select(*ACTIVITY_CURRENT))
    staged = None
    for sid in (5, 3, 1, 4, 2, 3):  # any order, one file twice
        batch = cleaned_activity_lines(landed_union(spark, landing, [sid]), files).select(*ACTIVITY_CURRENT, "line_no")
        merged = batch if staged is None else staged.unionByName(batch)
        staged = latest_by_key(merged, ACTIVITY_KEY, ACTIVITY_CURRENT)
    assert rows_of(staged.select(*ACTIVITY_CURRENT)) == whole


def test_monthly_totals_split_late_rows(spark):
    lines = spark.createDataFrame(
        [("2024-01-01", 100.0, "2024-02-10 00:00:00"), ("2024-01-01", 50.0, "2024-05-01 00:00:01"),
         ("2024-01-01", 7.0, "2024-04-30 23:59:59")],
        "d string, total_attendances double, t string",
    ).select(F.to_date("d").alias("period_date"), "total_attendances", F.to_timestamp("t").alias("landed_at"))
    row = monthly_totals(lines).first()
    assert (row.attendances, row.returns, row.late_rows) == (107.0, 2, 1)


BEDS = "quarter string, trust_code string, trust_name string, beds_available string, beds_occupied string, " \
       "submission_id bigint, line_no int"
BED_FILES = {
    11: [("2024Q1", "T00001", "Alpha", "100", "90"), ("2023Q4", "T00002", "Beta", "200", "150")],
    12: [("2024Q2", "T00002", "Beta", "300", "299")],   # becomes Beta's newest snapshot
}


def test_streaming_mart_restates_fallbacks(spark, scratch):
    from kpiforge.streaming.mart import run_streaming_mart

    act, beds, root = (os.path.join(scratch, d) for d in ("act", "beds", "state"))
    for sid in (1, 2, 3):
        land(spark, act, sid)
    spark.createDataFrame([(*r, 11, i + 2) for i, r in enumerate(BED_FILES[11])], BEDS) \
        .write.mode("overwrite").parquet(os.path.join(beds, "f11"))
    run_streaming_mart(spark, act + "/*", beds + "/*", root)
    land(spark, act, 5)
    spark.createDataFrame([(*r, 12, i + 2) for i, r in enumerate(BED_FILES[12])], BEDS) \
        .write.mode("overwrite").parquet(os.path.join(beds, "f12"))
    got = run_streaming_mart(spark, act + "/*", beds + "/*", root)
    all_act = H.clean_activity(landed_union(spark, act, [1, 2, 3, 5]))
    all_beds = H.clean_capacity(spark.read.parquet(os.path.join(beds, "f11"), os.path.join(beds, "f12")))
    expected = H.kpi_mart(*H.staged_from_cleaned(all_act, all_beds))
    assert rows_of(got) == rows_of(expected)
    beta = got.where("trust_code = 'T00002'").select("beds_available").distinct().collect()
    assert [r.beds_available for r in beta] == [300]


def test_upsert_stream_versions_are_read_consistently(spark, scratch):
    from kpiforge.streaming.upsert import read_current, run_upsert

    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    files = spark.createDataFrame([(sid, f"2024-0{sid}-15 00:00:00") for sid in FILES], "submission_id bigint, t string") \
        .select("submission_id", F.to_timestamp("t").alias("landed_at"))
    for sid in (1, 2):
        land(spark, landing, sid)
    run_upsert(spark, landing + "/*", files, root, "activity", max_files_per_trigger=1)
    for sid in (3, 4, 5):
        land(spark, landing, sid)
    got = run_upsert(spark, landing + "/*", files, root, "activity", max_files_per_trigger=1)
    lines = cleaned_activity_lines(landed_union(spark, landing, list(FILES)), files)
    assert rows_of(got) == rows_of(latest_by_key(lines, ACTIVITY_KEY, ACTIVITY_CURRENT).select(*ACTIVITY_CURRENT))
    # A version folder without a commit marker (a merge still being written) is not read.
    partial = os.path.join(root, "current", "v=999", "period_date=2024-01-01")
    spark.createDataFrame([("T99999",)], "trust_code string").write.parquet(partial)
    visible = read_current(spark, os.path.join(root, "current"), "period_date", ["trust_code"])
    assert "T99999" not in {r.trust_code for r in visible.collect()}


def land_together(spark, folder, sids):
    """One stored file that holds several landings."""
    rows = [(*r, sid, i + 2) for sid in sids for i, r in enumerate(FILES[sid])]
    spark.createDataFrame(rows, COLS).coalesce(1).write.parquet(folder)
    days = {5: 1, 3: 2, 1: 3, 4: 4, 2: 5}  # the order of landing isn't that of the ids
    return spark.createDataFrame([(sid, f"f{sid}.csv", f"2024-06-0{days[sid]} 09:30:00") for sid in sids], "submission_id bigint, file_name string, t string") \
        .select("submission_id", "file_name", F.to_timestamp("t").alias("landed_at"))


def test_a_stop_within_a_stored_file_resumes_at_the_next_landing(spark, scratch):
    from kpiforge.streaming.landings import handled_landings, run_landings

    landing, root = os.path.join(scratch, "landing", "all"), os.path.join(scratch, "state")
    files = land_together(spark, landing, list(FILES))
    taken = []

    def handle(rows, step):
        if len(taken) == 3 and not stopped:
            stopped.append(step)
            raise RuntimeError("stopped for the test")
        taken.append((sorted({r.submission_id for r in rows.collect()}), step, rows.first().file_rows))

    stopped = []
    with pytest.raises(Exception, match="stopped for the test"):
        run_landings(spark, landing, files, root, handle, rows_per_step=1)
    assert [ids for ids, _, _ in taken] == [[5], [3], [1]]
    run_landings(spark, landing, files, root, handle, rows_per_step=1)
    run_landings(spark, landing, files, root, handle, rows_per_step=1)
    assert [ids for ids, _, _ in taken] == [[5], [3], [1], [4], [2]]
    assert [n for _, _, n in taken] == [len(FILES[sid]) for sid in (5, 3, 1, 4, 2)]
    assert [step for _, step, _ in taken] == sorted(step for _, step, _ in taken)
    assert sorted(r.submission_id for r in handled_landings(spark, root).collect()) == sorted(FILES)


def test_ingest_stopped_within_a_stored_file_gives_the_same_rows(spark, scratch):
    landing, root = os.path.join(scratch, "landing", "all"), os.path.join(scratch, "state")
    files = land_together(spark, landing, list(FILES))
    steps = []

    def stop_once(rows, step):
        steps.append(step)
        if len(steps) == 2:
            raise RuntimeError("stopped for the test")

    with pytest.raises(Exception, match="stopped for the test"):
        run_incremental(spark, landing, ACTIVITY, root, on_commit=stop_once, files=files, rows_per_step=1)
    cleaner = run_incremental(spark, landing, ACTIVITY, root, files=files, rows_per_step=1)
    accepted = spark.read.parquet(landing).where("submission_id <> 4")
    assert rows_of(cleaner.result(spark)) == rows_of(H.clean_activity(accepted).select(*H.ACTIVITY_CLEAN))


def test_refusals_are_recorded_with_their_labels(spark, scratch):
    from kpiforge.streaming.ingest import REFUSED_COLUMNS, refused_files

    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    labels = ["2024-01", "Jan 2024", "n/a", "2024/02", "Jan 2024", "2024-13"]
    rows = [(label, None if i == 5 else "T00001", "Alpha", None, "Type 1", "10", "9", "1", 7, 9 - i) for i, label in enumerate(labels)]
    spark.createDataFrame(rows, COLS).write.parquet(landing)
    files = spark.createDataFrame([(7, "jan.csv")], "submission_id bigint, file_name string").withColumn("landed_at", F.lit("2024-02-01").cast("timestamp"))
    assert refused_files(spark, root).count() == 0
    run_incremental(spark, landing, ACTIVITY, root, files=files)
    run_incremental(spark, landing, ACTIVITY, root, files=files)
    (row,) = refused_files(spark, root).select(*REFUSED_COLUMNS).drop("landed_at").collect()
    # "n/a" is a missing label, and a line without a trust isn't read; "Jan 2024" on line 5 comes first.
    assert tuple(row) == (7, "jan.csv", 6, 3, 2, "Jan 2024")


def test_repeats_within_a_step_are_found_without_sorting_or_storing_digests(spark, scratch, monkeypatch):
    source, stored = os.path.join(scratch, "in"), []
    for sid in (1, 3):
        land(spark, source, sid)
    monkeypatch.setattr(ingest, "materialize", lambda df, *a: stored.append(df) or materialize(df, *a))
    cleaned = run_incremental(spark, os.path.join(source, "*"), ACTIVITY, os.path.join(scratch, "state")).result(spark)
    assert cleaned.count() == 2
    assert len(stored) == 1 and "_digest" not in stored[0].columns
    assert "SortAggregate" not in stored[0]._jdf.queryExecution().executedPlan().toString()


def test_digests_are_stored_in_little_more_than_half_their_text(spark, scratch):
    digests = spark.range(20_000).coalesce(1).select(ingest.row_digest(["id"]).alias("_digest"), F.lit(0).alias("batch_id"))
    ingest._write_batch(digests, scratch)
    assert sum(file.stat().st_size for file in Path(scratch).rglob("*.parquet")) < 20_000 * 40
