"""Validated full-refresh loads: refusal leaves old rows, reloads repeat,
ids are 1..N. The rows are made up for the test."""

import datetime as dt
import os

import pytest

from kpiforge.plans import hospital as H
from kpiforge.sources.files import csv_scan, csv_sink
from kpiforge.sources.tables import LoadRefused, constraint_violations, full_refresh_load

STAMP = dt.datetime(2027, 1, 9, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = ("period string, trust_code string, trust_name string, site_code string, ae_type string, "
          "total_attendances string, seen_within_4hrs string, emergency_admissions string")
GOOD = [("2024-01", "T00001", "Alpha", None, "Type 1", "100", "90", "10"),
        ("2024-01", "T00002", "Beta", "S1", "Type 3", "12.5", "12", "1"),
        ("2024-02", "T00001", "Alpha", None, "Type 1", "200", "150", "30")]


def cleaned(spark, rows):
    return H.clean_activity(spark.createDataFrame(rows, SCHEMA))


def test_load_numbers_rows_and_repeats(spark, scratch):
    root = os.path.join(scratch, "tables")
    assert full_refresh_load(cleaned(spark, GOOD), H.AE_TABLE, root, STAMP) == 3
    first = sorted(tuple(r) for r in spark.table(H.AE_TABLE.name).collect())
    assert sorted(r[0] for r in first) == [1, 2, 3]
    assert {r[7] for r in first} == {100, 13, 200}  # 12.5 rounds half away from zero
    full_refresh_load(cleaned(spark, GOOD), H.AE_TABLE, root, STAMP)
    assert sorted(tuple(r) for r in spark.table(H.AE_TABLE.name).collect()) == first


@pytest.mark.parametrize("bad,constraint", [
    (("2024-01", "T000000000001", "Long", None, "Type 1", "10", "9", "1"), "length:trust_code"),
    (("2024-01", "T00009", "Fast", None, "Type 1", "1", "100", "1"), "precision:compliance_rate_pct"),
    (("2024-01", "T00009", "X" * 251, None, "Type 1", "10", "9", "1"), "length:trust_name"),
])
def test_refused_load_keeps_previous_rows(spark, scratch, bad, constraint):
    root = os.path.join(scratch, "tables")
    full_refresh_load(cleaned(spark, GOOD), H.AE_TABLE, root, STAMP)
    before = sorted(tuple(r) for r in spark.table(H.AE_TABLE.name).collect())
    with pytest.raises(LoadRefused) as err:
        full_refresh_load(cleaned(spark, GOOD + [bad]), H.AE_TABLE, root, STAMP)
    assert constraint in err.value.violations
    assert sorted(tuple(r) for r in spark.table(H.AE_TABLE.name).collect()) == before
    found = {r.constraint_name for r in constraint_violations(cleaned(spark, GOOD + [bad]), H.AE_TABLE).collect()}
    assert constraint in found


def test_code_of_spaces_is_kept_as_empty(spark):
    rows = cleaned(spark, [("2024-01", "   ", "Blank", None, "Type 1", "10", "9", "1")]).collect()
    assert [r.trust_code for r in rows] == [""]


def test_missing_count_column_fails(spark):
    df = spark.createDataFrame([("2024-01", "T1", "A", "T", "10", "9")],
                               "period string, trust_code string, trust_name string, ae_type string, "
                               "total_attendances string, seen_within_4hrs string")
    with pytest.raises(ValueError, match="emergency_admissions"):
        H.clean_activity(df)


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up values with commas, quotes, outer spaces and an empty string.
    rows = [("a, b", 'say "hi"', "  padded ", ""), (None, "x", "y", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = os.path.join(scratch, "csv")
    csv_sink(df, path)
    back = csv_scan(spark, path, na_values=None).collect()
    got = sorted([tuple(r) for r in back], key=repr)
    assert ("a, b", 'say "hi"', "  padded ", "") in got
    assert (None, "x", "y", "z") in got or ("", "x", "y", "z") in got


def test_ids_do_not_depend_on_how_files_are_split(spark, scratch):
    """The number of cores changes between counting the rows and numbering them."""
    from kpiforge.sources.tables import commit_load, prepare_load

    # Made-up returns in several files of several row groups each, which small splits divide.
    rows = [("2024-01", f"T{i:05d}", "Alpha", None, "Type 1", str(100 + i), "90", "10") for i in range(4000)]
    path = os.path.join(scratch, "cleaned")
    cleaned(spark, rows).repartition(3, "trust_code").write.option("parquet.block.size", 4096).parquet(path)
    changed = {"spark.sql.files.openCostInBytes": "1", "spark.sql.leafNodeDefaultParallelism": "2"}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        prepared = prepare_load(spark.read.parquet(path), H.AE_TABLE)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "12")
        assert commit_load(prepared, os.path.join(scratch, "tables"), STAMP) == len(rows)
    finally:
        for key in changed:
            spark.conf.unset(key)
    table = spark.table(H.AE_TABLE.name)
    assert sorted(r[0] for r in table.collect()) == list(range(1, len(rows) + 1))
    filtered = spark.read.parquet(path).where("total_attendances % 2 = 0")
    full_refresh_load(filtered, H.AE_TABLE, os.path.join(scratch, "tables"), STAMP)
    assert sorted(r[0] for r in spark.table(H.AE_TABLE.name).collect()) == list(range(1, len(rows) // 2 + 1))


def test_a_label_or_count_before_a_line_break_is_not_read(spark):
    from kpiforge.functions import numbers, periods

    assert not spark.sql("select 1 where '12\n' rlike :p", {"p": numbers.NUMERIC_TEXT}).count()
    assert not spark.sql("select 1 where '2023Q2\n' rlike :p", {"p": periods.QUARTER_LABEL}).count()


def test_mart_csv_export_reads_back_as_text(spark, sf001):
    from pyspark.sql import functions as F

    from kpiforge.plans import reports as R
    from kpiforge.session import dataset_workspace

    mart = R.export_mart_csv(spark, sf001)
    back = spark.read.options(header="true", escape='"', multiLine="true").csv(
        f"{dataset_workspace(spark, sf001)}/export/kpi_mart_csv")
    assert back.columns == mart.columns
    as_text = mart.select(*[F.col(c).cast("string").alias(c) for c in mart.columns])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, as_text.collect()), key=repr)


def test_refresh_twice_leaves_tables_unchanged(spark, sf001):
    from kpiforge.plans import pipeline as P

    def snapshot():
        return (sorted(map(tuple, spark.table(H.AE_TABLE.name).drop("loaded_at").collect()), key=repr),
                sorted(map(tuple, spark.table(H.BED_TABLE.name).drop("loaded_at").collect()), key=repr))

    P.refresh_feeds(spark, sf001, loaded_at=STAMP)
    first = snapshot()
    P.refresh_feeds(spark, sf001, loaded_at=STAMP)
    assert snapshot() == first
