"""Plan shape: no Python UDFs, no nested-loop or cartesian joins in the
mart, facts shuffled once, no unpartitioned window over fact rows, and
results that do not depend on the number of partitions."""

from pyspark.sql import DataFrameWriter
from kpiforge.plans import hospital as H
from kpiforge.plans import pipeline as P
from kpiforge.plans import reports as R
from kpiforge.sources.files import csv_export


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan(spark, sf001):
    stg_ae, stg_beds = P.staging(spark, sf001)
    text = plan_text(H.kpi_mart(stg_ae, stg_beds))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text


def test_report_plans_have_no_python_or_global_window(spark, sf001):
    for fn in (R.rolling_12m_compliance, R.trust_scorecard, R.top_trusts_by_attendances, R.consecutive_breach_runs,
               R.monthly_cards, R.mom_change_by_trust):
        text = plan_text(fn(spark, sf001))
        assert "EvalPython" not in text
        assert "SinglePartition" not in text, fn.__name__


def test_clean_reads_only_needed_columns(spark, sf001):
    df = H.clean_capacity(H.landed(spark, sf001, H.CAPACITY_SOURCE))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "submission_id" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_results_do_not_depend_on_partitions(spark, sf001):
    stg_ae, stg_beds = P.staging(spark, sf001)
    default = sorted(map(tuple, H.kpi_mart(stg_ae, stg_beds).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, H.kpi_mart(stg_ae.repartition(5), stg_beds.repartition(2)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert default == other


def test_mart_shuffles_facts_once_without_broadcast(spark, sf001):
    stg_ae, stg_beds = P.staging(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(H.kpi_mart(stg_ae, stg_beds))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The first child of the top join is the fact side: one exchange, keyed on
    # (trust_code, quarter), between the table scan and the join.
    fact_side = text.split(":- ", 1)[1].split("+- Sort", 1)[0] if ":- " in text else text
    assert "SortMergeJoin" in text and "BroadcastNestedLoopJoin" not in text
    assert fact_side.count("Exchange hashpartitioning(trust_code") == 1
    assert "_period" in fact_side.split("Exchange hashpartitioning(", 1)[1].split(")")[0]


def test_keyed_layout_clusters_trusts_and_orders_months(spark, sf001):
    from pyspark.sql import functions as F

    laid = R.keyed_feed_layout(spark, sf001)
    source = spark.table(H.AE_TABLE.name)
    assert sorted(map(tuple, laid.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)
    spans = (laid.withColumn("_file", F.input_file_name())
             .groupBy("_file")
             .agg(F.min(F.struct(F.col("trust_code"), F.col("period_date"))).alias("lo"),
                  F.max(F.struct(F.col("trust_code"), F.col("period_date"))).alias("hi"))
             .collect())
    spans = sorted(((tuple(r.lo), tuple(r.hi)) for r in spans), key=lambda s: (s[0][0] or "", s[0][1]))
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert (hi[0] or "", hi[1]) <= (lo[0] or "", lo[1])


def test_load_check_shuffles_only_lines_that_break_a_constraint(spark, sf001):
    text = plan_text(R.load_constraint_violations(spark, sf001))
    feeds = text.split("Scan parquet")[:-1]
    assert len(feeds) == 2
    for operators in feeds:
        assert "Exchange" in operators and operators.rfind("explode") > operators.rindex("Exchange")


def test_changed_mart_rows_are_counted_after_the_shuffle(spark, sf001):
    text = plan_text(R.mart_change_feed(spark, sf001))
    assert text.rindex("HashAggregate") < text.index("Exchange")


def test_repeated_lines_are_compared_after_the_shuffle(spark, sf001):
    text = plan_text(H.clean_activity(H.landed(spark, sf001, H.ACTIVITY_SOURCE)))
    assert text.rindex("HashAggregate") < text.index("Exchange")


def test_exported_rows_become_text_after_they_are_sorted(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(DataFrameWriter, "csv", lambda writer, path: plans.append(plan_text(writer._df)))
    csv_export(spark.createDataFrame([(1, "a")], "n int, name string"), f"{scratch}/csv", ["n"])
    assert plans[0].rindex("cast(n") < plans[0].index("Exchange rangepartitioning")
