"""Typed catalog tables: definitions, validated full-refresh loads, views,
stored tables and a clustered layout.

A table is described once by a :class:`TableSpec`; the same spec creates the
table, conforms a DataFrame to it and lists the constraints a load must not
break. Parquet tables do not enforce CHECK or NOT NULL themselves, so the
load validates with one aggregate before replacing any row.

New rows go to a folder of their own (:mod:`kpiforge.sources.versions`). The
table is pointed there once they are stored and counted, so a failed load
leaves its rows as they were and frames read earlier stay valid.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import materialize
from kpiforge.sources.versions import CountMismatch, current_version, make_current, write_version


class LoadRefused(RuntimeError):
    """Raised when rows break a table's constraints; nothing was written."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{k}={v}" for k, v in sorted(violations.items()))
        super().__init__(f"load of {table} refused: {detail}")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    sql_type: str
    not_null: bool = False
    max_length: int | None = None
    kind: str | None = None  # "count" (rounded, >= 0), "rate" (must fit the decimal), "key"
    comment: str = ""

    @property
    def spark_type(self) -> str:
        return "string" if self.max_length is not None else self.sql_type.lower()


@dataclass(frozen=True)
class TableSpec:
    name: str  # "namespace.table"
    columns: tuple[ColumnSpec, ...]
    comment: str = ""
    generated: tuple[str, ...] = field(default=("id", "loaded_at"))

    @property
    def namespace(self) -> str:
        return self.name.split(".")[0]

    @property
    def table(self) -> str:
        return self.name.split(".")[1]

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)

    def ddl(self) -> str:
        parts = []
        for c in self.columns:
            text = f"{c.name} {c.sql_type}"
            if c.not_null:
                text += " NOT NULL"
            if c.comment:
                text += " COMMENT '" + c.comment.replace("'", "\\'") + "'"
            parts.append(text)
        return ",\n  ".join(parts)


def table_location(root: str, spec: TableSpec) -> str:
    """Where the versions of a table live under ``root``."""
    return f"{root}/{spec.namespace}/{spec.table}"


def create_tables(spark: SparkSession, specs: list[TableSpec], root: str,
                  namespaces: tuple[str, ...] = ()) -> None:
    """Create the namespaces and tables if absent. A table that has been loaded
    under ``root`` before, in another session, is created with its rows."""
    for ns in sorted({s.namespace for s in specs} | set(namespaces)):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{root}/{ns}.db'")
    for spec in specs:
        comment = spec.comment.replace("'", "\\'")
        location = table_location(root, spec)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {spec.name} (\n  {spec.ddl()}\n) USING parquet "
            f"LOCATION '{current_version(spark, location) or location + '/empty'}' COMMENT '{comment}'"
        )


def use_version(spark: SparkSession, name: str, path: str) -> None:
    """Point a table at a stored version of its rows; readers see either the old or the new ones."""
    make_current(spark, path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def stored_version(spark: SparkSession, name: str) -> str | None:
    """Where a table's current rows are stored; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def table_scan(spark: SparkSession, name: str, jdbc: dict | None = None) -> DataFrame:
    """Read a catalog table or view, or a table over JDBC when options are given."""
    if jdbc:
        return spark.read.format("jdbc").options(**jdbc).option("dbtable", name).load()
    return spark.table(name)


def _rounded_count(c: Column) -> Column:
    # Half away from zero, as a database rounds a fractional value into INTEGER.
    return F.round(c, 0)


def _refuse_unknown(df: DataFrame, spec: TableSpec) -> None:
    known = {c.name for c in spec.columns}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise ValueError(f"{spec.name}: unknown columns {unknown}")


def conform_schema(df: DataFrame, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Match columns by name and cast them to the table's types, in table order.
    Absent nullable columns become NULL; unknown columns fail when ``strict``.
    Counts are rounded before the cast so 12.6 stores as 13, not 12."""
    if strict:
        _refuse_unknown(df, spec)
    out = []
    for c in spec.columns:
        if c.name in df.columns:
            value = F.col(c.name)
            if c.kind == "count":
                value = _rounded_count(value)
            out.append(value.cast(c.spark_type).alias(c.name))
        elif not c.not_null:
            out.append(F.lit(None).cast(c.spark_type).alias(c.name))
        else:
            raise ValueError(f"{spec.name}: required column {c.name} is missing")
    return df.select(*out)


def constraint_checks(spec: TableSpec, present: list[str]) -> dict[str, Column]:
    """Named row-level predicates that are true when a row breaks a constraint.
    Evaluated on values before the cast, so an overflowing rate is counted
    rather than raising."""
    checks: dict[str, Column] = {}
    for c in spec.columns:
        if c.name in spec.generated:
            continue
        col = F.col(c.name) if c.name in present else F.lit(None)
        if c.not_null:
            checks[f"not_null:{c.name}"] = col.isNull()
        if c.max_length is not None:
            checks[f"length:{c.name}"] = F.coalesce(F.length(col) > c.max_length, F.lit(False))
        if c.kind == "count":
            rounded = _rounded_count(col)
            checks[f"non_negative:{c.name}"] = F.coalesce(rounded < 0, F.lit(False))
            checks[f"int_range:{c.name}"] = rounded.isNotNull() & rounded.try_cast("int").isNull()
        if c.kind == "rate":
            checks[f"precision:{c.name}"] = col.isNotNull() & col.try_cast(c.sql_type.lower()).isNull()
    return checks


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per constraint with at least one violating row:
    (table_name, constraint_name, violations). One pass over ``df``."""
    checks = constraint_checks(spec, df.columns)
    counts = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, pred in enumerate(checks.values())])
    stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
    return (
        counts.selectExpr(f"stack({len(checks)}, {stack}) AS (constraint_name, violations)")
        .where("violations > 0")
        .select(F.lit(spec.name).alias("table_name"), "constraint_name",
                F.col("violations").cast("bigint").alias("violations"))
    )


@dataclass
class PreparedLoad:
    """A validated load, ready to replace a table's rows."""

    spec: TableSpec
    placed: DataFrame
    rows: int
    violations: dict[str, int]
    offsets: DataFrame


def _with_places(df: DataFrame, names: list[str]) -> DataFrame | None:
    """``df`` with each row's file and position in it; None unless it is read from files."""
    try:
        return df.select(*names, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    except AnalysisException:
        return None


def prepare_load(df: DataFrame, spec: TableSpec) -> PreparedLoad:
    """One grouped aggregate over ``df`` yields the row count, the number of
    rows breaking each constraint, and the offsets the surrogate key needs.

    Rows are numbered by their place in stored files, so ids don't depend on
    how a scan is split or how many executors take part. Input that isn't
    stored as whole files yet is written first. Columns that the table doesn't
    have are an error; nullable ones that ``df`` lacks become NULL."""
    spark = df.sparkSession
    _refuse_unknown(df, spec)
    names = [c.name for c in spec.columns if c.name in df.columns and c.name not in spec.generated]
    checks = constraint_checks(spec, df.columns)
    counts = [F.count_if(pred).alias(f"c{i}") for i, pred in enumerate(checks.values())]

    def per_file(placed: DataFrame) -> DataFrame:
        sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_size"), F.max("_pos").alias("_last"), *counts)
        return materialize(sizes, spark, "load-files")

    placed = _with_places(df, names)
    files = per_file(placed) if placed is not None else None
    if files is None or files.where("_last + 1 <> _size").limit(1).count():
        placed = _with_places(materialize(df.select(*names).sortWithinPartitions(*names), spark, "load-input"), names)
        files = per_file(placed)
    totals = files.agg(F.sum("_size").alias("rows"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(checks))]).first()
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    violations = {name: int(totals[f"c{i}"] or 0) for i, name in enumerate(checks)}
    return PreparedLoad(spec, placed, int(totals["rows"] or 0), {k: v for k, v in violations.items() if v}, offsets)


def _numbered_load(prepared: PreparedLoad) -> DataFrame:
    numbered = prepared.placed.join(prepared.offsets, "_file").withColumn("id", F.col("_offset") + F.col("_pos") + 1)
    return numbered.drop("_file", "_pos", "_offset")


def store_load(prepared: PreparedLoad, root: str, loaded_at: dt.datetime | None = None) -> str:
    """Number, stamp and store a prepared load (raises if it broke a constraint)
    and return its version, which the table doesn't use yet."""
    if prepared.violations:
        raise LoadRefused(prepared.spec.name, prepared.violations)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    numbered = _numbered_load(prepared)
    conformed = conform_schema(numbered.withColumn("loaded_at", F.lit(stamp).cast("timestamp")), prepared.spec)
    return write_version(conformed, table_location(root, prepared.spec), prepared.rows)


def commit_load(prepared: PreparedLoad, root: str, loaded_at: dt.datetime | None = None) -> int:
    """Store a prepared load and replace the table's rows by it; returns their number."""
    spark = prepared.placed.sparkSession
    version = store_load(prepared, root, loaded_at)
    create_tables(spark, [prepared.spec], root)
    use_version(spark, prepared.spec.name, version)
    return prepared.rows


def jdbc_full_refresh(df: DataFrame, spec: TableSpec, jdbc: dict, loaded_at: dt.datetime | None = None,
                      batch_size: int = 500) -> int:
    """Full refresh of a table in an external database over JDBC: validate,
    then truncate and insert (the table's definition, keys and grants stay),
    ``batch_size`` rows per insert statement. ``jdbc`` holds ``url`` and any
    driver options; the table name is ``spec.name``."""
    prepared = prepare_load(df, spec)
    if prepared.violations:
        raise LoadRefused(spec.name, prepared.violations)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    numbered = _numbered_load(prepared)
    conformed = conform_schema(numbered.withColumn("loaded_at", F.lit(stamp).cast("timestamp")), spec)
    (conformed.write.format("jdbc").options(**jdbc).option("dbtable", spec.name)
     .option("truncate", "true").option("batchsize", batch_size).mode("overwrite").save())
    return prepared.rows


def full_refresh_load(df: DataFrame, spec: TableSpec, root: str,
                      loaded_at: dt.datetime | None = None) -> int:
    """Replace every row of ``spec``'s table with ``df`` and return the count.

    Validates first and raises :class:`LoadRefused` without touching the
    table when any row breaks a constraint. Then numbers the rows, stamps
    them with ``loaded_at``, stores and counts them, and points the table at
    them, keeping its definition.
    """
    return commit_load(prepare_load(df, spec), root, loaded_at)


def verify_load(spark: SparkSession, expected: dict[str, int]) -> DataFrame:
    """Count stored rows per table and compare with what was loaded; raises
    :class:`CountMismatch` on any difference. Returns
    (table_name, rows_loaded, rows_stored)."""
    stored = {name: spark.table(name).count() for name in expected}
    bad = {n: (expected[n], stored[n]) for n in expected if expected[n] != stored[n]}
    if bad:
        raise CountMismatch(f"stored counts differ from loaded counts: {bad}")
    rows = [(n, int(expected[n]), int(stored[n])) for n in expected]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_stored bigint")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a (session) view and return it read through the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def catalog_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish a query in the catalog, where other sessions find it by name.

    The view runs the query each time it is read, so it shows the current rows
    of the tables below it. As with all tables, a session that has read one of
    them before keeps what it knows of its files until ``REFRESH TABLE``.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def materialize_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Rebuild a stored table from a query and return it read back.

    The table keeps its earlier rows until the new ones are stored. Only if the
    columns have changed is it defined anew.
    """
    spark = df.sparkSession
    ns, table = name.split(".")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{root}/{ns}.db'")
    path = write_version(df, f"{root}/{ns}/{table}")
    columns = [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] != columns:
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", df.schema)
    use_version(spark, name, path)
    return spark.table(name)


def keyed_layout(df: DataFrame, name: str, root: str, key: str, date: str,
                 files: int | None = None) -> DataFrame:
    """Store ``df`` clustered by ``key`` and ordered by ``date`` within it.

    Range partitioning on (key, date) keeps a key's rows together in
    consecutive files and sorted inside each, so Parquet min/max statistics
    let filters on the key skip most files. Unlike hash buckets on the key,
    a key holding a large share of the rows is split across several files by
    date instead of landing in one oversized bucket.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, F.col(key), F.col(date)).sortWithinPartitions(key, date)
    return materialize_table(laid, name, root)
