"""File sources and sinks: CSV feeds as landed, Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.text import MISSING_TOKENS, null_if_missing

# Reading every field as text with these options keeps the file's values as
# written: no trimming, doubled quotes inside quoted fields, and no value
# turned into NULL by the reader itself (missing tokens are handled by
# `null_if_missing`, one rule for every source).
_CSV_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000never\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}

_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_scan(spark: SparkSession, path: str, na_values: tuple[str, ...] | None = MISSING_TOKENS) -> DataFrame:
    """Read a CSV with a header, every column as text; fields equal to a
    missing-value token become NULL (pass ``na_values=None`` to keep them)."""
    df = spark.read.options(**_CSV_READ).csv(path)
    if na_values is None:
        return df
    return df.select(*[null_if_missing(df[c], na_values).alias(c) for c in df.columns])


def csv_feed(spark: SparkSession, path: str, columns: Sequence[str], width: int = 64) -> DataFrame:
    """Read ``columns`` as text from CSV files that differ in column order and header spelling.

    Every file under ``path`` is read once by position, of up to ``width``
    columns. Its header is the line whose cells, once normalised (lower case,
    outer white space off, inner white space to ``_``, other signs dropped), hold
    all the columns; it tells where each one stands in that file. A file without
    such a line is an error.
    """
    cells = [f"_c{i}" for i in range(width)]
    options = {**_CSV_READ, "header": "false", "mode": "PERMISSIVE"}
    rows = spark.read.options(**options).schema(", ".join(f"{c} string" for c in cells)).csv(path)
    rows = rows.select(F.array(*cells).alias("_cells"), F.col("_metadata.file_path").alias("_file"))

    def normalised(cell: Column) -> Column:
        trimmed = F.regexp_replace(F.lower(cell), r"^\s+|\s+$", "")
        return F.regexp_replace(F.regexp_replace(trimmed, r"\s+", "_"), "[^a-z0-9_]", "")

    names = F.transform("_cells", normalised)
    # Few lines hold the letters of the first column's name; only those are looked at cell by cell.
    letters = F.lower(F.concat_ws("", "_cells")).rlike("[^a-z0-9]*".join(columns[0].replace("_", "")))
    is_header = F.coalesce(F.when(letters, F.forall(F.array(*map(F.lit, columns)), lambda c: F.array_contains(names, c))), F.lit(False))
    headers = rows.where(is_header).groupBy("_file").agg(F.min(names).alias("_names"))
    places = headers.select("_file", *[F.array_position("_names", F.lit(c)).cast("int").alias(f"_at_{c}") for c in columns])
    lines = rows.where(~is_header).join(places, "_file", "left")
    missing = F.raise_error(F.concat(F.lit("no header line in "), "_file")).cast("int")
    return lines.select(*[F.get("_cells", F.coalesce(f"_at_{c}", missing) - 1).alias(c) for c in columns])


def csv_export(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Overwrite a folder of part files that, one after another, are one CSV in
    the given order with one header line.

    All values are written as text, which they become after they are sorted. The
    header is the first line of the sorted output, so no single task has to
    write the file."""
    header = df.sparkSession.range(1).select(F.lit(0).alias("_line"))
    ordered = df.withColumn("_line", F.lit(1)).unionByName(header, allowMissingColumns=True).orderBy("_line", *order)
    text = [F.when(F.col("_line") == 0, F.lit(c)).otherwise(F.col(c).cast("string")).alias(c) for c in df.columns]
    ordered.select(*text).write.mode("overwrite").options(**{**_CSV_WRITE, "header": "false"}).csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a CSV output folder: a header line, NULL as an empty field,
    fields with commas, quotes or line breaks quoted with inner quotes doubled,
    outer spaces kept."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet dataset."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset."""
    return spark.read.parquet(path)
