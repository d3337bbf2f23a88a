"""Reading the landed ledger under its declared raw schema.

A landed file must have exactly the declared columns in the declared order; any
other layout fails before a single row is read, instead of shifting values into
the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.schemas import CSV_SCHEMA, LANDING_SCHEMA


class LayoutError(ValueError):
    """A file's columns differ from the declared schema."""


def check_layout(actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`LayoutError` unless names and types match exactly, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        raise LayoutError(
            f"layout differs from the declared schema: missing={missing} extra={extra} "
            f"got={got} want={want}"
        )


def read_landing_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Landed rows stored as Parquet, checked against the raw schema first.

    The check reads only the Parquet footers, then the rows are read under the
    declared schema, values untouched.
    """
    check_layout(spark.read.parquet(path).schema, LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


#: Stands for a quoted empty field while a file is read; no ledger text has it.
_EMPTY = "\x01empty\x01"
#: How landed CSV files are written and read: quotes are doubled, blanks and line breaks are kept, an
#: empty field is NULL and a quoted empty one an empty text.
_CSV = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: A CSV file with line breaks in its fields is read by one task, so large tables are written as many files.
FILE_ROWS = 100_000


def write_landing_csv(landing: DataFrame, path: str, by_source: bool = True) -> None:
    """Write the ledger texts as CSV, one file per ``source_file`` in a folder of that name.

    Without ``by_source`` the files are as Spark divides the rows, with ``FILE_ROWS`` rows at most.
    """
    options = {**_CSV, "emptyValue": '""'}
    if not by_source:
        landing.select(*CSV_SCHEMA.fieldNames()).write.options(**options, maxRecordsPerFile=FILE_ROWS).csv(path)
        return
    rows = landing.select(*CSV_SCHEMA.fieldNames(), "source_file").repartition("source_file")
    rows.write.options(**options).partitionBy("source_file").csv(path)


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files with a header, every field read as text.

    Folders named ``source_file=...`` add that column.  A header that differs from the
    declared names in any way, letter case included, fails the read.
    """
    found = spark.read.text(path)
    header = ",".join(CSV_SCHEMA.fieldNames())
    # Spark compares headers with the schema, but takes other letter case for equal.
    # Only a file's first line counts: a data row may hold any text.
    lines = found.select("value", "_metadata.file_path", F.monotonically_increasing_id().alias("at"))
    alike = lines.where(F.lower("value") == header.lower()).groupBy("file_path").agg(F.min_by("value", "at").alias("first"))
    if not alike.where(F.col("first") != header).isEmpty():
        raise LayoutError(f"a header under {path} differs in letter case from {header}")
    schema = CSV_SCHEMA
    if "source_file" in found.columns:
        schema = T.StructType([*CSV_SCHEMA.fields, T.StructField("source_file", T.StringType())])
    # Spark reads an empty text as NULL, so a quoted empty field comes in as a mark and is put right here.
    rows = spark.read.schema(schema).options(
        **_CSV, emptyValue=_EMPTY, enforceSchema=False, mode="FAILFAST", multiLine=True
    ).csv(path)
    texts = {c: F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)) for c in CSV_SCHEMA.fieldNames()}
    return rows.withColumns(texts)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV read the exploratory way, letting Spark guess column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
