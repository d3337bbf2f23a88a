"""Reports and jobs over the landed ledger (``txn_landing``).

The landed table holds the eleven ledger texts exactly as read from the CSV
files, plus ``source_file`` and ``landed_at``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.parsing import is_known_type, standardize_type, step_to_datetime
from txnlake.jobs import sqltext as q
from txnlake.operators import activity, clean, landing_audit, profile, quality
from txnlake.operators.fraud import fraud_by_type as _fraud_by_type
from txnlake.plans.cleaning import clean_to_silver as _clean_to_silver
from txnlake.plans.modelling import build_star, read_star
from txnlake.schemas import LEDGER_COLUMNS, RENAMES, REQUIRED_COLUMNS, TEXT_COLUMNS
from txnlake.session import materialize, new_run_dir, read_table, table_path
from txnlake.sources.landing import read_landing_csv, read_landing_parquet, write_landing_csv
from txnlake.sources.sinks import write_parquet

log = logging.getLogger(__name__)

LANDING_ORDER = ["landed_at", "source_file", *LEDGER_COLUMNS]
TYPED_COLUMNS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                 "newbalanceDest", "isFraud", "isFlaggedFraud"]


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_landing")


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def read_landing_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows under the declared raw schema; any other layout fails the read."""
    return read_landing_parquet(spark, table_path(tables_dir, "txn_landing"))


READ_LANDING_CHECKED_SQL = "SELECT * FROM txn_landing"


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the landed ledger."""
    return profile.table_shape(_landing(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 13::INT AS columns FROM txn_landing"


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five landed rows in landing order (time, file, then every text)."""
    return profile.head_rows(_landing(spark, tables_dir), LANDING_ORDER, 5)


HEAD_ROWS_SQL = (
    "SELECT * FROM txn_landing ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in LANDING_ORDER)
    + " LIMIT 5"
)


def tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five (step, derived timestamp) pairs in time order."""
    pairs = _landing(spark, tables_dir).select(
        "step", step_to_datetime("step").alias("datetime")
    )
    return profile.tail_rows(pairs, ["datetime", "step"], 5)


TAIL_ROWS_SQL = f"""
SELECT step, datetime FROM (
  SELECT step, {q.step_datetime('step')} AS datetime FROM txn_landing
) ORDER BY datetime DESC NULLS LAST, step DESC NULLS LAST LIMIT 5
"""


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw text column: values present, distinct values, most frequent value and its count."""
    return profile.describe_text(_landing(spark, tables_dir), TEXT_COLUMNS)


DESCRIBE_CATEGORICAL_SQL = f"""
WITH v AS ({_union_sql([f"SELECT '{c}' AS column_name, {c} AS value FROM txn_landing" for c in TEXT_COLUMNS])}),
f AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM f),
s AS (SELECT column_name, sum(n)::BIGINT AS cnt, count(*)::BIGINT AS d FROM f GROUP BY 1),
t AS (SELECT column_name, value AS top, n::BIGINT AS freq FROM r WHERE rk = 1),
c AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in TEXT_COLUMNS)}) x(column_name))
SELECT c.column_name, coalesce(s.cnt, 0)::BIGINT AS count, coalesce(s.d, 0)::BIGINT AS distinct_values,
       t.top, t.freq
FROM c LEFT JOIN s USING (column_name) LEFT JOIN t USING (column_name)
"""


def max_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest type, sending and receiving code, in characters."""
    return profile.max_text_length(_landing(spark, tables_dir), TEXT_COLUMNS)


MAX_TEXT_LENGTH_SQL = _union_sql(
    [f"SELECT '{c}' AS column_name, max(length({c}))::INT AS max_length FROM txn_landing" for c in TEXT_COLUMNS]
)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per ledger column, over all rows and over distinct rows."""
    return profile.null_counts(_landing(spark, tables_dir), LEDGER_COLUMNS)


NULL_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT {q.LEDGER} FROM txn_landing)
""" + _union_sql([
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM txn_landing WHERE {c} IS NULL)::BIGINT AS nulls_raw, "
    f"(SELECT count(*) FROM d WHERE {c} IS NULL)::BIGINT AS nulls_distinct"
    for c in LEDGER_COLUMNS
])


def empty_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly-empty strings per ledger column."""
    return profile.empty_counts(_landing(spark, tables_dir), LEDGER_COLUMNS)


EMPTY_COUNTS_SQL = _union_sql([
    f"SELECT '{c}' AS column_name, count_if({c} = '')::BIGINT AS empty_values FROM txn_landing"
    for c in LEDGER_COLUMNS
])


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after removing repeats, by ledger content and by whole row."""
    return profile.duplicate_audit(_landing(spark, tables_dir), LEDGER_COLUMNS)


DUPLICATE_AUDIT_SQL = f"""
WITH n AS (SELECT count(*)::BIGINT AS rows FROM txn_landing),
l AS (SELECT count(*)::BIGINT AS d FROM (SELECT DISTINCT {q.LEDGER} FROM txn_landing)),
f AS (SELECT count(*)::BIGINT AS d FROM (SELECT DISTINCT * FROM txn_landing))
SELECT n.rows, l.d AS distinct_ledger_rows, f.d AS distinct_full_rows,
       n.rows - l.d AS ledger_duplicates, n.rows - f.d AS full_duplicates
FROM n, l, f
"""


def drop_missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with every required field present ("" counts as missing)."""
    return clean.drop_missing(_landing(spark, tables_dir), REQUIRED_COLUMNS)


DROP_MISSING_REQUIRED_SQL = f"SELECT * FROM txn_landing WHERE {q.complete()}"


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct combination of the eleven ledger texts."""
    return clean.drop_exact_duplicates(_landing(spark, tables_dir), LEDGER_COLUMNS)


DROP_EXACT_DUPLICATES_SQL = f"SELECT DISTINCT {q.LEDGER} FROM txn_landing"


def fill_unknown_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing type and account codes replaced by UNKNOWN."""
    return clean.fill_unknown(_landing(spark, tables_dir), TEXT_COLUMNS)


FILL_UNKNOWN_TEXT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'UNKNOWN') AS {c}" if c in TEXT_COLUMNS else c
    for c in LEDGER_COLUMNS + ["source_file", "landed_at"]
) + " FROM txn_landing"


def step_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour number replaced by the zone-free timestamp it stands for."""
    return clean.step_to_timestamp(_landing(spark, tables_dir))


STEP_TO_TIMESTAMP_SQL = "SELECT " + ", ".join(
    c for c in LEDGER_COLUMNS[1:] + ["source_file", "landed_at"]
) + f", {q.step_datetime('step')} AS datetime FROM txn_landing"


def cast_bronze_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text typed: exact money, boolean flags, hourly timestamp; bad values NULL."""
    landing = _landing(spark, tables_dir).select(*LEDGER_COLUMNS)
    return clean.cast_ledger_types(landing)


def _typed_select(rename: bool = False) -> str:
    out = []
    for c in LEDGER_COLUMNS[1:]:
        name = RENAMES.get(c, c) if rename else c
        if c in ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"):
            out.append(f"{q.money(c)} AS {name}")
        elif c in ("isFraud", "isFlaggedFraud"):
            out.append(f"{q.flag(c)} AS {name}")
        else:
            out.append(f"{c} AS {name}")
    out.append(f"{q.step_datetime('step')} AS datetime")
    return ", ".join(out)


CAST_BRONZE_TYPES_SQL = f"SELECT {_typed_select()} FROM txn_landing"


def rename_to_snake_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed columns under the model's snake_case names, values untouched."""
    return clean.rename_to_snake_case(_landing(spark, tables_dir))


def _renamed_select() -> str:
    cols = LEDGER_COLUMNS + ["source_file", "landed_at"]
    return ", ".join(f"{c} AS {RENAMES.get(c, c)}" for c in cols)


RENAME_TO_SNAKE_CASE_SQL = f"SELECT {_renamed_select()} FROM txn_landing"


def cleaning_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows complete, and distinct complete rows, in one grouped pass."""
    landing = _landing(spark, tables_dir)
    complete = clean.complete_condition(landing, REQUIRED_COLUMNS)
    groups = landing.groupBy(*LEDGER_COLUMNS).agg(
        F.count(F.lit(1)).alias("__n"), F.first(complete).alias("__complete")
    )
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("__complete"), F.col("__n"))), F.lit(0)).cast("bigint").alias("rows_complete"),
        F.count_if(F.col("__complete")).cast("bigint").alias("rows_distinct"),
    )


CLEANING_FUNNEL_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM txn_landing)::BIGINT AS rows_in,
       (SELECT count(*) FROM txn_landing WHERE {q.complete()})::BIGINT AS rows_complete,
       (SELECT count(*) FROM (SELECT DISTINCT {q.LEDGER} FROM txn_landing WHERE {q.complete()}))::BIGINT
         AS rows_distinct
"""


def standardize_type_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw type spelling, its standard name, whether that is a known type, and its rows."""
    freq = profile.value_frequency(_landing(spark, tables_dir), "type")
    return freq.select(
        F.col("type").alias("raw_type"),
        standardize_type("type").alias("transaction_type"),
        F.coalesce(is_known_type(standardize_type("type")), F.lit(False)).alias("is_known"),
        "rows",
    )


STANDARDIZE_TYPE_TEXT_SQL = f"""
SELECT type AS raw_type, {q.std_type('type')} AS transaction_type,
       coalesce({q.std_type('type')} IN ('CASH_IN','CASH_OUT','DEBIT','PAYMENT','TRANSFER'), false) AS is_known,
       count(*)::BIGINT AS rows
FROM txn_landing GROUP BY type
"""


def unparseable_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed raw column: present values and those that cannot be parsed."""
    return quality.unparseable_counts(_landing(spark, tables_dir))


def _bad_sql(c: str) -> str:
    if c == "step":
        return f"{q.whole(c)} IS NULL"
    if c in ("isFraud", "isFlaggedFraud"):
        return f"lower({q.trim(c)}) NOT IN ('0','1','true','false')"
    return f"NOT {q.is_decimal(c)}"


UNPARSEABLE_VALUE_COUNTS_SQL = _union_sql([
    f"SELECT '{c}' AS column_name, count_if({q.present(c)})::BIGINT AS present_values, "
    f"count_if({q.present(c)} AND {_bad_sql(c)})::BIGINT AS bad_values FROM txn_landing"
    for c in TYPED_COLUMNS
])


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest type (bigint, double or string) that holds every present value of each column."""
    return quality.infer_types(_landing(spark, tables_dir), LEDGER_COLUMNS)


INFER_COLUMN_TYPES_SQL = _union_sql([
    f"""SELECT '{c}' AS column_name, {i + 1}::INT AS position,
  CASE WHEN count_if({q.present(c)}) = 0 THEN 'string'
       WHEN count_if({q.present(c)} AND {q.whole(c)} IS NULL) = 0 THEN 'bigint'
       WHEN count_if({q.present(c)} AND NOT {q.is_decimal(c)}) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type
FROM txn_landing"""
    for i, c in enumerate(LEDGER_COLUMNS)
])


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that break a validation rule, with the rules they break.

    Quarantined and passing rows are written to separate tables; the report is
    the quarantine read back.
    """
    bad, good = quality.split_quarantine(_landing(spark, tables_dir))
    run = new_run_dir(spark, "quarantine")
    write_parquet(bad, f"{run}/quarantine")
    write_parquet(good, f"{run}/valid")
    return spark.read.parquet(f"{run}/quarantine")


def _reasons_sql() -> str:
    def has(c):
        return q.present(c)

    rules = {
        "bad_account": " OR ".join(
            f"({has(c)} AND NOT regexp_full_match({c}, '[CM][0-9]{{1,14}}'))" for c in ("nameOrig", "nameDest")),
        "bad_flag": " OR ".join(f"({has(c)} AND {c} NOT IN ('0','1'))" for c in ("isFraud", "isFlaggedFraud")),
        "bad_number": " OR ".join(
            f"({has(c)} AND NOT {q.is_decimal(c)})"
            for c in ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")),
        "bad_step": f"({has('step')} AND NOT coalesce(regexp_full_match({q.trim('step')}, '[0-9]+') "
                    f"AND TRY_CAST({q.trim('step')} AS BIGINT) BETWEEN 1 AND 744, false))",
        "bad_type": f"({has('type')} AND {q.std_type('type')} NOT IN ('CASH_IN','CASH_OUT','DEBIT','PAYMENT','TRANSFER'))",
        "missing_required": f"NOT ({q.complete()})",
    }
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(rules.items()))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {_reasons_sql()} AS reasons FROM txn_landing) WHERE len(reasons) > 0
"""


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked and passed rows for completeness, validity, uniqueness, consistency,
    accuracy and timeliness of the landed ledger."""
    return quality.quality_scorecard(_landing(spark, tables_dir))


def _scorecard_sql() -> str:
    def has(c):
        return q.present(c)

    step_ok = (f"coalesce(regexp_full_match({q.trim('step')}, '[0-9]+') AND "
               f"TRY_CAST({q.trim('step')} AS BIGINT) BETWEEN 1 AND 744, false)")
    valid = " AND ".join(
        [f"(NOT {has('step')} OR {step_ok})"]
        + [f"(NOT {has(c)} OR coalesce({q.is_decimal(c)}, false))"
           for c in ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")]
        + [f"(NOT {has(c)} OR {q.trim(c)} IN ('0','1'))" for c in ("isFraud", "isFlaggedFraud")]
        + [f"(NOT {has(c)} OR coalesce(regexp_full_match({q.trim(c)}, '[CM][0-9]{{1,14}}'), false))"
           for c in ("nameOrig", "nameDest")]
    )
    a, o, n = q.money("amount"), q.money("oldbalanceOrg"), q.money("newbalanceOrig")
    acc_checked = f"({a} IS NOT NULL AND {o} IS NOT NULL AND {n} IS NOT NULL)"
    expected = f"(CASE WHEN type = 'CASH_IN' THEN {o} + {a} ELSE greatest(0::DECIMAL(18,2), {o} - {a}) END)"
    hour = f"(epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') + {q.whole('step')} * 3600)"
    return f"""
WITH s AS (
  SELECT count(*) AS all_rows,
         count_if({q.complete()}) AS complete,
         count_if({valid}) AS valid,
         count_if(type IS NOT NULL) AS typed,
         count_if(type IN ('CASH_IN','CASH_OUT','DEBIT','PAYMENT','TRANSFER')) AS consistent,
         count_if({acc_checked}) AS acc_checked,
         count_if({acc_checked} AND {n} = {expected}) AS accurate,
         count_if({hour} IS NOT NULL) AS timed,
         count_if({hour} IS NOT NULL AND epoch(landed_at) <= {hour} + 7200) AS timely
  FROM txn_landing),
u AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT {q.LEDGER} FROM txn_landing)),
r AS (
  SELECT 'completeness' AS aspect, all_rows AS checked, complete AS passed FROM s
  UNION ALL SELECT 'validity', all_rows, valid FROM s
  UNION ALL SELECT 'uniqueness', all_rows, (SELECT distinct_rows FROM u) FROM s
  UNION ALL SELECT 'consistency', typed, consistent FROM s
  UNION ALL SELECT 'accuracy', acc_checked, accurate FROM s
  UNION ALL SELECT 'timeliness', timed, timely FROM s)
SELECT aspect, checked::BIGINT AS checked, passed::BIGINT AS passed,
       CASE WHEN checked > 0 THEN passed / checked END AS pass_rate FROM r
"""


QUALITY_SCORECARD_SQL = _scorecard_sql()


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: arrival, rows, distinct rows, redelivered rows and hours covered."""
    return landing_audit.landing_file_summary(_landing(spark, tables_dir))


LANDING_FILE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, landed_at, {q.LEDGER} FROM txn_landing),
m AS (SELECT *, min((landed_at, source_file)) OVER (PARTITION BY {q.LEDGER}) AS first FROM d),
r AS (SELECT source_file, count(*)::BIGINT AS distinct_rows,
             count_if(first <> (landed_at, source_file))::BIGINT AS redelivered_rows FROM m GROUP BY 1),
s AS (SELECT source_file, min(landed_at) AS landed_at, count(*)::BIGINT AS rows,
             min(CASE WHEN regexp_full_match({q.trim('step')}, '[0-9]+') THEN TRY_CAST({q.trim('step')} AS BIGINT) END)::INT AS min_step,
             max(CASE WHEN regexp_full_match({q.trim('step')}, '[0-9]+') THEN TRY_CAST({q.trim('step')} AS BIGINT) END)::INT AS max_step
      FROM txn_landing GROUP BY 1)
SELECT s.source_file, s.landed_at, s.rows, r.distinct_rows, r.redelivered_rows, s.min_step, s.max_step
FROM s JOIN r USING (source_file)
"""


def redelivered_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that arrived in more than one file, with where they first came."""
    return landing_audit.redelivered_rows(_landing(spark, tables_dir))


REDELIVERED_ROWS_AUDIT_SQL = f"""
SELECT {q.LEDGER}, count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS deliveries,
       min((landed_at, source_file))[2] AS first_file, min((landed_at, source_file))[1] AS first_landed_at
FROM txn_landing GROUP BY ALL HAVING count(DISTINCT source_file) >= 2
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction day: rows, rows landed over two hours late, and the longest delay."""
    return landing_audit.late_arrivals(_landing(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT TRY_CAST({q.trim('step')} AS BIGINT) AS s, landed_at FROM txn_landing
  WHERE regexp_full_match({q.trim('step')}, '[0-9]+')),
d AS (SELECT CAST(TIMESTAMP '2025-01-01' + to_hours(s) AS DATE) AS day,
             epoch(landed_at) - (epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') + s * 3600) AS delay FROM r)
SELECT day, count(*)::BIGINT AS rows, count_if(delay > 7200)::BIGINT AS late_rows,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY day
"""


def clean_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed ledger into Silver (written as Parquet) and return what was written.

    The landed rows are read under the declared raw schema, so a different layout
    fails the run.  The funnel counts (rows read, complete, distinct) are
    gathered during the write and logged.
    """
    landing = read_landing_parquet(spark, table_path(tables_dir, "txn_landing"))
    path = f"{new_run_dir(spark, 'silver')}/txn_silver"
    report = _clean_to_silver(landing, path)
    log.info("cleaned %s into %s: %s", tables_dir, path, report)
    return spark.read.parquet(path)


CLEAN_TO_SILVER_SQL = f"""
SELECT {_typed_select(rename=True)} FROM (
  SELECT DISTINCT {q.LEDGER} FROM txn_landing WHERE {q.complete()})
"""


def fraud_by_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed files to the star: rows, frauds and money per standardised type.

    Writes Silver, the two dimensions and the fact, then reports from the
    written star.
    """
    silver = clean_to_silver(spark, tables_dir)
    star = read_star(spark, build_star(silver, new_run_dir(spark, "star")))
    return _fraud_by_type(star.transaction, star.transaction_type).select(
        "transaction_type", "transactions", "frauds", "total_amount", "fraud_amount"
    )


FRAUD_BY_TYPE_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT {q.LEDGER} FROM txn_landing WHERE {q.complete()})
SELECT {q.std_type('type')} AS transaction_type, count(*)::BIGINT AS transactions,
       count_if(coalesce({q.flag('isFraud')}, false))::BIGINT AS frauds,
       coalesce(sum({q.money('amount')}), 0)::DECIMAL(38,2) AS total_amount,
       coalesce(sum({q.money('amount')}) FILTER (WHERE {q.flag('isFraud')}), 0)::DECIMAL(38,2) AS fraud_amount
FROM s GROUP BY 1
"""


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files week by week, as they arrived, into Silver and the star.

    Each weekly run loads only files not loaded before, drops rows that an
    earlier file already delivered, keeps every stored type and account key,
    and gives new texts and codes ids above the stored ones.  Returns the fact
    after the last run.
    """
    import datetime as _dt

    from txnlake.plans import incremental

    landing = read_landing_parquet(spark, table_path(tables_dir, "txn_landing"))
    state = incremental.LoadState(new_run_dir(spark, "incremental"))
    incremental.initialize(
        spark, state, read_table(spark, tables_dir, "txn_types"), read_table(spark, tables_dir, "account_keys")
    )
    span = landing.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if span["lo"] is not None:
        cutoff = span["lo"] + _dt.timedelta(days=7)
        while cutoff < span["hi"]:
            incremental.load_new_files(spark, landing, state, cutoff)
            cutoff += _dt.timedelta(days=7)
    incremental.load_new_files(spark, landing, state, None)
    return incremental.loaded_fact(spark, state)


def explore_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration run over the landed ledger, as one long table of findings.

    Sections: shape, schema, text and money summaries, missing and empty values,
    duplicates, class balance, type distribution and the derived columns (hour
    timestamp range, log amount summary).  Every value is text: (section, item,
    metric, value).
    """
    from txnlake.operators.activity import describe_numeric

    landing = _landing(spark, tables_dir)
    typed = clean.cast_ledger_types(landing.select(*LEDGER_COLUMNS))
    parts: list[DataFrame] = []

    def add(section: str, df: DataFrame, item: str | None, metrics: list[str]) -> None:
        item_col = F.col(item).cast("string") if item else F.lit(section)
        parts.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), item_col.alias("item"), F.lit(m).alias("metric"),
                     F.col(m).cast("string").alias("value"))
            for m in metrics
        ])).alias("r")).select("r.*"))

    add("shape", profile.table_shape(landing), None, ["rows", "columns"])
    add("schema", profile.schema_report(landing, "txn_landing"), "column_name",
        ["position", "data_type", "non_null"])
    add("text_summary", profile.describe_text(landing, TEXT_COLUMNS), "column_name",
        ["count", "distinct_values", "top", "freq"])
    money = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    # One pass describes the money columns and the derived logarithm.
    numbers = describe_numeric(clean.log_amount(typed, "amount", "amount_log"), [*money, "amount_log"])
    numbers = materialize(numbers)
    add("money_summary", numbers.where("column_name <> 'amount_log'"), "column_name",
        ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])
    add("missing_values", profile.null_counts(landing, LEDGER_COLUMNS), "column_name",
        ["nulls_raw", "nulls_distinct"])
    add("empty_values", profile.empty_counts(landing, LEDGER_COLUMNS), "column_name", ["empty_values"])
    add("duplicates", profile.duplicate_audit(landing, LEDGER_COLUMNS), None,
        ["rows", "distinct_ledger_rows", "distinct_full_rows", "ledger_duplicates", "full_duplicates"])
    from txnlake.operators.activity import class_balance

    add("class_balance", class_balance(typed, "isFraud"), "isFraud", ["rows", "share"])
    add("type_distribution", profile.value_frequency(landing, "type"), "type", ["rows"])
    span = typed.agg(F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour"))
    add("derived_hour", span, None, ["first_hour", "last_hour"])
    add("derived_log_amount", numbers.where("column_name = 'amount_log'"), "column_name",
        ["count", "mean", "std", "min", "p50", "max"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first look at the landed CSV files: guessed column types, and each column summarised as its type allows."""
    path = f"{new_run_dir(spark, 'landing_csv')}/files"
    write_landing_csv(read_table(spark, tables_dir, "txn_landing"), path, by_source=False)
    typed, types = quality.with_inferred_types(read_landing_csv(spark, path))
    typed = materialize(typed)
    guessed = spark.createDataFrame(
        [(c, i, t) for i, (c, t) in enumerate(types.items(), 1)], "column_name string, position int, inferred_type string"
    )
    texts = profile.describe_text(typed.select(*[F.col(c).cast("string") for c in types]), list(types))
    numbers = activity.describe_numeric(typed.select(*[F.col(c).try_cast("double").alias(c) for c in types]), list(types))
    is_text = F.col("inferred_type") == "string"
    # One row per column on every side.
    return guessed.join(F.broadcast(texts), "column_name").join(F.broadcast(numbers.drop("count")), "column_name").select(
        "column_name", "position", "inferred_type", F.col("count").alias("present"),
        *[F.when(is_text, F.col(c)).alias(c) for c in ("distinct_values", "top", "freq")],
        *[F.when(~is_text, F.col(c)).alias(c) for c in _NUMBER_STATS],
    )


_NUMBER_STATS = ["mean", "std", "min", "p25", "p50", "p75", "max"]


def _describe_landing_csv_sql() -> str:
    parts = []
    for i, c in enumerate(LEDGER_COLUMNS, 1):
        parts.append(f"""SELECT '{c}' AS column_name, {i}::INT AS position, kind AS inferred_type, present,
            CASE WHEN kind = 'string' THEN texts END AS distinct_values, CASE WHEN kind = 'string' THEN top END AS top,
            CASE WHEN kind = 'string' THEN freq END AS freq, {", ".join(f"CASE WHEN kind <> 'string' THEN {s} END AS {s}" for s in _NUMBER_STATS)}
        FROM (SELECT count(v) AS present, count(DISTINCT v) AS texts,
                CASE WHEN count(v) = 0 THEN 'string' WHEN bool_and({q.whole("v")} IS NOT NULL) THEN 'bigint'
                    WHEN bool_and({q.is_decimal("v")}) THEN 'double' ELSE 'string' END AS kind,
                avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
                quantile_cont(n, 0.75) AS p75, max(n) AS max
              FROM (SELECT v, TRY_CAST({q.trim("v")} AS DOUBLE) AS n FROM (SELECT nullif("{c}", '') AS v FROM txn_landing) WHERE v IS NOT NULL)),
            (SELECT max(v) AS top, max(n) AS freq FROM (SELECT v, count(*) AS n FROM (SELECT nullif("{c}", '') AS v FROM txn_landing)
                WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1))""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_LANDING_CSV_SQL = _describe_landing_csv_sql()


def landing_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows written as one CSV file per landing file and read back, every text unchanged."""
    path = f"{new_run_dir(spark, 'landing_csv')}/files"
    write_landing_csv(read_table(spark, tables_dir, "txn_landing"), path)
    return read_landing_csv(spark, path)


_LEDGER_TEXTS = ", ".join(f'"{c}"' for c in LEDGER_COLUMNS)
LANDING_CSV_ROUNDTRIP_SQL = f"SELECT {_LEDGER_TEXTS}, source_file FROM txn_landing"
