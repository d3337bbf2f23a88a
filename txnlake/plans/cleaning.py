"""The cleaning job: landed ledger rows -> Silver Parquet, with funnel counts.

One scan, one shuffle (the de-duplication) and one distributed write.  The
three funnel counts are gathered by ``observe`` during that single write
instead of three extra passes over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txnlake.operators.clean import (
    cast_ledger_types,
    drop_exact_duplicates,
    drop_missing,
    fill_unknown,
    rename_to_snake_case,
)
from txnlake.schemas import LEDGER_COLUMNS, REQUIRED_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from txnlake.sources.sinks import write_parquet


@dataclass(frozen=True)
class CleaningReport:
    rows_in: int
    rows_complete: int
    rows_distinct: int


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def clean_to_silver(landing: DataFrame, silver_path: str) -> CleaningReport:
    """Clean ``landing`` into Silver at ``silver_path`` (replaced) and report the funnel."""
    read, obs_in = _count(landing.select(*LEDGER_COLUMNS), "rows_in")
    complete, obs_complete = _count(drop_missing(read, REQUIRED_COLUMNS), "rows_complete")
    distinct, obs_distinct = _count(drop_exact_duplicates(complete, LEDGER_COLUMNS), "rows_distinct")
    silver = rename_to_snake_case(cast_ledger_types(fill_unknown(distinct))).select(*SILVER_COLUMNS)
    write_parquet(silver, silver_path)
    if landing.sparkSession.read.schema(SILVER_SCHEMA).parquet(silver_path).isEmpty():
        # Spark skips the rest of a plan once it knows that nothing comes out, observations included.
        return CleaningReport(landing.count(), drop_missing(landing, REQUIRED_COLUMNS).count(), 0)
    return CleaningReport(*(int(obs.get["n"]) for obs in (obs_in, obs_complete, obs_distinct)))
