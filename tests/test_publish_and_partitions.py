"""Publishing the star to the catalog and day-partitioned Silver writes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txnlake.jobs import star as star_jobs
from txnlake.schemas import SILVER_SCHEMA


def test_published_tables_are_visible_to_other_sessions_and_replaced(spark, sf0001):
    first = {r.table_name: r.row_count for r in star_jobs.publish_gold_views(spark, sf0001).collect()}
    other = spark.newSession()
    assert other.sql("SELECT count(*) AS n FROM `transaction`").first()["n"] == first["transaction"]
    again = {r.table_name: r.row_count for r in star_jobs.publish_gold_views(spark, sf0001).collect()}
    assert again == first
    assert other.sql("SELECT count(*) AS n FROM account").first()["n"] == first["account"]


def _silver_rows(spark, days):
    rows = [("PAYMENT", Decimal("1.00"), "C1", None, None, "M1", None, None, False, False,
             None if d is None else dt.datetime(2025, 1, d, 3)) for d in days]
    return spark.createDataFrame(rows, SILVER_SCHEMA).withColumn("day", F.to_date("datetime"))
