"""Single extreme values: none may stop a report or pass a check it breaks."""

import datetime as dt
from collections import Counter

import pytest

from txnlake.functions.parsing import parse_flag, parse_money, step_to_datetime
from txnlake.operators.clean import step_to_timestamp, to_silver
from txnlake.schemas import LEDGER_COLUMNS
from txnlake.sources.landing import read_csv_inferred, read_landing_csv, write_landing_csv

# Made-up rows whose steps are beyond int, beyond bigint and at its minimum.
STEPS = ["1500000000", "9999999999999999", "99999999999999999999", "-9223372036854775808", "5"]


def landed(spark):
    good = dict(type="PAYMENT", amount="3.0", nameOrig="C5", oldbalanceOrg="9.0", newbalanceOrig="6.0", nameDest="M6",
                oldbalanceDest="0.0", newbalanceDest="0.0", isFraud="0", isFlaggedFraud="0")
    rows = [tuple({**good, "step": s}[c] for c in LEDGER_COLUMNS) + ("f.csv", dt.datetime(2025, 1, 2)) for s in STEPS]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LEDGER_COLUMNS) + ", source_file string, landed_at timestamp")


def test_steps_of_any_size(spark):
    times = [r[0] for r in landed(spark).select(step_to_datetime("step").cast("string")).collect()]
    hours = dt.datetime(2025, 1, 1) + dt.timedelta(hours=5)
    assert times[4] == str(hours) and times[1:4] == [None] * 3
    assert times[0].lstrip("+").startswith("173") and times[0].endswith("00:00")


def test_each_step_is_read_once(spark):
    plan = step_to_timestamp(landed(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2  # as it is, and without blanks


def test_numbers_and_flags_in_odd_blanks(spark):
    texts = ["1.5", " 1.5\u00a0", "1.5\n", "1.5\u2028", "1.5\x00", "1e1", "1.005", "\u0661", "", "99999999999999999", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t").cast("string")).collect()
    assert [r[0] for r in found] == ["1.50"] * 4 + [None, "10.00", "1.01", None, None, None, None]
    flags = spark.createDataFrame([(t,) for t in ["0", " 0\n", "FALSE", "1", "\u00a0True", "2", "", None]], "t string")
    assert [r[0] for r in flags.select(parse_flag("t")).collect()] == [False] * 3 + [True] * 2 + [None] * 3


def test_inferred_csv_types(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("step,amount,type\n1,2.5,PAYMENT\n2,,DEBIT\n")
    rows = read_csv_inferred(spark, str(tmp_path / "rows.csv"))
    assert [t for _, t in rows.dtypes] == ["int", "double", "string"] and rows.count() == 2


def test_csv_keeps_every_text(spark, tmp_path):
    # Made-up texts that CSV readers tend to change.
    odd = [None, "", " ", " a ", "\u00a0x", "a,b", 'say "hi"', '"', "back\\slash\\", "line\nbreak", "cr\r\nlf", "NULL", "N/A", "#x", "\\"]
    rows = [tuple([t] * len(LEDGER_COLUMNS)) + (f"f{i % 2}.csv",) for i, t in enumerate(odd)]
    landed_ = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LEDGER_COLUMNS) + ", source_file string")
    write_landing_csv(landed_, str(tmp_path / "out"))
    assert Counter(map(tuple, read_landing_csv(spark, str(tmp_path / "out")).collect())) == Counter(rows)


def test_large_tables_are_written_as_many_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("txnlake.sources.landing.FILE_ROWS", 2)
    write_landing_csv(landed(spark).coalesce(1), str(tmp_path / "out"), by_source=False)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert sorted(r.step for r in read_landing_csv(spark, str(tmp_path / "out")).collect()) == sorted(STEPS)


@pytest.mark.parametrize("change", [str.upper, lambda h: h[5:], lambda h: h + ",more", lambda h: h.replace("type", "kind")])
def test_csv_with_another_header_fails(spark, tmp_path, change):
    (tmp_path / "x.csv").write_text(change(",".join(LEDGER_COLUMNS)) + "\n" + ",".join("1" * 11) + "\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, str(tmp_path / "x.csv")).collect()
