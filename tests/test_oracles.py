"""Every report that has a SQL statement beside it agrees with DuckDB at sf0.01."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import txnlake.jobs
from tests.oracle import assert_same


def _reports():
    out = []
    for info in pkgutil.iter_modules(txnlake.jobs.__path__):
        module = importlib.import_module(f"txnlake.jobs.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("report, sql", _reports())
def test_report_matches_sql(spark, sf001, report, sql):
    assert_same(report(spark, sf001), sf001, sql)


@pytest.mark.parametrize("report, sql", _reports())
def test_report_matches_sql_on_odd_rows(spark, data_root, report, sql):
    # The odd folder repeats rows and keys and leaves values empty on purpose.
    odd = os.path.join(data_root, "odd")
    assert_same(report(spark, odd), odd, sql)
