"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from lendspark.plans import jobs
from lendspark.plans.sql import oracle_queries

TABLES = ["borrowers", "bureau_reports", "loan_applications", "repayment_history", "score_requests",
          "model_versions"]
SQL = oracle_queries()


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normalise(v) for v in value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, float, np.integer, np.floating, Decimal)):
        value = float(value)
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime) and value.time() == dt.time(0):
        return value.date()
    if isinstance(value, dict):
        return tuple(sorted((k, _normalise(v)) for k, v in value.items()))
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_normalise(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v))
                                            for v in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        # Rounded columns may differ in the last kept digit where the engines round a
        # binary fraction differently (half-up on the decimal text vs the binary value).
        return abs(a - b) <= 1e-6 * max(1.0, abs(a)) or abs(a - b) <= 0.0100001 and _rounding_tie(a, b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return str(a) == str(b)


def _rounding_tie(a: float, b: float) -> bool:
    for digits in (2, 4, 6):
        scale = 10 ** digits
        if abs(round(a * scale) - a * scale) < 1e-6 and abs(round(b * scale) - b * scale) < 1e-6 \
                and abs(a - b) <= 1.0000001 / scale:
            return True
    return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    book = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(book, t + '.parquet')}')")
    expected = con.execute(SQL[name]).fetchdf()
    actual = getattr(jobs, name)(spark, book).toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a_rows, e_rows = _rows(actual), _rows(expected)
    assert len(a_rows) == len(e_rows)
    bad = [(a, e) for a, e in zip(a_rows, e_rows) if not all(_close(x, y) for x, y in zip(a, e))]
    detail = [[(i, x, y) for i, (x, y) in enumerate(zip(a, e)) if not _close(x, y)] for a, e in bad[:3]]
    assert not bad, (len(bad), list(actual.columns), detail)
