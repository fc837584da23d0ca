"""Exact quantiles of many columns at once, without sorting them or holding one in a task.

A sketch of each column gives a narrow range around every quantile.  Counting
passes then cut the range into cells, keep the one with the wanted rank and
stop when it holds a single value.  A pass sends on no more rows than there are
cells, however long the columns are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1024
ACCURACY = 10_000
BELOW, ABOVE = -1, CELLS


@dataclass
class _Search:
    """The value with a rank (from 0) in a column lies from ``low`` to ``high``."""

    column: str
    rank: int
    low: float
    high: float


def _narrowed(df: DataFrame, searches: list[_Search]) -> dict[int, list]:
    """For each search its cells in order: (cell, rows, least value, greatest value)."""
    found = []
    for i, s in enumerate(searches):
        value = F.col(s.column).cast("double")
        step = (s.high - s.low) / CELLS
        cell = F.least(F.floor((value - s.low) / step), F.lit(CELLS - 1)) if step else F.lit(0)
        cell = F.when(value < s.low, BELOW).when(value > s.high, ABOVE).otherwise(cell).cast("int")
        found.append(F.when(value.isNotNull(), F.struct(F.lit(i).alias("search"), cell.alias("cell"), value.alias("value"))))
    cells = df.select(F.explode(F.array_compact(F.array(*found))).alias("c")).groupBy("c.search", "c.cell").agg(
        F.count(F.lit(1)).alias("rows"), F.min("c.value").alias("least"), F.max("c.value").alias("most"))
    result: dict[int, list] = {}
    for r in cells.orderBy("search", "cell").collect():
        result.setdefault(r.search, []).append(r)
    return result


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float] | None]:
    """The quantiles of each numeric column at ``shares``, interpolated between neighbouring values; None without values.

    Nulls don't count.  The result is that of sorting the column.
    """
    if not columns:
        return {}
    slack = 2 / ACCURACY
    around = [bound for share in shares for bound in (max(0.0, share - slack), min(1.0, share + slack))]
    number = lambda c: F.col(c).cast("double")
    sketch = df.agg(*[F.struct(F.count(c), F.percentile_approx(number(c), around, ACCURACY)) for c in columns]).first()
    open_, values = [], {}
    for column, (count, bounds) in zip(columns, sketch):
        for i, share in enumerate(shares if count else []):
            place = share * (count - 1)
            for rank in {int(place), min(int(place) + 1, count - 1)}:
                open_.append(_Search(column, rank, bounds[2 * i], bounds[2 * i + 1]))
    while open_:
        cells, still = _narrowed(df, open_), []
        for i, s in enumerate(open_):
            before = 0
            for cell in cells[i]:
                if before + cell.rows > s.rank:
                    break
                before += cell.rows
            if cell.least == cell.most:
                values[s.column, s.rank] = cell.least
            else:
                still.append(_Search(s.column, s.rank, cell.least, cell.most))
        open_ = still
    result = {}
    for column, (count, _) in zip(columns, sketch):
        result[column] = [] if count else None
        for share in shares if count else []:
            place = share * (count - 1)
            low, high = values[column, int(place)], values[column, min(int(place) + 1, count - 1)]
            result[column].append(low + (place - int(place)) * (high - low))
    return result
