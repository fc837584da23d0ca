"""Null-safe arithmetic used by the feature and scoring formulas."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_if_positive(num, den, otherwise=None) -> Column:
    """``num / den`` when ``den > 0``; ``otherwise`` (NULL by default) when not."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    out = F.when(den > 0, num / den)
    return out if otherwise is None else out.otherwise(F.lit(otherwise))


def clip(c, lower=None, upper=None) -> Column:
    """Clamp into ``[lower, upper]`` keeping NULL as NULL (``greatest``/``least`` would skip it)."""
    col = _col(c)
    out = col
    if lower is not None:
        out = F.greatest(out, F.lit(lower))
    if upper is not None:
        out = F.least(out, F.lit(upper))
    return F.when(col.isNull(), F.lit(None)).otherwise(out)


def ln_at_least_one(c) -> Column:
    """``ln(max(x, 1))`` with NULL kept."""
    col = _col(c).cast("double")
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(F.log(F.greatest(col, F.lit(1.0))))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(_col(c), digits)


def emi(principal, annual_rate_pct, term_months) -> Column:
    """Monthly installment of an amortising loan.

    ``P·r·(1+r)^n / ((1+r)^n − 1)`` with ``r = rate/1200`` rounded half up to
    2 dp when the rate and term are positive; ``P / max(n, 1)`` unrounded
    otherwise.  A NULL rate gives NULL.
    """
    p = _col(principal).cast("double")
    rate = _col(annual_rate_pct).cast("double")
    n = _col(term_months).cast("double")
    r = rate / 1200.0
    growth = F.pow(1.0 + r, n)
    amortised = F.round(p * r * growth / (growth - 1.0), 2)
    flat = p / F.greatest(n, F.lit(1.0))
    return (F.when(rate.isNull(), F.lit(None).cast("double"))
            .when((rate > 0) & (n > 0), amortised)
            .otherwise(flat))


def sigmoid(z) -> Column:
    return 1.0 / (1.0 + F.exp(-_col(z)))


def logit(p) -> Column:
    col = _col(p)
    return F.log(col / (1.0 - col))


def logit_value(p: float) -> float:
    return math.log(p / (1.0 - p))


def safe_div0(num, den) -> Column:
    """``num / den`` with a zero or NULL denominator giving 0."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))
