"""Exact decimal arithmetic as Spark column expressions.

Spark's decimal division keeps as few as six fractional digits once the operands
are wide, and ``avg`` returns a rounded decimal, so rounding the result again can
be off in the last place (for instance 2.7449996 becomes 2.745000 and then 2.75).
Every rounded ratio here is computed from the exact operands with one integer
division, so it is rounded exactly once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    scale: int = 1,
    precision: int = 20,
) -> Column:
    """``scale * numerator / denominator`` rounded once, half away from zero.

    Both operands must be exact (integral or decimal). The result is
    ``decimal(precision, places)`` and NULL when the denominator is 0 or NULL.
    Uses ``floor((2|n| * 10^places * scale + |d|) / (2|d|))`` on exact decimals,
    which Spark evaluates with an exact integral division.
    """
    n = _col(numerator)
    d = _col(denominator)
    factor = F.lit(Decimal(2 * scale * 10**places))
    units = F.call_function("div", F.abs(n) * factor + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-places)) if places > 0 else F.lit(Decimal(1))
    value = signed.cast(DecimalType(20, 0)) * step
    return F.when(d != 0, value.cast(DecimalType(precision, places)))


def round_half_up(c: Column | str, places: int, precision: int = 20) -> Column:
    """Rounds an exact decimal once, half away from zero, to ``places``."""
    return F.round(_col(c), places).cast(DecimalType(precision, places))


def exceeds(numerator: Column | str, denominator: Column | str, threshold: float | str) -> Column:
    """``numerator / denominator > threshold`` compared exactly, false when the denominator is 0."""
    n = _col(numerator)
    d = _col(denominator)
    t = F.lit(Decimal(str(threshold)))
    return (d > 0) & (n > t * d)

