"""Scalar helpers: region names, timestamps, exact money sums, rounding and linear forms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The five canonical sales regions, in the order reports list them.
REGIONS = ("Norte", "Sur", "Este", "Oeste", "Centro")

# Money is summed as a decimal so that the total does not depend on the order of the rows.
MONEY = "decimal(20,2)"

# ISO-8601 local time as carried in messages: date, 'T' or a space, time, optional 1-6 digit fraction.
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"


def duration_us(text: str) -> int:
    """Microseconds in a duration such as ``'5 minutes'`` or ``'30 seconds'``."""
    units = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000}
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    if unit not in units:
        raise ValueError(f"unsupported duration unit in {text!r}")
    return int(float(amount) * units[unit])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_region(c: str | Column) -> Column:
    """Map a stored region spelling to its canonical name.

    Surrounding blanks are removed and case is ignored, so ``' Este'``, ``'OESTE'`` and
    ``'centro  '`` become ``Este``, ``Oeste`` and ``Centro``. Null, and any text that names none
    of the five regions, gives null.
    """
    key = F.lower(F.trim(_col(c)))
    out = None
    for name in REGIONS:
        out = (F.when(key == name.lower(), F.lit(name)) if out is None
               else out.when(key == name.lower(), F.lit(name)))
    return out.otherwise(F.lit(None).cast("string"))


def exact_sum(c: str | Column) -> Column:
    """Sum of an amount with two decimals, computed exactly and returned as a double.

    Null amounts are skipped; the sum of no amounts is null.
    """
    return F.sum(_col(c).cast(MONEY)).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or null (never an error)."""
    return F.when(den != 0, num.cast("double") / den)


def parse_ts(c: str | Column) -> Column:
    """Read ISO-8601 local text, with ``T`` or a space and an optional fraction, as a timestamp.

    Text of any other shape gives null. The instant is read in the session zone, which the jobs pin
    to UTC.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_LOCAL),
                  F.try_to_timestamp(F.regexp_replace(text, "T", " ")))


def format_ts(c: str | Column, pattern: str = SECOND_TEXT) -> Column:
    """Format a timestamp as text; the default drops the fraction of a second."""
    return F.date_format(_col(c), pattern)


def round_metric(c: str | Column, places: int) -> Column:
    """Round half to even, as reports of model metrics do."""
    return F.bround(_col(c), places)


def weighted_sum(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """``intercept + sum(weight * column)``, evaluated in the order the weights are given."""
    out = F.lit(float(intercept))
    for name, w in weights.items():
        out = out + F.lit(float(w)) * F.col(name)
    return out


def linspace(spark: SparkSession, low: float, high: float, steps: int,
             name: str = "value", index: str = "step") -> DataFrame:
    """``steps`` evenly spaced values from ``low`` to ``high``, both ends included.

    Returns ``(index int, name double)``; the last value is pinned to ``high`` so that rounding in
    the step never moves the end point.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    step = (float(high) - float(low)) / (steps - 1) if steps > 1 else 0.0
    i = F.col("id")
    value = F.when(i == steps - 1, F.lit(float(high))).otherwise(i.cast("double") * F.lit(step) + F.lit(float(low)))
    if steps == 1:
        value = F.lit(float(low))
    return spark.range(steps, numPartitions=1).select(i.cast("int").alias(index), value.alias(name))
