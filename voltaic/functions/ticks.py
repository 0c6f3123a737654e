"""Conversions between catalog seconds and fact ticks (seconds x 10^7)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.schema import TICKS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ticks(seconds: Column | str) -> Column:
    """Whole seconds to ticks in exact 64-bit arithmetic (never via double)."""
    return _col(seconds).cast("long") * F.lit(TICKS_PER_SECOND).cast("long")


def ticks_to_seconds(ticks: Column | str) -> Column:
    """Ticks to float seconds. Subtract ticks as longs first when a duration is
    wanted, so only the final value is rounded."""
    return _col(ticks).cast("double") / F.lit(float(TICKS_PER_SECOND))


def resolve_open_stop(last_end: Column | str, now: int) -> Column:
    """A stop of 0 marks a running window; it stands for the pass's clock."""
    c = _col(last_end)
    return F.when(c == 0, F.lit(int(now)).cast("long")).otherwise(c.cast("long"))
