"""A step label (cycle, step) packed into one long.

The packed value orders like the pair (cycle first, then step), so the
highest label is a plain `max` and a carried label is a fixed-width value:
aggregations stay on Spark's hash path and windows on primitive columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = 2 ** 31
_LOW = 0xFFFFFFFF


def pack_step(cycle: Column | str, step: Column | str) -> Column:
    c = F.col(cycle) if isinstance(cycle, str) else cycle
    s = F.col(step) if isinstance(step, str) else step
    return F.shiftleft(c.cast("long"), 32) + (s.cast("long") + F.lit(_OFFSET))


def unpack_cycle(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def unpack_step(packed: Column) -> Column:
    return ((packed.bitwiseAND(F.lit(_LOW).cast("long"))) - F.lit(_OFFSET)).cast("int")
