"""Expressions over metric codes, current sign and sensor layout."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.schema import METRIC_CODES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metric_name(code: Column | str, dictionary: dict[int, str] | None = None) -> Column:
    """Name of a metric code, null for codes outside the dictionary."""
    mapping = METRIC_CODES if dictionary is None else dictionary
    pairs = chain.from_iterable((F.lit(int(k)), F.lit(v)) for k, v in sorted(mapping.items()))
    return F.try_element_at(F.create_map(*pairs), _col(code))


def phase(current: Column | str) -> Column:
    """'charge' for positive current, 'discharge' for negative, else null."""
    c = _col(current)
    return F.when(c > 0, F.lit("charge")).when(c < 0, F.lit("discharge"))


def shelf_sensor_ids(channel_id: Column | str, first_id: int = 49,
                     band_width: int = 8, bands: int = 6) -> tuple[Column, Column]:
    """The two shelf temperature sensors of a channel's band.

    Bands are 8 channels wide with first sensor ids 49, 51, ..., 59; the first
    band also takes channel 0 (it holds 0..8), and everything above the last
    band boundary falls in the last band.
    """
    ch = _col(channel_id).cast("long")
    band = F.least(F.lit(bands - 1), F.greatest(F.lit(0), F.floor((ch - 1) / F.lit(band_width))))
    first = (F.lit(first_id) + F.lit(2) * band).cast("long")
    return first, first + 1
