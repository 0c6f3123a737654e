"""Expressions over catalog strings: database lists and export names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def database_list(dbs: Column | str) -> Column:
    """The result databases of a window, in listed order.

    The list is meant to end with a comma, so the last piece is always
    dropped: 'a,b,' -> [a, b], 'a,b' -> [a], '' -> []. Pieces are kept exactly.
    """
    parts = F.split(_col(dbs), ",", -1)
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def latest_database(dbs: Column | str) -> Column:
    """The second-to-last piece of the list: its last database when it ends
    with a comma. Null when there are fewer than two pieces."""
    return F.try_element_at(F.split(_col(dbs), ",", -1), F.lit(-2))


def export_name(test_name: Column | str, channel_id: Column | str) -> Column:
    """Test name + '_CH' + one-based channel number, names kept as stored."""
    return F.concat(_col(test_name), F.lit("_CH"), (_col(channel_id) + 1).cast("string"))
