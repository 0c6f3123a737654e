"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from voltaic.functions.catalog import database_list, export_name, latest_database
from voltaic.functions.metrics import metric_name, phase, shelf_sensor_ids
from voltaic.functions.ticks import resolve_open_stop, seconds_to_ticks, ticks_to_seconds

__all__ = [
    "database_list", "export_name", "latest_database",
    "metric_name", "phase", "shelf_sensor_ids",
    "resolve_open_stop", "seconds_to_ticks", "ticks_to_seconds",
]
