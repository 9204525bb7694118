"""Column expressions shared by the warehouse models and checks."""

from spokewise.functions.keys import NULL_KEY_TEXT, surrogate_key
from spokewise.functions.text import full_name, normalized_code, text_length
from spokewise.functions.time import (
    DEFAULT_RUN_TS,
    WAREHOUSE_TZ,
    data_date_for_run,
    day_bounds,
    local_wall_time,
)

__all__ = [
    "NULL_KEY_TEXT",
    "surrogate_key",
    "full_name",
    "normalized_code",
    "text_length",
    "DEFAULT_RUN_TS",
    "WAREHOUSE_TZ",
    "data_date_for_run",
    "day_bounds",
    "local_wall_time",
]
