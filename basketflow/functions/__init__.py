"""Column expressions shared by the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from basketflow.functions.timefn import (
    as_date, as_timestamp, day_start, days_after, run_stamp, in_range,
)
from basketflow.functions.weights import damped_weight
from basketflow.functions.idtext import parse_user_id, parse_item_id, join_ids

__all__ = [
    "as_date", "as_timestamp", "day_start", "days_after", "run_stamp", "in_range",
    "damped_weight", "parse_user_id", "parse_item_id", "join_ids",
]
