"""Column helpers shared by the reports."""

from saaslens.functions.columns import (
    collapse_ws,
    event_month,
    is_uuid,
    lower_quantile,
    newest_time,
    readable_size,
)

__all__ = ["collapse_ws", "event_month", "is_uuid", "lower_quantile", "newest_time", "readable_size"]
