"""Column expressions: period keys, tags, repository language JSON and score text."""

from trendscope.functions.periods import (
    calendar_post_quarter_key,
    event_hour_epoch,
    event_seconds,
    event_time_ok,
    file_hour_epoch,
    hour_key,
    hour_label,
    month_key,
    next_quarter_key,
    post_millis,
    post_quarter_key,
    post_time_ok,
    previous_quarter_key,
    quarter_key,
    utc_text,
)
from trendscope.functions.tags import parse_tags, split_tags

__all__ = [
    "calendar_post_quarter_key",
    "event_hour_epoch",
    "event_seconds",
    "event_time_ok",
    "file_hour_epoch",
    "hour_key",
    "hour_label",
    "month_key",
    "next_quarter_key",
    "parse_tags",
    "post_millis",
    "post_quarter_key",
    "post_time_ok",
    "previous_quarter_key",
    "quarter_key",
    "split_tags",
    "utc_text",
]
