"""Column expressions shared by the operators; all run inside the JVM."""

from orderflow.functions.measures import (
    avg_as_double,
    count_where,
    exact_pct,
    sum_where,
)
from orderflow.functions.text import title_case_words, trim_spaces, utf8_text
from orderflow.functions.times import (
    day_name_padded,
    format_event_time,
    parse_event_time,
    seconds_between,
)

__all__ = [
    "avg_as_double",
    "count_where",
    "day_name_padded",
    "exact_pct",
    "format_event_time",
    "parse_event_time",
    "seconds_between",
    "sum_where",
    "title_case_words",
    "trim_spaces",
    "utf8_text",
]
