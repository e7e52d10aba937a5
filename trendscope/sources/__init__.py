"""Readers: raw lines and JSON in, typed rows out, unusable records set aside."""

from trendscope.sources.archive import (
    SCORED_TYPES,
    clean_archive,
    filter_event_types,
    project_event_fields,
    read_archive_json,
    read_hourly_archive,
    select_archive_hours,
)
from trendscope.sources.catalog import fix_catalog, read_catalog
from trendscope.sources.checked import Checked
from trendscope.sources.event_lines import check_event_rows, parse_event_lines, read_event_lines
from trendscope.sources.posts import parse_post_lines, parse_tagged_posts, read_post_lines
from trendscope.sources.repos import parse_repo_languages, read_repo_languages
from trendscope.sources.tables import Inputs, read_table

__all__ = [
    "SCORED_TYPES", "Checked", "Inputs", "check_event_rows", "clean_archive",
    "filter_event_types", "fix_catalog", "parse_event_lines", "parse_post_lines",
    "parse_repo_languages", "parse_tagged_posts", "project_event_fields", "read_archive_json",
    "read_catalog", "read_event_lines", "read_hourly_archive", "read_post_lines",
    "read_repo_languages", "read_table", "select_archive_hours",
]
