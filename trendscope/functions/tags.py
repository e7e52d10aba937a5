"""Post tag strings such as ``<javascript><reactjs>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(c: Column | str) -> Column:
    """Pieces between ``<`` and ``>``, empty pieces removed, spelling kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_remove(F.split(c, "[<>]", -1), "")


def parse_tags(c: Column | str) -> Column:
    """Distinct lower-cased tags of a tag string; a post counts once per distinct tag."""
    return F.array_distinct(F.transform(split_tags(c), F.lower))
