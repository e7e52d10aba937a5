"""A folder of input tables, one parquet table per input.

The inputs of a scoring run are landed as tables named after what they hold:

- ``event_lines`` (``line``): the cleaned event checkpoint, one text line per event.
- ``hub_events``: the raw event archive rows with their ``source_file``.
- ``repo_langs`` (``repo_name, language``): repository language JSON.
- ``post_lines`` (``line``): lines of the post dump.
- ``tag_catalog`` (``tag, kind, name``): the scored languages and technologies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendscope.sources.catalog import fix_catalog
from trendscope.sources.checked import Checked
from trendscope.sources.event_lines import parse_event_lines
from trendscope.sources.posts import THREAD_COLUMNS, parse_post_lines, parse_tagged_posts
from trendscope.sources.repos import parse_repo_languages


# Column layout of each input table.  Reading with a given schema skips Spark's
# schema-inference pass over the files' footers.
TABLE_SCHEMAS = {
    "event_lines": "line string",
    "repo_langs": "repo_name string, language string",
    "post_lines": "line string",
    "tag_catalog": "tag string, kind string, name string",
    "hub_events": (
        "event_id string, event_type string, created_at string, "
        "repo struct<id: bigint, name: string, url: string>, "
        "actor struct<id: bigint, login: string>, payload string, public boolean, source_file string"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one scoring run, as DataFrames."""

    event_lines: DataFrame
    repo_langs: DataFrame
    post_lines: DataFrame
    tag_catalog: DataFrame
    hub_events: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, with_archive: bool = False) -> "Inputs":
        """Inputs read from a folder of parquet tables."""
        return cls(
            event_lines=read_table(spark, folder, "event_lines"),
            repo_langs=read_table(spark, folder, "repo_langs"),
            post_lines=read_table(spark, folder, "post_lines"),
            tag_catalog=read_table(spark, folder, "tag_catalog"),
            hub_events=read_table(spark, folder, "hub_events") if with_archive else None,
        )

    def events(self) -> Checked:
        return parse_event_lines(self.event_lines)

    def repos(self) -> Checked:
        return parse_repo_languages(self.repo_langs)

    def posts(self) -> Checked:
        return parse_post_lines(self.post_lines)

    def threads(self) -> Checked:
        return parse_post_lines(self.post_lines, columns=THREAD_COLUMNS)

    def tagged_posts(self) -> Checked:
        return parse_tagged_posts(self.post_lines)

    def catalog(self, fix_typos: bool = False) -> DataFrame:
        return fix_catalog(self.tag_catalog, fix_typos)
