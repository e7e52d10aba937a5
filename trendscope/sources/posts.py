"""The Q&A post dump: one ``<row .../>`` XML element per line.

Only lines containing ``row`` are records, which skips the dump's header and closing
lines.  Each record is parsed with Spark's XML expression, taking the ``Id``,
``CreationDate`` and ``Tags`` attributes (``Tags`` after XML unescaping, null when
absent).  A line that is not one well-formed element is unusable; it does not disturb
the lines after it.  A tagged row whose date is not ``yyyy-MM-ddTHH:mm:ss.SSS`` is kept
by the reader, since dates are not the reader's concern, but it is reported as unusable
for scoring and left out of every count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.periods import post_time_ok
from trendscope.sources.checked import REASON, RECORD, Checked

POST_COLUMNS = ("post_id", "created_at", "tags")
THREAD_COLUMNS = ("post_id", "post_type", "parent_id", "created_at", "tags")
#: Values of ``PostTypeId``.
QUESTION, ANSWER = 1, 2
# One row element without others inside and nothing else; values may hold anything but quotes and "<".
_ONE_ROW = r"""^\s*<row(\s+[\w:.-]+\s*=\s*("[^"<]*"|'[^'<]*'))*\s*(/>|>[^<]*</row\s*>)\s*$"""
_ROW_SCHEMA = ("_Id BIGINT, _PostTypeId STRING, _ParentId STRING, _CreationDate STRING, _Tags STRING, "
               "_corrupt_record STRING")


def _parse(lines: DataFrame, column: str) -> DataFrame:
    line = F.col(column)
    rows = lines.where(line.contains("row"))
    # inline(array(...)) evaluates the XML parse once per line: later filters on the
    # parsed fields cannot be pushed beneath the generator and re-run the parser.
    parsed = rows.select(
        line.alias(RECORD),
        F.inline(F.array(F.from_xml(line, _ROW_SCHEMA, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}))),
    )
    broken = F.col("_corrupt_record").isNotNull() | F.col("_Id").isNull() | ~F.col(RECORD).rlike(_ONE_ROW)
    return parsed.select(
        F.col("_Id").alias("post_id"),
        F.col("_PostTypeId").try_cast("int").alias("post_type"),
        F.col("_ParentId").try_cast("bigint").alias("parent_id"),
        F.col("_CreationDate").alias("created_at"),
        F.col("_Tags").alias("tags"),
        RECORD,
        broken.alias("_broken"),
    )


def parse_post_lines(lines: DataFrame, column: str = "line", columns: tuple[str, ...] = POST_COLUMNS) -> Checked:
    """Well-formed rows of the dump; broken lines are the rejects.

    With ``THREAD_COLUMNS`` the rows also say what kind of post each is and which question it answers.
    """
    staged = _parse(lines, column)
    parsed = staged.select(
        *columns, RECORD,
        F.when(F.col("_broken"), F.lit("not a well-formed row element")).alias(REASON),
    )
    return Checked(parsed, "post_lines", columns)


def parse_tagged_posts(lines: DataFrame, column: str = "line") -> Checked:
    """Rows usable for scoring: well formed, with a Tags attribute and a readable date.

    Rejects are the broken lines and the tagged rows with an unreadable date; rows
    without a Tags attribute (answers) are neither.
    """
    staged = _parse(lines, column)
    reason = F.when(F.col("_broken"), F.lit("not a well-formed row element")).when(
        F.col("tags").isNotNull() & ~post_time_ok("created_at"),
        F.lit("unreadable CreationDate"),
    )
    parsed = staged.where(F.col("_broken") | F.col("tags").isNotNull()).select(
        *POST_COLUMNS, RECORD, reason.alias(REASON)
    )
    return Checked(parsed, "post_lines", POST_COLUMNS)


def read_post_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of dump files as a ``line`` column (the dump is read as text, not as XML
    files, so a large single file still splits into many tasks)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
