"""Repository language sizes: ``repo_name`` and a JSON ``language`` value.

The value is normally an array of ``{"name": ..., "bytes": "..."}`` objects, with the byte
count a quoted integer.  A bare object stands for a one-entry list and ``[]`` for an empty
one.  A value is unusable when it is null, not JSON, not an object or an array of
objects, or has an entry without a JSON-string ``name`` and a JSON-string ``bytes`` that
holds an integer.  The JSON is parsed once into Spark's VARIANT type, which keeps the
JSON type of every value, so a quoted ``"500"`` and a bare ``500`` can be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.sources.checked import REASON, RECORD, Checked, evaluate_once, json_value

LANGUAGES_TYPE = "array<struct<name:string,bytes:bigint>>"

_ENTRIES = """CASE
  WHEN startswith(schema_of_variant(_v), 'OBJECT') THEN array(_v)
  WHEN startswith(schema_of_variant(_v), 'ARRAY') THEN try_variant_get(_v, '$', 'array<variant>')
END"""

_ENTRIES_OK = """forall(_entries, e -> coalesce(
      schema_of_variant(variant_get(e, '$.name')) = 'STRING'
  AND schema_of_variant(variant_get(e, '$.bytes')) = 'STRING'
  AND try_cast(variant_get(e, '$.bytes', 'string') AS BIGINT) IS NOT NULL, false))"""

_LANGUAGES = """transform(_entries, e -> named_struct(
  'name', variant_get(e, '$.name', 'string'),
  'bytes', CAST(variant_get(e, '$.bytes', 'string') AS BIGINT)))"""


def parse_repo_languages(repos: DataFrame, name_col: str = "repo_name",
                         language_col: str = "language") -> Checked:
    """Parse each row's language JSON into ``languages``; keep the written entry order."""
    variant = evaluate_once(
        repos,
        F.col(name_col).alias("repo_name"),
        F.concat(F.col(name_col), F.lit("\t"), F.coalesce(F.col(language_col), F.lit(""))).alias(RECORD),
        F.col(language_col).alias("_text"),
        json_value(language_col).alias("_v"),
    )
    staged = evaluate_once(variant, "repo_name", RECORD, "_text", F.expr(_ENTRIES).alias("_entries"))
    reason = (
        F.when(F.col("_text").isNull(), F.lit("language missing"))
        .when(F.col("_entries").isNull(), F.lit("language is not a JSON object or array"))
        .when(~F.expr(_ENTRIES_OK), F.lit("entry without string name and integer bytes"))
    )
    parsed = evaluate_once(
        staged,
        "repo_name",
        F.when(reason.isNull(), F.expr(_LANGUAGES)).cast(LANGUAGES_TYPE).alias("languages"),
        "_text",
        RECORD,
        reason.alias(REASON),
    )
    return Checked(parsed, "repo_langs", ("repo_name", "languages"))


def read_repo_languages(spark: SparkSession, path: str) -> Checked:
    """Read JSON-lines files of ``{"repo_name": ..., "language": [...]}``.

    ``language`` is read as text (Spark keeps the raw JSON of an array or object in a
    string field), then parsed as in ``parse_repo_languages``.
    """
    raw = spark.read.schema("repo_name STRING, language STRING").json(path)
    return parse_repo_languages(raw)
