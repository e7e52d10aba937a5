"""Parsed input with its invalid records set aside.

Every reader returns a ``Checked``: one DataFrame in which each input record carries
either its parsed fields or a reason why it cannot be used.  ``rows`` keeps the usable
records and ``rejects`` lists the others as ``(source, record, reason)``, so a bad line is
reported instead of failing the whole job.  Both views are lazy filters of the same plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REASON = "_reason"
RECORD = "_record"
QUARANTINE_SCHEMA = "source string, record string, reason string"


def evaluate_once(df: DataFrame, *cols) -> DataFrame:
    """Project ``cols`` so each is computed once per row.

    Catalyst pushes filters below projections by substituting the projected
    expressions into the filter, which repeats an expensive parse (JSON, XML, split)
    for every reference.  Filters cannot be pushed beneath a generator's output, so
    emitting the columns through ``inline(array(struct(...)))`` pins each computation
    to one evaluation while staying inside whole-stage code generation.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def json_value(column: str) -> F.Column:
    """The text of ``column`` as VARIANT; null unless it is exactly one JSON value.

    Spark's parser ignores what follows a value.  So the text is read as the first element of an array
    that a mark ends: anything beyond one value moves the mark or hides it.
    """
    mark = "end of value"
    listed = f"try_variant_get(try_parse_json('[' || {column} || ', \"{mark}\"]'), '$', 'array<variant>')"
    whole = f"size(a) = 2 and try_variant_get(a[1], '$', 'string') = '{mark}'"
    return F.expr(f"get(get(filter(array({listed}), a -> {whole}), 0), 0)")


@dataclass(frozen=True)
class Checked:
    """Parsed records of one source; ``_reason`` is null for usable records."""

    parsed: DataFrame
    source: str
    columns: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """Usable records only, in the reader's output columns."""
        return self.parsed.where(F.col(REASON).isNull()).select(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        """Unusable records as ``source, record, reason``."""
        return self.parsed.where(F.col(REASON).isNotNull()).select(
            F.lit(self.source).alias("source"),
            F.col(RECORD).alias("record"),
            F.col(REASON).alias("reason"),
        )

    def rows_or_fail(self) -> DataFrame:
        """All records; evaluating an unusable one raises an error naming its reason.

        The guard wraps every output column, so it fires even when a later filter on
        one of those columns would otherwise remove the bad record first.
        """
        bad = F.col(REASON).isNotNull()
        message = F.concat(F.lit(f"invalid {self.source} record: "), F.col(REASON))
        return self.parsed.select(
            *[F.when(bad, F.raise_error(message)).otherwise(F.col(c)).alias(c) for c in self.columns]
        )

    def compact(self) -> "Checked":
        """The same records with the raw text kept only for rejects (for materialising)."""
        bad = F.col(REASON).isNotNull()
        parsed = self.parsed.select(*self.columns, F.when(bad, F.col(RECORD)).alias(RECORD), REASON)
        return Checked(parsed, self.source, self.columns)

    def checkpoint(self) -> "Checked":
        """Materialise the parsed records in the session's checkpoint folder."""
        return Checked(self.parsed.checkpoint(), self.source, self.columns)

    def where(self, condition) -> "Checked":
        """Restrict the records (usable or not) before either view is taken."""
        return Checked(self.parsed.where(condition), self.source, self.columns)
