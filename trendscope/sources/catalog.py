"""The scored languages and technologies.

Each catalog row is ``tag, kind, name``: a lower-case post tag, ``language`` or
``technology``, and the display name (for languages also the name used in the
repository language data).  The catalog keeps the tags exactly as the scoring rules
define them; CoffeeScript's tag is spelt ``coffeeccript`` there, so real
``coffeescript`` posts never count.  ``fix_typos=True`` corrects that one tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog rows whose tag is misspelt in the scoring rules: display name, tag as listed,
# corrected tag.
TAG_CORRECTIONS = (("CoffeeScript", "coffeeccript", "coffeescript"),)


def fix_catalog(catalog: DataFrame, fix_typos: bool = False) -> DataFrame:
    """The catalog as given, or with the misspelt tags corrected."""
    catalog = catalog.select("tag", "kind", "name")
    if not fix_typos:
        return catalog
    tag = F.col("tag")
    for name, wrong, right in TAG_CORRECTIONS:
        tag = F.when((F.col("name") == name) & (F.col("tag") == wrong), F.lit(right)).otherwise(tag)
    return catalog.select(tag.alias("tag"), "kind", "name")


def read_catalog(spark: SparkSession, path: str, fix_typos: bool = False) -> DataFrame:
    """Read a catalog table (parquet) with columns ``tag, kind, name``."""
    return fix_catalog(spark.read.parquet(path), fix_typos)
