import glob
import os
import subprocess
import sys

import pytest
from trendscope.plans import report as rp

DOCS = "table string, _id string, time string, language string, score double"


def test_publish_needs_a_destination(spark):
    docs = spark.createDataFrame([], DOCS)
    with pytest.raises(ValueError):
        rp.publish_tables(docs)


def files_of(folder):
    return {(p, os.stat(p).st_mtime_ns) for p in glob.glob(f"{folder}/*.parquet")}
