"""Large JSON documents are read or refused, never taken for invalid ones."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dayledger.functions.json import single_object


def _is_object(spark, strings: int, end: str) -> bool:
    """Whether a made-up document with so many strings of 15 MB is an object."""
    item = F.concat(F.lit('"'), F.repeat(F.lit("x"), F.lit(15_000_000)), F.lit('",'))
    text = F.concat(F.lit('{"a":['), F.repeat(item, F.lit(strings)), F.lit("1]" + end))
    return spark.range(1).select(single_object(text).isNotNull()).first()[0]


def test_large_documents(spark):
    assert _is_object(spark, 2, "}")
    assert not _is_object(spark, 2, "")


def test_too_large_document_fails():
    """Needs more memory than the session of the other tests has."""
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--driver-memory 6g --conf spark.ui.enabled=false pyspark-shell"}
    run = subprocess.run([sys.executable, "-m", __name__], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode != 0
    assert "valid but too large" in run.stderr


if __name__ == "__main__":
    _is_object(SparkSession.builder.master("local[1]").getOrCreate(), 9, "}")
