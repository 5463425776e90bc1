"""Input tables of the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of characters other than these.
WORD_BREAKS = r"[\x20\x09-\x0D]"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for NULL."""
    pieces = F.size(F.split(text, WORD_BREAKS + "+"))
    edges = (F.regexp_like(text, F.lit("^" + WORD_BREAKS)).cast("int")
             + F.regexp_like(F.right(text, F.lit(1)), F.lit(WORD_BREAKS)).cast("int"))
    return F.when(F.length(text) > 0, pieces - edges).otherwise(0).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    A column named inside a lambda may be replaced by its expression, which
    would then run for every element; a lambda's own variable never is.
    """
    return F.transform(F.array(value), body)[0]
