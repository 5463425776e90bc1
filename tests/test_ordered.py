"""The sliced ordered-history operators agree with a plain per-group window,
including when one group holds most rows and spans many slices."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labtrail.operators import ordered
from support import rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: group "hot" holds most of them, NULL is a group too.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        g = "hot" if i % 5 else rnd.choice(["a", "b", "c", None])
        rows.append((g, f"{rnd.randint(0, 40):03d}", f"m{i:04d}", rnd.choice(["D", "N", "U", ""]),
                     rnd.randint(0, 1)))
    rows += [rows[3], rows[3]]  # exact repeats
    return spark.createDataFrame(rows, "g string, day string, mid string, v string, flag int")


ORDER = ["day", "mid", "v"]


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_previous_matches_plain_window(spark, skewed, slices):
    w = Window.partitionBy("g").orderBy(*ORDER)
    expected = skewed.withColumn("prev_v", F.lag("v").over(w))
    got = ordered.with_previous(ordered.slice_by_order(skewed, "g", ORDER, slices), "g", ORDER, ["v"]).drop("_slice")
    cols = ["g", "day", "mid", "v", "flag", "prev_v"]
    assert rows_of(got, cols) == rows_of(expected, cols)


@pytest.mark.parametrize("slices", [1, 4, 16])
def test_running_sum_matches_plain_window(spark, skewed, slices):
    w = Window.partitionBy("g").orderBy(*ORDER, "flag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = skewed.withColumn("total", F.sum("flag").over(w))
    sliced = ordered.slice_by_order(skewed, "g", ORDER + ["flag"], slices)
    got = ordered.with_running_sum(sliced, "g", ORDER + ["flag"], "flag", "total").drop("_slice")
    cols = ["g", "day", "mid", "v", "flag", "total"]
    assert rows_of(got, cols) == rows_of(expected, cols)


@pytest.mark.parametrize("slices", [1, 5])
def test_last_non_null_matches_plain_window(spark, skewed, slices):
    src = skewed.withColumn("x", F.when(F.col("flag") == 1, F.col("mid")))
    w = Window.partitionBy("g").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = src.withColumn("last_x", F.last("x", ignorenulls=True).over(w))
    got = ordered.with_last_non_null(ordered.slice_by_order(src, "g", ORDER, slices), "g", ORDER, "x", "last_x")
    cols = ["g", "day", "mid", "v", "last_x"]
    assert rows_of(got.drop("_slice"), cols) == rows_of(expected, cols)


def test_last_rows_matches_plain_window(spark, skewed):
    w = Window.partitionBy("g").orderBy(*[F.col(c).desc() for c in ORDER])
    expected = skewed.withColumn("recency", F.row_number().over(w)).where("recency <= 3")
    got = ordered.last_rows(ordered.slice_by_order(skewed, "g", ORDER, 12), "g", ORDER, 3)
    cols = ["g", "day", "mid", "v", "recency"]
    assert rows_of(got, cols) == rows_of(expected, cols)
