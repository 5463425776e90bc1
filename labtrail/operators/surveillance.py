"""Signals in the feed: outbreaks at facilities and drifting assays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.functions.time import valid_day
from labtrail.operators.cohort import DETECTED
from labtrail.sources import stage


def outbreak_signals(lab_obs: DataFrame) -> DataFrame:
    """Days on which a facility has more positive patients than the mean of its
    days 9 to 3 before, plus three standard deviations.

    ``lab_obs`` has ``sending_facility``; NULL is a facility of its own. Only days
    with a positive patient can be signals, so the days without any are not
    filled in: the sums over the seven days take them as 0. Days less than 9 days
    after a facility's first one are not judged. The comparison is made in whole
    numbers, as both sides are often equal."""
    detected = F.when(F.col("ob_value_noted") == DETECTED, F.col("patient_id"))
    days = (lab_obs.withColumn("_day", F.unix_date(valid_day("ob_dt_cleaned"))).where(F.col("_day").isNotNull())
            .groupBy("sending_facility", "_day").agg(F.countDistinct(detected).alias("positives")))
    facility = Window.partitionBy("sending_facility")
    before = facility.orderBy("_day").rangeBetween(-9, -3)
    sums = days.select(
        "sending_facility", "_day", "positives", F.min("_day").over(facility).alias("_first"),
        F.coalesce(F.sum("positives").over(before), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum(F.col("positives") * F.col("positives")).over(before), F.lit(0)).alias("_squares"))
    above, spread = 7 * F.col("positives") - F.col("_sum"), 7 * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return (sums.where((F.col("_day") - F.col("_first") >= 9) & (above > 0) & (2 * above * above > 21 * spread))
            .select("sending_facility", F.date_from_unix_date("_day").alias("day"), "positives",
                    (F.col("_sum") / 7).alias("baseline_mean"), F.sqrt(spread / 42).alias("baseline_sd")))


# Sketches of this size misjudge a share by less than half a percent. Both sides are
# compared at each half percent of their values.
SKETCH_SIZE, STEPS = 1000, 200


def assay_drift(observations: DataFrame, work_dir: str) -> DataFrame:
    """Weeks in which the numbers of a test are spread differently than in the
    four weeks before, by the test of Kolmogorov and Smirnov at 1 %.

    ``observations`` has ``code, units, value_number`` and ``day``, a date. The
    values of a code and week become one quantile sketch, and the baselines are
    merged from those, so a frequent test costs one sketch for each task and
    week. ``distance`` is off by 0.02 at most, and a median by one percent of the
    values; the numbers of values are exact."""
    keys = ["code", "units", "week_start"]
    weeks = stage.stage_and_reload(
        observations.where("value_number IS NOT NULL AND day IS NOT NULL")
        .groupBy("code", "units", F.to_date(F.date_trunc("week", "day")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value_number", SKETCH_SIZE).alias("_own")),
        f"{work_dir}/weeks")
    baselines = (weeks.withColumn("week_start", F.explode(F.array(*[F.date_add("week_start", 7 * k) for k in range(1, 5)])))
                 .groupBy(*keys).agg(F.sum("n").alias("baseline_n"), F.kll_merge_agg_double("_own").alias("_before")))
    both = weeks.alias("w").join(baselines.alias("b"), F.expr(
        "w.code <=> b.code AND w.units <=> b.units AND w.week_start = b.week_start")).select(
        "w.code", "w.units", "w.week_start", "n", "baseline_n", "_own", "_before")
    steps = F.array(*[F.lit(k / STEPS) for k in range(1, STEPS + 1)])
    quantiles = both.withColumn("_a", F.kll_sketch_get_quantile_double("_own", steps)).withColumn(
        "_b", F.kll_sketch_get_quantile_double("_before", steps))
    # The share of values up to x is the number of quantiles up to x.
    upto = lambda side, x: F.size(F.filter(side, lambda q: q <= x))
    gaps = F.transform(F.array_distinct(F.concat("_a", "_b")), lambda x: F.abs(
        upto("_a", x) - upto("_b", x)))
    return quantiles.withColumn("distance", F.array_max(gaps) / STEPS).select(
        *keys, "n", "baseline_n", F.kll_sketch_get_quantile_double("_own", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_double("_before", F.lit(0.5)).alias("baseline_median"), "distance",
        (F.col("distance") > 1.63 * F.sqrt(1 / F.col("n") + 1 / F.col("baseline_n"))).alias("drifted"))
