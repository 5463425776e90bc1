"""What patients were prescribed around their infections, and how they fared."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions.fhir import normalized_drug
from labtrail.functions.time import valid_day
from labtrail.operators import intervals
from labtrail.operators.cohort import DETECTED, NOT_DETECTED
from labtrail.sources import stage

GRACE_DAYS = 14


def patient_episode_medications(episodes: DataFrame, requests: DataFrame, grace: int = GRACE_DAYS) -> DataFrame:
    """Prescriptions written from the start of a test episode until ``grace`` days
    after its end, one row for each episode and prescription."""
    spans = episodes.select(
        "patient_id", "episode", "start_day", "end_day", F.unix_date(valid_day("start_day")).alias("_start"),
        (F.unix_date(valid_day("end_day")) + grace).alias("_end"))
    written = requests.select("patient_id", "request_id", "drug", "authored_day",
                              F.unix_date(valid_day("authored_day")).alias("_day"))
    found = intervals.join_containing(written, spans, ["patient_id"], "_day", "_start", "_end")
    return found.select("patient_id", "episode", "start_day", "end_day", "request_id", "drug", "authored_day",
                        (F.col("_day") - F.col("_start")).cast("int").alias("days_from_start"))


def frequent_drug_combinations(requests: DataFrame, recoveries: DataFrame, work_dir: str,
                               least_share: float = 0.01) -> DataFrame:
    """Sets of two or more drugs that at least two recovered patients, and at
    least ``least_share`` of them, were all prescribed.

    Patients with a recovery and a named drug count. FP-growth finds the sets
    from conditional trees, which are built in parallel, and never lists the
    subsets of one patient's drugs. ``lift`` is the share of patients with the
    whole set, divided by what it would be if its drugs were prescribed
    independently."""
    recovered = recoveries.select("patient_id").distinct()
    baskets = stage.stage_and_reload(
        requests.select("patient_id", normalized_drug("drug").alias("drug")).where(F.col("drug").isNotNull())
        .join(recovered, "patient_id").groupBy("patient_id").agg(F.collect_set("drug").alias("items"))
        .select("items"), f"{work_dir}/baskets")
    patients = baskets.count()
    least = max(2, math.ceil(least_share * patients))
    if least > 2 and (least - 1) / patients >= least_share:
        least -= 1  # the product was rounded up
    # FP-growth multiplies again; half a patient less keeps that from rounding.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(patients, 1))).fit(baskets)
    sets = stage.stage_and_reload(model.freqItemsets.where(F.col("freq") >= least), f"{work_dir}/sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("drug"), F.col("freq").alias("alone"))
    wanted = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("drugs"), F.col("freq").alias("patients"))
    shares = (wanted.select("drugs", "patients", F.explode("drugs").alias("drug")).join(single, "drug")
              .groupBy("drugs", "patients").agg(F.sort_array(F.collect_list("alone")).alias("alone")))
    independent = F.aggregate("alone", F.lit(1.0), lambda product, n: product * n / patients)
    return shares.select("drugs", "patients", (F.col("patients") / patients).alias("share"),
                         (F.col("patients") / patients / independent).alias("lift"))


def drug_recovery_comparison(lab_obs: DataFrame, requests: DataFrame, recovery_days: int = 28,
                             drug_days: int = 14) -> DataFrame:
    """For each drug, recoveries among patients who took it and who did not.

    Patients are followed from their first Detected day. They recovered if a
    Notdetected result came 1 to ``recovery_days`` days later, and took a drug if
    it was prescribed 0 to ``drug_days`` days later. Those without a drug are
    the rest of all patients, so no table of patients and drugs is made. The
    ratio has a 95 % confidence interval."""
    days = lab_obs.select("patient_id", "ob_value_noted", F.unix_date(valid_day("ob_dt_cleaned")).alias("day")).where(
        "patient_id IS NOT NULL AND day IS NOT NULL")
    first = days.where(F.col("ob_value_noted") == DETECTED).groupBy("patient_id").agg(F.min("day").alias("first"))
    negative = (days.where(F.col("ob_value_noted") == NOT_DETECTED).select("patient_id", "day").distinct()
                .join(first, "patient_id").where(F.col("day") - F.col("first") > 0)
                .where(F.col("day") - F.col("first") <= recovery_days).select("patient_id").distinct()
                .withColumn("_recovered", F.lit(1)))
    cohort = first.join(negative, "patient_id", "left").select("patient_id", "first",
                                                               F.coalesce("_recovered", F.lit(0)).alias("recovered"))
    taken = (requests.select("patient_id", normalized_drug("drug").alias("drug"),
                             F.unix_date(valid_day("authored_day")).alias("day"))
             .where("drug IS NOT NULL AND day IS NOT NULL").distinct().join(cohort, "patient_id")
             .where((F.col("day") - F.col("first")).between(0, drug_days)).select("patient_id", "drug", "recovered").distinct())
    exposed = taken.groupBy("drug").agg(F.count(F.lit(1)).alias("exposed"), F.sum("recovered").alias("exposed_recovered"))
    # One row, so the join copies it to every drug.
    total = cohort.agg(F.count(F.lit(1)).alias("_all"), F.coalesce(F.sum("recovered"), F.lit(0)).alias("_recovered"))
    counts = exposed.join(F.broadcast(total)).select(
        "drug", "exposed", "exposed_recovered", (F.col("_all") - F.col("exposed")).alias("unexposed"),
        (F.col("_recovered") - F.col("exposed_recovered")).alias("unexposed_recovered"))
    a, n, b, m = (F.col(c) for c in ("exposed_recovered", "exposed", "unexposed_recovered", "unexposed"))
    with_ratio = counts.withColumn("risk_ratio", F.when(b > 0, a / n / (b / m)))
    error = F.when((a > 0) & (b > 0), F.sqrt(1 / a - 1 / n + 1 / b - 1 / m))
    return with_ratio.withColumn("ci_low", F.col("risk_ratio") * F.exp(-1.96 * error)).withColumn(
        "ci_high", F.col("risk_ratio") * F.exp(1.96 * error))
