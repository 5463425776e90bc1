"""Result histories, recoveries and the prescription joins.

A patient's lab results are ordered by analysis day, then analysis time,
message id and result class (all as text, ``''`` first). A *recovery* is a
``Notdetected`` result whose immediate predecessor in that order is
``Detected``; anything in between (an unsatisfactory or unclassified result)
cancels it.

Ordering work goes through ``labtrail.operators.ordered`` so that a patient
with a very large history is spread over many tasks. Joins to prescriptions
are equi-joins on ``patient_id``; when one side only has to *exist* or be
compared with an extreme, it is aggregated per patient first (partial
aggregation runs before the shuffle), so a hot patient contributes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.functions.time import day_number, valid_day
from labtrail.operators import intervals, ordered

DETECTED = "Detected"
NOT_DETECTED = "Notdetected"

# The order of a patient's lab history (after patient_id).
HISTORY_ORDER = ("ob_dt_cleaned", "observation_dt", "message_id", "ob_value_noted")
HISTORY_COLUMNS = ("message_id", "patient_id", "ob_dt_cleaned", "observation_dt", "ob_value_noted")


def sliced_history(lab_obs: DataFrame, slices: int | None = None, with_null_patients: bool = False,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """The narrow history columns, range-sliced on ``(patient_id, HISTORY_ORDER)``."""
    rows = lab_obs.select(*HISTORY_COLUMNS, *extra)
    if not with_null_patients:
        rows = rows.where(F.col("patient_id").isNotNull())
    return ordered.slice_by_order(rows, "patient_id", HISTORY_ORDER, slices)


def previous_result(lab_obs: DataFrame, slices: int | None = None, with_null_patients: bool = True) -> DataFrame:
    """Every lab row with ``prev_value_noted``: the class of the same patient's
    preceding row, NULL for the first. NULL patient ids form one group."""
    hist = sliced_history(lab_obs, slices, with_null_patients=with_null_patients)
    prev = ordered.with_previous(hist, "patient_id", HISTORY_ORDER, ["ob_value_noted"])
    return prev.select(*HISTORY_COLUMNS, F.col("prev_ob_value_noted").alias("prev_value_noted"))


def recovery_flag_column(noted: str = "ob_value_noted", prev: str = "prev_value_noted"):
    """1 for ``Notdetected`` right after ``Detected``, else 0 (never NULL)."""
    return F.when((F.col(noted) == NOT_DETECTED) & (F.col(prev) == DETECTED), F.lit(1)).otherwise(F.lit(0))


def recovery_flag(previous: DataFrame) -> DataFrame:
    """Adds ``qualify`` to the rows of ``previous_result``."""
    return previous.select("message_id", "patient_id", "ob_dt_cleaned", "ob_value_noted",
                           recovery_flag_column().cast("int").alias("qualify"))


def history_with_previous(lab_obs: DataFrame, slices: int | None = None) -> DataFrame:
    """Non-NULL-patient history rows with the previous row's class and day
    (``prev_value_noted``, ``prev_day``) and ``qualify``; keeps ``_slice``."""
    hist = sliced_history(lab_obs, slices)
    prev = ordered.with_previous(hist, "patient_id", HISTORY_ORDER, ["ob_value_noted", "ob_dt_cleaned"])
    return (prev.withColumnRenamed("prev_ob_value_noted", "prev_value_noted")
            .withColumnRenamed("prev_ob_dt_cleaned", "prev_day")
            .withColumn("qualify", recovery_flag_column().cast("int")))


def recovery_events(lab_obs: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per recovery: ``patient_id, message_id, ob_dt_cleaned`` plus
    ``positive_day`` (the day of the Detected row just before it)."""
    flagged = history_with_previous(lab_obs, slices).where(F.col("qualify") == 1)
    return flagged.select("patient_id", "message_id", "ob_dt_cleaned", F.col("prev_day").alias("positive_day"))


# Parts that the recoveries of one patient are counted in.
RECOVERY_PARTS = 64
MEDICATION_OUTPUT = ("patient_id", "resource_medicationReference_display", "resource_authoredOn_dt")


def recovered_medications(medications: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Every medication row joined to every recovery of the same patient.

    ``m`` medication rows and ``r`` recoveries give ``m x r`` rows, whatever
    the dates, duplicates kept."""
    return for_each_recovery(medications.select(*MEDICATION_OUTPUT), recoveries)


def for_each_recovery(rows: DataFrame, recoveries: DataFrame, parts: int = RECOVERY_PARTS) -> DataFrame:
    """``rows`` repeated once for each recovery of their ``patient_id``.

    Recoveries are counted in up to ``parts`` parts per patient, and only the
    counts are joined. The rows are then spread by patient and part before they
    are repeated, so a patient with very many recoveries is no single task."""
    counts = (recoveries.where(F.col("patient_id").isNotNull())
              .groupBy("patient_id", F.pmod(F.xxhash64(*recoveries.columns), F.lit(parts)).alias("_part"))
              .agg(F.count(F.lit(1)).alias("_times")))
    spread = rows.join(counts, "patient_id").repartition("patient_id", "_part")
    return (spread.withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))))
            .select(*rows.columns))


def recovered_requests(requests: DataFrame, recoveries: DataFrame) -> DataFrame:
    """The recovery join over every MedicationRequest entry:
    ``patient_id, request_id, drug, authored_day``."""
    return for_each_recovery(requests.select("patient_id", "request_id", "drug", "authored_day"), recoveries)


def meds_not_on_positive_day(medications: DataFrame, lab_obs: DataFrame) -> DataFrame:
    """Medication rows not written on a day the same patient was Detected
    (``day NOT IN (Detected days of the patient)``): a NULL day is dropped when
    the patient has any Detected day; a NULL patient is kept."""
    return meds_not_on_positive_day_rows(medications, lab_obs).select("resource_medicationReference_display", "patient_id")


def meds_before_negative(medications: DataFrame, lab_obs: DataFrame) -> DataFrame:
    """Medication rows written strictly before some Notdetected day of the same
    patient. "Before some" is "before the latest", so the lab side is reduced
    to one row per patient before the join."""
    latest_negative = (lab_obs.where((F.col("ob_value_noted") == NOT_DETECTED) & F.col("patient_id").isNotNull())
                       .groupBy("patient_id").agg(F.max("ob_dt_cleaned").alias("_last_neg")))
    m = medications.select("resource_medicationReference_display", "patient_id", "resource_authoredOn_dt")
    kept = m.join(latest_negative, "patient_id", "inner").where(F.col("resource_authoredOn_dt") < F.col("_last_neg"))
    return kept.select("resource_medicationReference_display", "patient_id")


def meds_treatment_candidates(medications: DataFrame, lab_obs: DataFrame) -> DataFrame:
    """Medication rows kept by both ``meds_not_on_positive_day`` and
    ``meds_before_negative``."""
    m = medications.select("resource_medicationReference_display", "patient_id", "resource_authoredOn_dt")
    not_on_positive = meds_not_on_positive_day_rows(m, lab_obs)
    latest_negative = (lab_obs.where((F.col("ob_value_noted") == NOT_DETECTED) & F.col("patient_id").isNotNull())
                       .groupBy("patient_id").agg(F.max("ob_dt_cleaned").alias("_last_neg")))
    kept = (not_on_positive.join(latest_negative, "patient_id", "inner")
            .where(F.col("resource_authoredOn_dt") < F.col("_last_neg")))
    return kept.select("resource_medicationReference_display", "patient_id")


def meds_not_on_positive_day_rows(m: DataFrame, lab_obs: DataFrame) -> DataFrame:
    """``meds_not_on_positive_day`` keeping all input columns."""
    detected_days = (lab_obs.where((F.col("ob_value_noted") == DETECTED) & F.col("patient_id").isNotNull())
                     .select(F.col("patient_id").alias("_p"), F.col("ob_dt_cleaned").alias("_d")).distinct())
    cond = (m["patient_id"] == detected_days["_p"]) & (
        m["resource_authoredOn_dt"].isNull() | (m["resource_authoredOn_dt"] == detected_days["_d"]))
    return m.join(detected_days, cond, "left_anti")


def meds_between_positive_and_negative(medications: DataFrame, recoveries: DataFrame) -> DataFrame:
    """For each recovery, the patient's medication rows whose 8-character day
    lies from the preceding Detected day through the recovery day (as text)."""
    rec = recoveries.select("patient_id", "positive_day", F.col("ob_dt_cleaned").alias("negative_day"),
                            day_number("positive_day").alias("_from"), day_number("ob_dt_cleaned").alias("_to"))
    meds = (medications.select(*MEDICATION_OUTPUT, day_number("resource_authoredOn_dt").alias("_day"))
            .where(F.length("resource_authoredOn_dt") == 8))
    # Texts other than dates may share a number, so the texts decide.
    return (intervals.join_containing(meds, rec, ["patient_id"], "_day", "_from", "_to")
            .where(F.col("resource_authoredOn_dt").between(F.col("positive_day"), F.col("negative_day")))
            .select(*MEDICATION_OUTPUT, "positive_day", "negative_day"))


def days_to_recovery(recoveries: DataFrame) -> DataFrame:
    """Calendar days from the preceding Detected day to each recovery; NULL
    when either day text is not a real ``yyyyMMdd`` date."""
    return recoveries.select(
        "patient_id", "message_id", "positive_day", F.col("ob_dt_cleaned").alias("negative_day"),
        F.datediff(valid_day("ob_dt_cleaned"), valid_day("positive_day")).cast("int").alias("days"),
    )


def relapse_events(lab_obs: DataFrame, slices: int | None = None) -> DataFrame:
    """Detected rows that come after at least one recovery of the same
    patient, with ``prior_recoveries`` counted along the history."""
    hist = history_with_previous(lab_obs, slices)
    counted = ordered.with_running_sum(hist, "patient_id", HISTORY_ORDER, "qualify", "prior_recoveries",
                                       inclusive=False)
    return (counted.where((F.col("ob_value_noted") == DETECTED) & (F.col("prior_recoveries") > 0))
            .select("patient_id", "message_id", "ob_dt_cleaned",
                    F.col("prior_recoveries").cast("long").alias("prior_recoveries")))


def result_transition_counts(lab_obs: DataFrame, slices: int | None = None) -> DataFrame:
    """Counts of (previous class, class) pairs along every patient's history."""
    hist = history_with_previous(lab_obs, slices).where(F.col("prev_value_noted").isNotNull())
    return (hist.groupBy(F.col("prev_value_noted").alias("from_value"), F.col("ob_value_noted").alias("to_value"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("patient_id").alias("patients")))


EPISODE_GAP_DAYS = 14


def test_episodes(lab_obs: DataFrame, gap_days: int = EPISODE_GAP_DAYS, slices: int | None = None) -> DataFrame:
    """Episodes of each patient's valid-day results: a new episode starts when
    a result's day is more than ``gap_days`` after the previous result's day."""
    rows = lab_obs.where(F.col("patient_id").isNotNull() & valid_day("ob_dt_cleaned").isNotNull())
    hist = ordered.slice_by_order(rows.select(*HISTORY_COLUMNS), "patient_id", HISTORY_ORDER, slices)
    prev = ordered.with_previous(hist, "patient_id", HISTORY_ORDER, ["ob_dt_cleaned"])
    starts = prev.withColumn(
        "_new", F.when(F.col("prev_ob_dt_cleaned").isNull()
                       | (F.datediff(valid_day("ob_dt_cleaned"), valid_day("prev_ob_dt_cleaned")) > gap_days), 1)
        .otherwise(0))
    numbered = ordered.with_running_sum(starts, "patient_id", HISTORY_ORDER, "_new", "episode")
    key = F.struct(*[F.col(c) for c in HISTORY_ORDER])
    return numbered.groupBy("patient_id", F.col("episode").cast("int").alias("episode")).agg(
        F.min("ob_dt_cleaned").alias("start_day"), F.max("ob_dt_cleaned").alias("end_day"),
        F.count(F.lit(1)).alias("tests"),
        F.sum(F.when(F.col("ob_value_noted") == DETECTED, 1).otherwise(0)).cast("long").alias("positives"),
        F.max_by(F.col("ob_value_noted") == NOT_DETECTED, key).alias("ended_negative"),
    )


def patient_current_status(lab_obs: DataFrame) -> DataFrame:
    """Each patient's last row in history order, and their number of rows.
    A plain aggregation: map-side partial results keep a hot patient cheap."""
    key = F.struct(*[F.col(c) for c in HISTORY_ORDER])
    last = F.max_by(F.struct("ob_dt_cleaned", "ob_value_noted", "message_id"), key)
    agg = (lab_obs.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
           .agg(last.alias("_last"), F.count(F.lit(1)).alias("results")))
    return agg.select("patient_id", F.col("_last.ob_dt_cleaned").alias("last_day"),
                      F.col("_last.ob_value_noted").alias("last_value_noted"),
                      F.col("_last.message_id").alias("last_message_id"), "results")


def last_results_per_patient(lab_obs: DataFrame, k: int = 3, slices: int | None = None) -> DataFrame:
    """The last ``k`` rows of each patient's history, ``recency`` 1 = latest."""
    hist = sliced_history(lab_obs, slices)
    last = ordered.last_rows(hist, "patient_id", HISTORY_ORDER, k)
    return last.select("patient_id", F.col("recency").cast("int").alias("recency"), "message_id",
                       "ob_dt_cleaned", "ob_value_noted")


def first_positive_per_patient(lab_obs: DataFrame) -> DataFrame:
    """Each patient's least Detected day and number of Detected rows."""
    pos = lab_obs.where(F.col("patient_id").isNotNull() & (F.col("ob_value_noted") == DETECTED)
                        & (F.col("ob_dt_cleaned") != ""))
    return pos.groupBy("patient_id").agg(F.min("ob_dt_cleaned").alias("first_positive_day"),
                                         F.count(F.lit(1)).alias("n_positive"))


def time_to_negative_curve(lab_obs: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long patients stay positive.

    A patient is followed from the first Detected day to the first later
    Notdetected day, or to the last day with any result if there is none. One
    row per number of days after which some patient turned negative. Rows
    without a patient or a real ``yyyyMMdd`` day take no part.
    """
    days = (lab_obs.select("patient_id", valid_day("ob_dt_cleaned").alias("day"), "ob_value_noted")
            .where("patient_id IS NOT NULL AND day IS NOT NULL").distinct())
    first = days.where(F.col("ob_value_noted") == DETECTED).groupBy("patient_id").agg(F.min("day").alias("start"))
    negative = (F.col("ob_value_noted") == NOT_DETECTED) & (F.col("day") > F.col("start"))
    followed = days.join(first, "patient_id").groupBy("patient_id", "start").agg(
        F.min(F.when(negative, F.col("day"))).alias("end"), F.max("day").alias("last"))
    times = followed.groupBy(F.datediff(F.coalesce("end", "last"), "start").alias("days")).agg(
        F.count(F.lit(1)).alias("patients"), F.count("end").alias("events"))
    # One row per number of days is left, so these windows need no partitions.
    from_here = Window.orderBy(F.desc("days"))
    so_far = Window.orderBy("days")
    at_risk, events = F.col("at_risk"), F.col("events")
    variance = F.sum(events / F.nullif(at_risk * (at_risk - events), F.lit(0))).over(so_far)
    return (times.withColumn("at_risk", F.sum("patients").over(from_here)).where("events > 0")
            .withColumn("still_positive", F.product(1 - events / at_risk).over(so_far))
            .withColumn("std_error", F.when(F.col("still_positive") > 0, F.col("still_positive") * F.sqrt(variance)))
            .select("days", "at_risk", "events", "still_positive", "std_error"))


def latest_result_before_prescription(medications: DataFrame, lab_obs: DataFrame,
                                      slices: int | None = None) -> DataFrame:
    """For each medication row (non-NULL patient, valid day), the day and class
    of the patient's last valid-day lab row on or before the prescription day.

    An as-of join done as one ordered pass: lab rows and prescriptions of a
    patient are merged into one sequence ordered by day, with lab rows before
    prescriptions of the same day, and each prescription takes the last lab
    row seen so far. The sequence is range-sliced like any history, so no
    patient is confined to one task and no pairs are formed."""
    labs = lab_obs.where(F.col("patient_id").isNotNull() & valid_day("ob_dt_cleaned").isNotNull()).select(
        "patient_id", F.col("ob_dt_cleaned").alias("_day"), F.lit(0).alias("_kind"),
        "observation_dt", "message_id", "ob_value_noted",
        F.struct(F.col("ob_dt_cleaned").alias("d"), F.col("ob_value_noted").alias("v")).alias("_lab"),
        F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("resource_authoredOn_dt"),
    )
    meds = medications.where(F.col("patient_id").isNotNull()
                             & valid_day("resource_authoredOn_dt").isNotNull()).select(
        "patient_id", F.col("resource_authoredOn_dt").alias("_day"), F.lit(1).alias("_kind"),
        F.lit("").alias("observation_dt"), F.lit("").alias("message_id"), F.lit("").alias("ob_value_noted"),
        F.lit(None).cast("struct<d:string,v:string>").alias("_lab"),
        "id", "resource_authoredOn_dt",
    )
    seq_order = ("_day", "_kind", "observation_dt", "message_id", "ob_value_noted")
    seq = ordered.slice_by_order(labs.unionByName(meds), "patient_id", seq_order, slices)
    carried = ordered.with_last_non_null(seq, "patient_id", seq_order, "_lab", "_asof")
    return carried.where(F.col("_kind") == 1).select(
        "id", "patient_id", "resource_authoredOn_dt",
        F.col("_asof.d").alias("result_day"), F.col("_asof.v").alias("result_value_noted"))


def meds_within_days_after_positive(requests: DataFrame, lab_obs: DataFrame, days: int = 14) -> DataFrame:
    """Pairs of a Detected lab row and a MedicationRequest of the same patient
    written 0 to ``days`` days after it (valid days only).

    A range join turned into an equi-join: each request is expanded into the
    ``days + 1`` positive days that would include it, and joined on
    ``(patient_id, day)``. The key includes the day, so a patient with many
    results is spread over many partitions and no patient-wide pairs are
    formed."""
    pos = (lab_obs.where(F.col("patient_id").isNotNull() & (F.col("ob_value_noted") == DETECTED))
           .select("patient_id", "message_id", F.col("ob_dt_cleaned").alias("positive_day"),
                   valid_day("ob_dt_cleaned").alias("_pos_date"))
           .where(F.col("_pos_date").isNotNull()))
    req = (requests.where(F.col("patient_id").isNotNull())
           .select("patient_id", "request_id", "drug", "authored_day", valid_day("authored_day").alias("_auth_date"))
           .where(F.col("_auth_date").isNotNull())
           .withColumn("days_after", F.explode(F.sequence(F.lit(0), F.lit(days))))
           .withColumn("_pos_date", F.date_sub("_auth_date", F.col("days_after"))))
    joined = pos.join(req, ["patient_id", "_pos_date"], "inner")
    return joined.select("patient_id", "message_id", "positive_day", "request_id", "drug", "authored_day",
                         F.col("days_after").cast("int").alias("days_after"))


def recovered_without_meds(recoveries: DataFrame, medications: DataFrame) -> DataFrame:
    """Patients with at least one recovery and no medication row at all."""
    per_patient = recoveries.groupBy("patient_id").agg(F.count(F.lit(1)).alias("recoveries"),
                                                       F.min("ob_dt_cleaned").alias("first_recovery_day"))
    med_patients = medications.select("patient_id").where(F.col("patient_id").isNotNull())
    return per_patient.join(med_patients, "patient_id", "left_anti")


def lab_fhir_patient_coverage(lab_obs: DataFrame, medications: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Per patient key found in lab results or prescriptions: row counts on
    each side, recoveries, and whether both sides have rows. Each side is
    aggregated to one row per patient before the outer join."""
    lab = lab_obs.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("lab_rows"))
    med = medications.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("med_rows"))
    rec = recoveries.groupBy("patient_id").agg(F.count(F.lit(1)).alias("recoveries"))
    both = lab.join(med, "patient_id", "full_outer").join(rec, "patient_id", "left")
    return both.select(
        "patient_id", F.coalesce("lab_rows", F.lit(0)).alias("lab_rows"),
        F.coalesce("med_rows", F.lit(0)).alias("med_rows"), F.coalesce("recoveries", F.lit(0)).alias("recoveries"),
        ((F.coalesce("lab_rows", F.lit(0)) > 0) & (F.coalesce("med_rows", F.lit(0)) > 0)).alias("in_both"),
    )


def top_drugs_among_recovered(recovered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised drug names of recovered_meds.
    Counting is an aggregation; ranking is a top-k over the per-drug rows."""
    from labtrail.functions.fhir import normalized_drug

    drugs = recovered.select("patient_id", normalized_drug("resource_medicationReference_display").alias("drug"))
    counts = drugs.where(F.col("drug").isNotNull()).groupBy("drug").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("patient_id").alias("patients"))
    top = counts.orderBy(F.col("rows").desc(), F.col("drug").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("drug").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "drug", "rows", "patients")
