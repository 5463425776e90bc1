"""Outbreak signals, assay drift and histories of results, on made-up rows."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from labtrail.operators import surveillance
from labtrail.plans import identity_jobs

START = dt.date(2024, 1, 1)


def test_a_count_equal_to_the_limit_is_no_signal(spark):
    # Seven days with 2 patients each have no spread, so 2 is the limit; 3 are more.
    rows = [(facility, (START + dt.timedelta(day)).strftime("%Y%m%d"), f"P{i}", "Detected")
            for facility, last in (("F", 2), ("H", 3)) for day in (*range(7), 9) for i in range(last if day == 9 else 2)]
    rows += [("G", "20240101", "P", "Notdetected"), ("G", "20240109", "P", "Detected"), ("G", "unknown", "P", "Detected"),
             (None, "20240101", "P", ""), (None, "20240110", "P", "Detected"), (None, "20240110", None, "Detected")]
    lab_obs = spark.createDataFrame(rows * 2, "sending_facility string, ob_dt_cleaned string, patient_id string, ob_value_noted string")
    found = {(r.sending_facility, r.day): r for r in surveillance.outbreak_signals(lab_obs).collect()}
    assert {key: r[2:] for key, r in found.items()} == {
        ("H", dt.date(2024, 1, 10)): (3, 2.0, 0.0), (None, dt.date(2024, 1, 10)): (1, 0.0, 0.0)}


def test_a_shifted_assay_is_found(spark, tmp_path):
    rng = np.random.default_rng(2)
    values = {week: rng.normal(30 if week < 6 else 33, 4, 3000).round(1).tolist() for week in range(8)}
    rows = [("ct", "cycles", x, START + dt.timedelta(7 * week + i % 7)) for week, own in values.items() for i, x in enumerate(own)]
    rows += [("rare", None, 1.0, START), ("rare", None, 2.0, START + dt.timedelta(7)), ("ct", "cycles", None, START),
             ("once", "", 1.0, START), ("ct", "cycles", 5.0, None)]
    observations = spark.createDataFrame(rows, "code string, units string, value_number double, day date")
    found = surveillance.assay_drift(observations, str(tmp_path)).collect()
    ct = {(r.week_start - START).days // 7: r for r in found if r.code == "ct"}
    assert sorted(ct) == list(range(1, 8))
    assert {week for week, r in ct.items() if r.drifted} == {6, 7}
    for week, r in ct.items():
        own, before = np.sort(values[week]), np.sort(np.concatenate([values[w] for w in range(max(0, week - 4), week)]))
        at = np.concatenate([own, before])
        exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(before, at, "right") / len(before)).max()
        assert abs(r.distance - exact) <= 0.02 and (r.n, r.baseline_n) == (len(own), len(before))
        for median, side in ((r.median, own), (r.baseline_median, before)):
            assert (side <= median).mean() >= 0.49 and (side >= median).mean() >= 0.49
    assert [(r.units, r.n, r.distance, r.drifted) for r in found if r.code == "rare"] == [(None, 1, 1.0, False)]


def test_patients_are_found_by_key_before_record_number(spark):
    patients = [("1PT7", "PT7"), ("1PT7", "PT7"), ("1X", "X"), ("2X", "X"), ("PT7b", "1X"), ("", ""), (None, "Z"), ("Y", "")]
    wanted = {"Patient/PT7": ("identifier", "1PT7"), "https://h/Patient/1PT7/_history/2": ("key", "1PT7"), "1PT7": ("key", "1PT7"),
              "Patient/X": ("ambiguous", None), "Patient/1X": ("key", "1X"), "Patient/": ("none", None), None: ("none", None),
              "": ("none", None), "PT7/x": ("none", None), "Patient/Z": ("none", None), "Patient/a/Patient/Y": ("key", "Y")}
    found = identity_jobs.resolve_patients(spark.createDataFrame([(r,) for r in wanted] * 2, "subject_reference string"),
                                           spark.createDataFrame(patients, "patient_id string, pid_3 string")).collect()
    assert len(found) == 2 * len(wanted)
    assert {r.subject_reference: (r.match, r.lab_patient_id) for r in found} == wanted
