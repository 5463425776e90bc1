"""Hand-written edge cases for the extraction and recovery rules.
All messages, documents and ids below are made up for the tests."""

import json

from pyspark.sql import functions as F

from labtrail.operators import cohort
from labtrail.operators import hl7 as ops
from labtrail.plans import pipelines
from support import rows_of


def msgs(spark, *contents):
    rows = [(f"p/m{i}_Covid_x.txt", c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_path string, message_content string")


def lab_obs(spark, *contents):
    return pipelines.lab_obs_from_files(msgs(spark, *contents), at="t").orderBy("message_id").collect()


def test_patient_key_joins_first_components(spark):
    (r,) = lab_obs(spark, "MSH|^~\\&|A|F|||1||ORU^R01|1|P|2.5.1\rPID|1|A^x|B^y")
    assert r.patient_id == "1AB" and r.message_type == "ORU"


def test_missing_or_short_segments_give_null_keys(spark):
    rows = lab_obs(spark, "OBX|1|CWE|C||R^Detected^L", "MSH|^~\\&|A\rPID|1", "")
    assert [r.patient_id for r in rows] == [None, None, None]
    assert [r.message_type for r in rows] == [None, None, None]
    assert rows[2].ob_values == "" and rows[2].observation_dt == "" and rows[2].ob_value_noted == ""


def test_obx_sorted_as_text_and_values(spark):
    content = "\n".join([
        "OBX|1|NM|C||7.5||||||F||||||||20240102",
        "OBX|2|SN|C||<^3||||||F",
        "OBX|10|CWE|C||R^Detected^L||||||F||||||||20240109",
    ])
    (r,) = lab_obs(spark, content)
    assert r.ob_values == "Detected||3|"
    assert r.observation_dt == "20240109" and r.ob_dt_cleaned == "20240109"


def test_result_class_is_ordered_case_sensitive_substring(spark):
    def cls(value):
        (r,) = lab_obs(spark, f"OBX|1|CWE|C||R^{value}^L")
        return r.ob_value_noted
    assert cls("Detected") == "Detected"
    assert cls("Not detected") == ""
    assert cls("Not Detected") == "Detected"
    (r,) = lab_obs(spark, "OBX|1|CWE|C||R^Detected^L\rOBX|2|CWE|C||R^Notdetected^L")
    assert r.ob_value_noted == "Notdetected"


def test_pid_repetition_not_split(spark):
    df = msgs(spark, "PID|1||A~B", "PID|1||A^^^X~B")
    out = ops.hl7_patient_identifiers(df.withColumnRenamed("file_path", "message_id")).orderBy("message_id")
    assert [r.pid_3 for r in out.collect()] == ["A~B", "A"]


def test_fhir_edge_cases(spark):
    from labtrail.operators.fhir import medications_from_documents

    def bundle(entries):
        return json.dumps({"resourceType": "Bundle", "id": "B", "entry": entries})

    def mr(subject, authored, display="drug"):
        return {"resource": {"resourceType": "MedicationRequest", "medicationReference": {"display": display},
                             "subject": {"reference": subject}, "authoredOn": authored}}

    docs = [bundle([mr("Patient/7/_history/2", "2024-06"), mr("Patient/8", "2024-01-01")]),
            bundle([mr("https://h/Patient/7", "2024-03-05T22:30:00.000-05:00")]),
            bundle([mr("urn:uuid:1", "03/05/2024")]), bundle([]), '{"resourceType": "Bundle", "id": "B", "ent',
            json.dumps({"resourceType": "DiagnosticReport", "id": "R"})]
    df = spark.createDataFrame([(d,) for d in docs], "json_text string")
    out = medications_from_documents(df).collect()
    assert [(r.patient_id, r.resource_authoredOn_dt) for r in out] == [
        ("7", "202406"), ("", "20240305"), (None, "03/05/2024"), (None, None), (None, None), (None, None)]
    assert out[4].id is None and out[5].id == "R"


def history(spark, patient_results):
    rows = [(f"m{i:03d}", p, f"2024010{d}", f"2024010{d}1200", v)
            for i, (p, d, v) in enumerate(patient_results)]
    return spark.createDataFrame(rows, "message_id string, patient_id string, ob_dt_cleaned string, "
                                       "observation_dt string, ob_value_noted string")


def recoveries_per_patient(spark, patient_results, slices=3):
    rec = cohort.recovery_events(history(spark, patient_results), slices)
    return {r.patient_id: r["count"] for r in rec.groupBy("patient_id").count().collect()}


def test_recovery_needs_adjacent_detected_then_notdetected(spark):
    D, N, U = "Detected", "Notdetected", "Specimen unsatisfactory"
    cases = {"a": [D, N], "b": [D, N, D], "c": [D, N, N], "d": [N], "e": [N, D], "f": [D, U, N], "g": [D, N, D, N]}
    rows = [(p, day + 1, v) for p, vs in cases.items() for day, v in enumerate(vs)]
    assert recoveries_per_patient(spark, rows) == {"a": 1, "b": 1, "c": 1, "g": 2}


def test_join_keeps_every_pair(spark):
    D, N = "Detected", "Notdetected"
    lab = history(spark, [("p", 1, D), ("p", 2, N), ("p", 3, D), ("p", 4, N)])
    meds = spark.createDataFrame([("p", "x", "20240101"), ("p", "y", "20990101"), (None, "z", "1")],
                                 "patient_id string, resource_medicationReference_display string, "
                                 "resource_authoredOn_dt string")
    out = pipelines.build_recovered_meds(lab, meds, slices=2)
    assert out.count() == 4 and rows_of(out.select("resource_medicationReference_display")) == {("x",): 2, ("y",): 2}


def test_not_in_semantics_for_null_days(spark):
    lab = history(spark, [("p", 1, "Detected")])
    meds = spark.createDataFrame([("p", None), ("p", "20240101"), ("p", "20240102"), ("q", None), (None, "x")],
                                 "patient_id string, resource_authoredOn_dt string").withColumn(
        "resource_medicationReference_display", F.lit("d"))
    kept = cohort.meds_not_on_positive_day(meds, lab).collect()
    assert sorted((r.patient_id or "-") for r in kept) == ["-", "p", "q"]


def test_curve_counts_patients_never_seen_negative(spark):
    rows = [("a", "20240101", "Detected"), ("a", "20240104", "Notdetected"), ("a", "20240104", "Notdetected"),
            ("b", "20240101", "Detected"), ("b", "20240103", ""), ("c", "20240110", "Detected"),
            ("c", "20240115", "Notdetected"), ("d", "20240101", "Detected"), ("d", "20240109", "Detected"),
            ("e", "20240101", "Notdetected"), ("f", "20241301", "Detected"), (None, "20240101", "Detected")]
    obs = spark.createDataFrame(rows, "patient_id string, ob_dt_cleaned string, ob_value_noted string")
    got = {r.days: (r.at_risk, r.events, round(r.still_positive, 6), round(r.std_error, 6))
           for r in cohort.time_to_negative_curve(obs).collect()}
    assert got == {3: (3, 1, 0.666667, 0.272166), 5: (2, 1, 0.333333, 0.272166)}
    alone = obs.where("patient_id = 'a'")
    assert [(r.still_positive, r.std_error) for r in cohort.time_to_negative_curve(alone).collect()] == [(0.0, None)]
