"""Rules of the jobs, with rows and results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labtrail.functions import fhir as fx
from labtrail.operators import cohort
from labtrail.plans import cohort_jobs, fhir_jobs, pipelines, quality_jobs, report_jobs
from labtrail.sources import landing
from support import tables_dir

DAY = dt.datetime(2024, 5, 1, 12)


def hl7(patient: str, day: str, result: str, status: str = "F") -> str:
    """An invented lab message."""
    return "\r".join([f"MSH|^~\\&|LAB|F1|||{day}1200||ORU^R01|C{day}|P|2.5.1", f"PID|1||{patient}||Doe^Jo||19800101",
                      f"OBX|1|CWE|94500-6^test||X^{result}||||||{status}|||||||||{day}120000"])


def rx(patient: str, day: str, drug: str) -> str:
    """An invented prescription document."""
    return ('{"resourceType": "Bundle", "id": "b", "entry": [{"resource": {"resourceType": "MedicationRequest", '
            f'"id": "r", "medicationReference": {{"display": "{drug}"}}, "subject": {{"reference": "Patient/{patient}"}}, '
            f'"authoredOn": "{day[:4]}-{day[4:6]}-{day[6:]}"}}}}]}}')


@pytest.fixture
def feed(spark, tmp_path):
    """A folder of small landing tables."""
    lab = [("landing/hl7/a/ORU_Covid_1.txt", DAY, hl7("P1", "20240501", "Detected")),
           ("landing/hl7/a/ORU_Covid_2.txt", DAY, hl7("P1", "20240509", "Notdetected")),
           ("landing/hl7/a/ORU_Covid_3.txt", DAY, "")]
    docs = [("1.json", DAY, rx("1P1", "20240503", "Drug A")), ("2.json", DAY, rx("1P1", "20240504", "  ")),
            ("3.json", DAY, rx("1P1", "20240504", "Drug B") + " trailing")]
    spark.createDataFrame(lab, "file_path string, arrived_at timestamp, message_content string").write.parquet(
        str(tmp_path / "lab_messages.parquet"))
    spark.createDataFrame(docs, "file_path string, arrived_at timestamp, json_text string").write.parquet(
        str(tmp_path / "rx_documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(("text", "whole"), [
    ('{"id": "x"}', True), (' {"id": "x"} \n', True), ('{}', True), ('{"id": "x"} trailing', False),
    ('{"id": "x"}{"id": "y"}', False), ('{"id": "x"}, {"id": "y"}', False), ('{"id": "x"', False), ("[]", False),
    ("", False), ('{"id": "x"}]', False), ('{"id": "x"}] trailing', False), ('{"id": "x"}}', False), ("{'id': 'x'}", False),
    ('{"id": "x", "a": [1, {"b": null}], "a": 2}', True), ('{"id": "x", "a": "\n"}', False), ('{"id": "x", "a": }', False)])
def test_only_one_whole_object_is_a_document(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(fx.is_json_object("t"), fx.parse_document("t")).first()
    assert (bool(row[0]), row[1] is not None) == (whole, whole)


def test_views_have_all_columns_of_the_stage_tables(spark, feed):
    rows = cohort_jobs.sql_over_views(spark, feed, "SELECT ob_values, message_type FROM lab_obs").collect()
    assert len(rows) == 3
    assert cohort_jobs.sql_over_views(spark, feed, "SELECT id, resource_authoredOn FROM medications").count() == 3


def test_blank_drug_names_count_as_a_drug(spark, feed):
    assert [r["drugs"] for r in fhir_jobs.prescriptions_per_patient(spark, feed).collect()] == [2]


def test_one_patient_with_most_recoveries_gives_every_pair(spark):
    meds = spark.createDataFrame([("Q", "d1", "20240101"), ("Q", "d1", "20240101"), ("Q", "d2", None), ("R", "d3", None),
                                  (None, "d4", None)], ", ".join(f"{c} string" for c in cohort.MEDICATION_OUTPUT))
    recoveries = spark.range(5000).select(F.lit("Q").alias("patient_id"), F.col("id").cast("string").alias("message_id"))
    recoveries = recoveries.union(spark.createDataFrame([("R", "x"), (None, "y")], "patient_id string, message_id string"))
    found = cohort.recovered_medications(meds, recoveries).groupBy("resource_medicationReference_display").count()
    assert {tuple(r) for r in found.collect()} == {("d1", 10000), ("d2", 5000), ("d3", 1)}


@pytest.mark.parametrize("job", [quality_jobs.late_arrival_report, report_jobs.facility_positivity_by_month])
def test_report_filters_do_not_parse_messages(spark, job):
    plan = job(spark, tables_dir("0.001"))._jdf.queryExecution().toString()
    assert "message_content" not in plan


@pytest.mark.parametrize("job", [quality_jobs.duplicate_deliveries, quality_jobs.corrected_results])
def test_no_text_is_shuffled(spark, feed, job):
    plan = job(spark, feed)._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[:plan.rindex("Exchange")]
    assert "message_content" not in above_scan and "json_text" not in above_scan


def test_loose_files_become_recovered_prescriptions(spark, tmp_path):
    lab, docs = tmp_path / "hl7", tmp_path / "fhir"
    lab.mkdir(), docs.mkdir()
    (lab / "ORU_Covid_1.txt").write_text(hl7("P1", "20240501", "Detected"))
    (lab / "ORU_Covid_2.txt").write_text(hl7("P1", "20240509", "Notdetected"))
    (lab / "ORU_Covid_3.txt").write_text("")  # a file without bytes gives no row
    (lab / "ADT_1.txt").write_text(hl7("P1", "20240511", "Detected"))
    (docs / "1.json").write_text(rx("1P1", "20240503", "Drug A"))
    files = landing.scan_hl7_files(spark, str(lab))
    assert files.count() == 2
    found = pipelines.end_to_end(files.withColumnRenamed("message_id", "file_path"),
                                 landing.scan_fhir_files(spark, str(docs)), stage_root=str(tmp_path / "stages"))
    assert [tuple(r) for r in found.collect()] == [("1P1", "Drug A", "20240503")]
