"""Stage jobs without a SQL statement of their own: stamps, staged versus
unstaged runs, terminator independence and the wording classifier."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labtrail.plans import hl7_jobs, identity_jobs, pipelines
from labtrail.sources import landing
from support import data_root, rows_of


def folder(name="sf0.001"):
    return os.path.join(data_root(), name)


def test_ingest_stamp_is_one_value(spark):
    df = hl7_jobs.ingest_stamp(spark, folder())
    assert df.select("system_timestamp").distinct().count() == 1
    assert df.count() == landing.lab_messages(spark, folder()).count()


def test_staged_and_unstaged_runs_agree(spark, tmp_path):
    lab = landing.lab_messages(spark, folder("odd"))
    docs = landing.rx_documents(spark, folder("odd"))
    unstaged = pipelines.end_to_end(lab, docs)
    staged = pipelines.end_to_end(lab, docs, stage_root=str(tmp_path))
    assert rows_of(unstaged) == rows_of(staged)


SEGMENTS = st.lists(st.sampled_from([
    "MSH|^~\\&|A|FAC|||20240101120000||ORU^R01|X1|P|2.5.1",
    "PID|1||PT1^^^FAC^MR||Doe^Jo||19800101",
    "OBX|1|CWE|C^Code^L||R^Detected^L||||||F|||20240101|||||20240102",
    "OBX|10|CWE|C^Code^L||R^Notdetected^L||||||F|||20240101|||||20240103",
    "OBX|2|NM|CT^Ct^L||7.5|{Ct}|||||F",
    "DG1|1||D1^Flu^L",
]), min_size=0, max_size=6)


@settings(max_examples=15, deadline=None)
@given(SEGMENTS, st.sampled_from(["\r", "\n", "\r\n"]), st.booleans())
def test_extraction_does_not_depend_on_terminator(spark, segments, term, trailing):
    # Made-up messages built from fixed segment texts.
    text = term.join(segments) + (term if trailing else "")
    rows = [("f/a_Covid_1.txt", text), ("f/b_Covid_1.txt", "\n".join(segments))]
    df = spark.createDataFrame(rows, "file_path string, message_content string")
    out = pipelines.lab_obs_from_files(df, at="x").select(*pipelines.OBSERVATION_COLUMNS, "patient_id",
                                                           "message_type").collect()
    assert out[0] == out[1]


def test_classifier_on_held_out_wordings(spark):
    # Made-up wordings with hand labels, none of them in the curated table.
    held_out = [
        ("Specimen unsatisfactory for testing", "Specimen unsatisfactory"), ("Non concluant", "Inconclusive"),
        ("NOT DETECTED ", "Notdetected"), ("Detected ", "Detected"), ("positive result", "Detected"),
        ("negative result", "Notdetected"), ("Inconclusive - repeat", "Inconclusive"),
        ("Unsatisfactory specimen", "Specimen unsatisfactory"), ("Non détecté ", "Notdetected"),
        ("Indeterminate result", "Inconclusive"),
    ]
    values = spark.createDataFrame([(v,) for v, _ in held_out], "value string")
    training = landing.result_labels(spark, folder())
    got = {r.value: r.predicted_label for r in identity_jobs.classify_wordings(values, training).collect()}
    agree = sum(got[v] == label for v, label in held_out)
    assert agree / len(held_out) >= 0.8, got


def test_classifier_keeps_curated_labels(spark):
    training = landing.result_labels(spark, folder())
    values = training.select(F.concat(F.lit("  "), F.upper("result_text")).alias("value"))
    got = identity_jobs.classify_wordings(values, training).withColumn("norm", F.lower(F.trim("value")))
    expected = {r.result_text.lower(): r.label for r in training.collect()}
    assert all(expected[r.norm] == r.predicted_label for r in got.collect())


def test_glob_translation(spark):
    names = ["ORU_Covid_001.txt", "ORU_Covid_001.TXT", "ORU_Covid_001.hl7", "ORU_Covidxtxt", "a/b/x_Covid.txt"]
    df = spark.createDataFrame([(f"landing/{n}",) for n in names], "file_path string")
    kept = {r.file_path for r in landing.filter_file_glob(df, "*Covid*.txt").collect()}
    assert kept == {"landing/ORU_Covid_001.txt", "landing/a/b/x_Covid.txt"}
