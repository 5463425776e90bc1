"""Messages and times are parsed once per job, as parsing is most of the work."""

import datetime as dt
import io
import os
from contextlib import redirect_stdout

from labtrail.functions.time import hl7_instant, hl7_instant_minutes
from labtrail.plans import identity_jobs, quality_jobs
from labtrail.streaming import ingest
from support import data_root


def plan_of(df):
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_times_are_read_without_conditions(spark):
    at = lambda *a: dt.datetime(*a)
    cases = {"20240229": at(2024, 2, 29), "20230229": None, "202401022330-0500": at(2024, 1, 3, 4, 30), "202401022460": None,
             "20240102233015.1234567+0530": at(2024, 1, 2, 18, 0, 15, 123456), "20240102233015.": None, "2024010223": None,
             "20240102Z": None, " 20240102": None, "20240102+1900": None, "": None, None: None}
    times = spark.createDataFrame([(text,) for text in cases], "text string").select(
        "text", hl7_instant("text").alias("at"), hl7_instant_minutes("text").alias("minutes"))
    found = {r.text: (r.at, r.minutes) for r in times.collect()}
    assert found == {text: (at, at if text != "20240229" else None) for text, at in cases.items()}
    # Spark does not share what repeats inside the branches of a condition.
    assert "CASE" not in plan_of(times)


def test_window_counts_split_a_message_once(spark):
    lab = spark.read.parquet(os.path.join(data_root(), "sf0.001", "lab_messages.parquet"))
    assert plan_of(ingest.windowed_result_counts(lab)).count("split(message_content") == 1


def test_corrected_results_split_a_message_once(spark):
    corrected = quality_jobs.corrected_results(spark, os.path.join(data_root(), "sf0.001"))
    assert plan_of(corrected).count("split(message_content") == 1


def test_wordings_are_counted_before_they_are_compared(spark):
    labelled = identity_jobs.result_text_classifier(spark, os.path.join(data_root(), "sf0.001"))
    assert not [path for path in labelled.inputFiles() if "lab_messages" in path]
