"""FHIR resources, the research extract and loose files."""

import datetime as dt
import json
import os

import pytest
from labtrail.sources import landing

# An invented lab message with one line for each kind of value.
MESSAGE = "\r".join([
    "MSH|^~\\&|LAB|F1|||202405011200||ORU^R01|C1|P|2.5.1", "PID|1||PT7||Doe^Jo||19800101",
    "OBX|1|NM|1-8^Count||7.50|10*3/uL^x|||||F|||20240501080910.25-0500", "OBX|2|CWE|2-6^Virus||A^Detected||||||C",
    "OBX|3|ST|^||free text||||||?", "OBX|4|NM|3-4||<5|g||||P", "OBX|5|CE|4-2||", "OBX|6"])


def test_folders_are_listed_by_tasks(spark, tmp_path, monkeypatch):
    """Spark's own file readers keep every file name on the driver."""
    names = ["a/b/c/ORU_Covid_1.txt", "a/ORU_Covid_2.txt", "a/d e/ORU_Covid_3.txt", "a/b/other.txt", "_a/ORU_Covid_4.txt", ".ORU_Covid_5.txt"]
    for name in names:
        (tmp_path / "feed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "feed" / name).write_bytes(b"MSH|" + name.encode() + b"\r\n")
    monkeypatch.setattr(type(spark.read), "text", None)
    for folder in (str(tmp_path / "feed"), f"file:{tmp_path}/feed", f"file://{tmp_path}/feed"):
        found = {r.message_id: r.message_content for r in landing.scan_hl7_files(spark, folder).collect()}
        assert found == {f"file://{tmp_path}/feed/{name}": f"MSH|{name}\r\n" for name in names[:3]}
    assert landing.scan_fhir_files(spark, str(tmp_path / "feed" / "a"), "*", recursive=False).count() == 1
