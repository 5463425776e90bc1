"""labtrail: clinical lab-feed analytics on Spark.

HL7 v2 lab messages and FHIR prescription documents are loaded as DataFrames,
turned into stage tables (``messages``, ``lab_obs``, ``medications``,
``recovered_meds``) with built-in Spark expressions, and joined to find the
medications of patients whose test results went from positive to negative.

Subpackages:

* ``functions``  column expressions (HL7 field access, FHIR paths, time parsing)
* ``sources``    landing tables, whole-file scans, JSON, JDBC and Parquet stages
* ``operators``  table-level jobs over DataFrames (extraction, cohort logic)
* ``plans``      the stage pipelines and the runnable jobs over a table folder
* ``streaming``  incremental ingest and continuously maintained results
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
