"""Sources: landing tables and whole-file scans.

Two ways to get raw deliveries into a DataFrame:

* Landing *tables*: one Parquet table per feed with the file path, the arrival
  instant and the whole file text (``lab_messages`` and ``rx_documents``).
  This is the recommended layout at scale: listing and opening millions of
  small files is the main cost of a file-per-message feed, so files are landed
  into a columnar table once and every later job reads only the columns it
  needs.
* Whole-file scans of a folder, one row per file with its path, for feeds that
  still arrive as loose files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.functions import fhir as fhir_fn
from labtrail.functions import hl7 as hl7_fn
from labtrail.sources import loose_files

LAB_MESSAGES = "lab_messages"
RX_DOCUMENTS = "rx_documents"
RESULT_LABELS = "result_labels"

# File-name glob that selects the viral-panel lab files for the recovery flow.
COVID_GLOB = "*Covid*.txt"


# Session setting: a number of partitions to spread raw landing tables over
# before they are parsed. Unset by default, so tables keep their input splits.
SCAN_PARTITIONS_KEY = "labtrail.scan.partitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables.

    ``labtrail.scan.partitions`` helps where a table is one large row group that
    Spark cannot split; it costs a shuffle of the raw text.
    """
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(SCAN_PARTITIONS_KEY, None)
    return table.repartition(int(partitions)) if partitions else table


def lab_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed HL7 files: ``file_path, arrived_at, message_content``."""
    return read_table(spark, tables_dir, LAB_MESSAGES)


def rx_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed FHIR files: ``file_path, arrived_at, json_text``."""
    return read_table(spark, tables_dir, RX_DOCUMENTS)


def result_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated result wordings: ``result_text, label``."""
    return read_table(spark, tables_dir, RESULT_LABELS)


def filter_file_glob(df: DataFrame, glob: str = COVID_GLOB, path_col: str = "file_path") -> DataFrame:
    """Rows whose file name (text after the last ``/``) matches a
    case-sensitive glob. The filter is a plain predicate, so it runs right after
    the scan and only matching rows go further."""
    return df.where(hl7_fn.file_name(path_col).rlike(hl7_fn.glob_to_regex(glob)))


def hl7_landed_files(lab: DataFrame, glob: str | None = COVID_GLOB) -> DataFrame:
    """``message_id, message_content`` from a landing table, one row per
    delivered file whose name matches ``glob`` (all files when ``None``).
    Content is kept byte for byte, terminators included."""
    if glob is not None:
        lab = filter_file_glob(lab, glob)
    return lab.select(F.col("file_path").alias("message_id"), "message_content")


def _scan_files(spark: SparkSession, folder: str, glob: str, recursive: bool, path: str, text: str) -> DataFrame:
    chosen = filter_file_glob(loose_files.list_files(spark, folder, recursive), glob, "path")
    prefix = loose_files.file_uri(folder).rstrip("/") + "/"
    return loose_files.read_loose_files(chosen, folder).select(
        F.concat(F.lit(prefix), "path").alias(path), F.col("text").alias(text))


def scan_hl7_files(spark: SparkSession, folder: str, glob: str = COVID_GLOB,
                   recursive: bool = True) -> DataFrame:
    """One row per file in ``folder`` whose name matches ``glob``:
    ``message_id`` (the file path) and ``message_content`` (the whole text,
    terminators intact).

    A zero-byte file gives no row. Tasks list and read the files, so the driver's
    memory does not bound their number; ``folder`` is a path or URI that pyarrow can open.
    """
    return _scan_files(spark, folder, glob, recursive, "message_id", "message_content")


def scan_fhir_files(spark: SparkSession, folder: str, glob: str = "*.json",
                    recursive: bool = True) -> DataFrame:
    """One row per JSON file in ``folder``: ``file_path, json_text``.

    Files are read whole and parsed afterwards with the declared document
    schema (``labtrail.functions.fhir.parse_document``), so a truncated file
    becomes a NULL row instead of stopping the scan.
    """
    return _scan_files(spark, folder, glob, recursive, "file_path", "json_text")


def fhir_json_scan(docs: DataFrame, text_col: str = "json_text") -> DataFrame:
    """Parse each document row: adds ``doc`` (the parsed struct, NULL for text
    that is not a complete JSON object) next to the input columns."""
    return docs.withColumn("doc", fhir_fn.parse_document(text_col))
