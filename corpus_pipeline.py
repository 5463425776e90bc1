"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written to the shared work folder before the next one starts, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labtrail.llm import decontamination, language, mixing, near_duplicates, secret_scan, tables
from labtrail.sources import stage


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labels teach.

    NULL texts and texts without a letter go too. Repeated rows stay."""
    return language.keep_known(docs)


def unique_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Of repeated rows one stays. Texts without words are no group and stay."""
    return near_duplicates.drop_near_duplicates(docs, stage.new_work_dir(spark, "near-duplicates"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table.

    NULL and empty texts hold none. Repeated rows share one answer."""
    return decontamination.drop_contaminated(docs, tables.read(spark, tables_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts by a placeholder. All rows stay, those with a
    NULL or empty text as they are."""
    return secret_scan.redact(docs)


def balanced_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source the words that the training mix has room for.

    NULL is a source of its own. Texts without words add nothing and go."""
    return mixing.take_mix(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", unique_texts),
    ("benchmark items", no_benchmark_items),
    ("secrets", no_secrets),
    ("mix", balanced_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, work_dir = tables.read(spark, tables_dir, "documents"), stage.new_work_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.stage_and_reload(step(spark, docs, tables_dir), f"{work_dir}/{number}")
    return docs
