"""Every corpus job over the tables with odd rows, and the whole pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from labtrail.llm import (decontamination, language, mixing, near_duplicates, packing, page_text, repeated_passages,
                          secret_scan, tables, topk, toxicity, warc, whitening)
from support import data_root

JOBS = [
    (near_duplicates.document_groups, "documents", "doc_id n_shingles component_id kept"),
    (mixing.mixed_documents, "documents", "doc_id size source_size target taken"),
    (repeated_passages.documents_without_repeats, "documents", "doc_id n_words n_removed kept_sha256"),
    (decontamination.contaminated_documents, None, "doc_id item_ids n_occurrences longest_words any_changed"),
    (toxicity.document_toxicity, "documents", "doc_id held_out score predicted"),
    (page_text.page_texts, "pages", "page_id url text n_chars"),
    (topk.nearest_vectors, None, "query_id rank vec_id score"),
    (language.document_languages, "documents", "doc_id held_out lang_pred score"),
    (secret_scan.document_secrets, "documents", "doc_id n_assign n_access n_hex base_sha256 spans"),
    (warc.archived_pages, "pages", "page_id payload_bytes payload_digest record_type refers_to"),
    (packing.packed_documents, None, "doc_id start length ids_crc32 doc_tokens sequence_id offset"),
    (whitening.whitened_vectors, None, "vec_id component n deviation whitened explained identity_error"),
]


@pytest.fixture
def odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize(("job", "one_row_each", "columns"), JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_job_over_odd_tables(spark, odd, job, one_row_each, columns):
    found = job(spark, odd)
    assert set(columns.split()) <= set(found.columns)
    assert found.count() == spark.read.parquet(f"{odd}/{one_row_each}.parquet").count() if one_row_each else found.count() > 0


def test_pipeline_keeps_the_columns_of_documents(spark, odd):
    docs = tables.read(spark, odd, "documents")
    mixed = corpus_pipeline.run(spark, odd)
    assert set(docs.columns) <= set(mixed.columns)
    known = docs.select("doc_id").distinct()
    assert 0 < mixed.count() and mixed.join(known, "doc_id", "left_anti").count() == 0


# Made-up rows: repeated ones, NULLs, and names that the operators use themselves.
CLASHING = ("doc_id long, text string, source string, score string, prediction string, probability string, features string, "
            "raw string, _kept string, _found_id string, _id string, _text string, _share string, target string")


def clashing(spark):
    rows = [(i, t, s, *["own"] * 11) for i, t, s in [
        (1, "one two three four five six seven", "a"), (1, "one two three four five six seven", "a"), (2, "one two three four five six seven", "b"),
        (3, None, None), (4, "", "a"), (None, "eight nine ten eleven twelve thirteen", "b")]]
    return spark.createDataFrame(rows, CLASHING)


def test_one_row_of_each_group_stays(spark, tmp_path):
    kept = near_duplicates.drop_near_duplicates(clashing(spark), str(tmp_path))
    assert kept.columns == clashing(spark).columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 3, 4]


def test_own_columns_stay(spark, tmp_path):
    docs = clashing(spark)
    benchmark = spark.createDataFrame([(1, "eight nine ten eleven twelve thirteen")], "item_id long, text string")
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 5
    labelled = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"),
                                       F.when(F.col("id") % 2 == 1, "you flarken").otherwise("a fine day").alias("text"))
    scored = toxicity.score(docs, toxicity.fit(labelled, str(tmp_path)))
    assert set(scored.columns) == set(docs.columns) and scored.count() == 6
    assert {r.prediction for r in scored.collect()} == {"own"} and scored.schema["score"].dataType.typeName() == "double"
    mixed = mixing.take_mix(docs)
    assert set(docs.columns) <= set(mixed.columns)
    assert {(r._id, r._text, r._share) for r in mixed.collect()} == {("own", "own", "own")}
