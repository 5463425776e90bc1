"""Packing of tokenised documents into sequences."""

import os

import numpy as np
import pytest

from labtrail.llm import packing

END = 2
# Made-up texts: empty ones, a very long one, repeated rows, marks that combine, contractions.
TEXTS = [None, "", " \n ", "It's a test, isn't it?", "It's a test, isn't it?", "naïve café   x　y", "word " * 700,
         "A1 b2\tC3 <|endoftext|> don't", *[f"Text {i} has {i} words." * (i % 7 + 1) for i in range(150)]]
ROWS = [(None if i == 3 else i // 2 * 2 if i == 5 else i, text) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as file:
        return file.read()


def test_pieces_cover_all_tokens_once(spark, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(vocabulary)
    docs = spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, ids string").repartition(3)
    found = packing.pack(docs, vocabulary, size=256).toPandas()
    whole = sorted(tuple(plain.encode(text or "", add_special_tokens=False).ids + [END]) for _, text in ROWS)
    tokens = [np.frombuffer(ids, "<u4") for ids in found.ids]
    assert [len(t) for t in tokens] == found.length.tolist()
    assert sum(map(len, tokens)) == sum(map(len, whole))
    once = found[~found.doc_id.isna() & (found.doc_id != 4)]
    texts = dict(ROWS)
    for doc_id, pieces in once.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        expected = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [END]
        assert np.concatenate([tokens[i] for i in pieces.index]).tolist() == expected
        assert pieces.doc_tokens.unique().tolist() == [len(expected)]
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        total = sequence.length.sum()
        assert sequence.sequence_tokens.unique().tolist() == [total]
        assert total <= 256 and total & (total - 1) == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).integers(1, 400, 2000).tolist()
    placed, sizes = packing.place(lengths, 1024)
    cost = np.zeros(len(sizes))
    for _, _, n, sequence, _ in placed:
        cost[sequence] += n * n
    full = cost[np.array(sizes) == 1024]
    in_order = np.add.reduceat(np.array(lengths) ** 2, np.flatnonzero(np.diff(np.cumsum(lengths) // 1024, prepend=-1)))
    assert full.std() < in_order.std() / 2
    assert packing.place([], 1024) == ([], [])


def test_no_documents(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
