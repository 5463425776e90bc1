"""Near-duplicates and repeated passages against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from labtrail.llm import buffers, near_duplicates, repeated_passages, words
from labtrail.llm.fm_index import FMIndex

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, node string, n int"


def made_up_docs(seed: int) -> list[tuple]:
    """Texts of invented words: copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éa", "ß", "A.B"]
    text = lambda n: rng.choices(vocabulary, k=n)
    base, shared, docs = text(120), text(40), []
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        docs.append(" ".join(copy))
    docs += [" ".join(text(20) + shared + text(rng.randrange(60))) for _ in range(20)]
    docs += [" ".join(base).upper(), "\n\t".join(base) + " ", "", " \n", None, "a b", "A  b", "a", "one two three four five",
             " ".join(text(3000)), " ".join(text(13)), " ".join(shared[:13]), " ".join(shared[:12])]
    ids = rng.sample(range(1000), len(docs))
    return [(i, t, "x", 0) for i, t in zip(ids, docs, strict=True)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, tmp_path, seed):
    docs = made_up_docs(seed)
    sets = {}
    for i, text, *_ in docs:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i]
              and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates.find_groups(spark.createDataFrame(docs, DOCS), str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(docs, DOCS), str(tmp_path / "kept"))
    assert {r["doc_id"] for r in kept.collect()} == set(least.values()) and kept.columns == ["doc_id", "text", "node", "n"]


def test_estimate_is_close_to_the_similarity():
    import pandas as pd

    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = values[:2000], values[500:2500]  # 1500 of 2500 are common
    registers = near_duplicates.sketch(np.repeat([0, 1], 2000), np.concatenate([a, b]), 2)
    one, two = (pd.Series([r.tobytes()]) for r in registers)
    size = pd.Series([2000])
    assert abs(near_duplicates.estimated_similarity(one, two, size, size)[0] - 0.6) < 0.15


@pytest.mark.parametrize(("seed", "common"), [(1, repeated_passages.COMMON), (2, repeated_passages.COMMON), (1, 3), (2, 0)])
def test_repeated_passages_match_brute_force(spark, tmp_path, monkeypatch, seed, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    docs = made_up_docs(seed)
    words = {i: WORDS.findall(text or "") for i, text, *_ in docs}
    holder = defaultdict(lambda: 10**9)
    for i, w in words.items():
        for k in range(len(w) - 12):
            holder[tuple(w[k:k + 13])] = min(holder[tuple(w[k:k + 13])], i)
    expected = {}
    for i, w in words.items():
        gone = {at for k in range(len(w) - 12) if holder[tuple(w[k:k + 13])] < i for at in range(k, k + 13)}
        expected[i] = (" ".join(x for at, x in enumerate(w) if at not in gone), len(w), len(gone))
    found = repeated_passages.remove_repeats(spark.createDataFrame(docs, DOCS), str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_words_that_share_half_of_their_hash_differ(spark, tmp_path):
    names = np.array([f"w{i}" for i in range(400_000)])
    _, _, data, bounds = next(iter(buffers.slices(pa.array([" ".join(names)], pa.large_string()))))
    half = words.split(data, bounds).hash >> np.uint64(32)
    order = np.argsort(half, kind="stable")
    at = np.flatnonzero(half[order][1:] == half[order][:-1])[0]
    texts = [f"one two three four five six {names[order[i]]} eight nine ten eleven twelve thirteen" for i in (at, at + 1)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    found = repeated_passages.remove_repeats(docs, str(tmp_path)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {0: 0, 1: 0, 2: 13}


def test_index_counts_every_window():
    rng = np.random.default_rng(5)
    text = np.append(rng.integers(0, 4, 499), 0)
    last = np.array([i for i in range(5, 500) if text[i - 4:i + 1].all()])
    low, high = FMIndex(text).windows(text, last, 5)
    counts = [sum(np.array_equal(text[i - 4:i + 1], text[j - 4:j + 1]) for j in last) for i in last]
    assert [max(1, n) for n in high - low] == counts


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates.find_groups(empty, str(tmp_path / "a")).count() == 0
    assert repeated_passages.remove_repeats(empty, str(tmp_path / "b")).count() == 0
