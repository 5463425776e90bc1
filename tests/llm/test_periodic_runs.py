"""Runs of words that repeat with a short period."""

import random

from labtrail.llm import periodic_runs


def brute_force(text):
    """Every run by comparing all words that are a period apart."""
    found = []
    for period in range(1, len(text) // 4 + 1):
        at = period
        while at < len(text):
            start = at - period
            while at < len(text) and text[at] == text[at - period]:
                at += 1
            length = at - start
            smallest = not any(all(text[k] == text[k + p] for k in range(start, at - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(n):
    """Texts of few letters, in which parts are repeated."""
    random.seed(5)
    for _ in range(n):
        text = []
        while len(text) < random.randint(0, 70):
            text += random.choices("abcd"[:random.randint(1, 4)], k=random.randint(1, 6)) * random.randint(1, 8)
        yield text


def test_runs_match_brute_force():
    for text in made_up_texts(800):
        assert periodic_runs.runs([ord(c) for c in text]) == brute_force(text), text


def test_collapse_matches_brute_force(spark):
    texts = [None, "", " \n", "a " * 6, "a " * 5, "word\t" * 40_000, "ä ö " * 9 + "end", *map(" ".join, made_up_texts(400))]
    rows = [(None if i == 4 else i // 2 if i < 4 else i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else brute_force(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc_id, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), runs))
    found = [(r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse(docs).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "c " * 10 + "d"), (2, "no run")], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.run_digest(docs).collect()}
    assert found[1][1:6] == (2, 1, 10, 2, 5000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert len(found[1].runs_sha256) == 64 and found[1].runs_sha256 != found[2].runs_sha256
    assert periodic_runs.run_digest(docs.limit(0)).count() == 0
