"""Page text, top-k search and the fitted classifiers."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from labtrail.llm import language, page_text, tables, topk, toxicity
from support import tables_dir

STORY = "The quick fox is in the house, and it was on the way to the market with you."
MORE = "It is a good day for the fox and the dog, and they are at the river with him."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain", "plain"),
    (f"<nav>Home</nav><article><h1>T &amp; U</h1><p>{STORY}<br>\n x<p><b>a</b>b</article><footer>c</footer>",
     f"T & U\n\n{STORY} x\n\nab"),
    (f"<header>Site</header><div class='sidebar'>{MORE}</div><p>{STORY}</p><h2>Short head</h2><p>{MORE}</p>"
     f"<ul><li><a href=x>Home</a><li><a href='y>'>About</a></ul><div id=comments><p>{STORY}</p></div>",
     f"{STORY}\n\nShort head\n\n{MORE}"),
    (f"<script>var a = '</p><p>{STORY}';</script><style>p {{}}</style><!-- {MORE} --><p>{STORY}", STORY),
    (f"<form><div class='menu'>{MORE}</div><p>{STORY}</p><p>{STORY}</p></form>", f"{STORY}\n\n{STORY}"),
    (f"<form><article><h2><a href=x>Linked title</a></h2><p>{STORY}</p><p><a href=y>More</a></p></article></form>"
     f"<p>{MORE}</p><p>{MORE}</p>", f"Linked title\n\n{STORY}"),
    (f"<div class='content has-sidebar'><p>{STORY}</p></div><div class='sidebar'>{MORE}</div><p>{MORE}</p>",
     f"{STORY}\n\n{MORE}"),
    (f"<div class='sidebar-left'><main><p>{STORY}</p></main></div><div id='comments'><p>{MORE * 9}</p></div>", STORY),
    (f"<p>{STORY} {STORY}</p><div class='related'><article>{MORE}</article></div>", f"{STORY} {STORY}"),
    (f"<article><p>{STORY}</p><form><p>{MORE}</p></form><div class='ad'>{MORE}</div></article><p>{MORE}</p>", STORY),
])
def test_main_text(page, text):
    assert page_text.main_text(page) == text


TAGS = "apple pear plum fig lime kiwi grape melon peach mango " * 4


@pytest.mark.parametrize(("page", "text"), [
    # A block of links goes, and lends its label to the short one beside it.
    (f"<article><p>{STORY}</p><p>{MORE}</p><p><a href=x>{STORY}</a></p><p>See also</p><p><a>{MORE}</a></p></article>", f"{STORY}\n\n{MORE}"),
    # Words without a sentence go with what is around them.
    (f"<p>{STORY}</p><p>{TAGS}</p><p>{MORE}</p>", f"{STORY}\n\n{TAGS.strip()}\n\n{MORE}"),
    (f"<p>{STORY}</p><p>{MORE}</p><ul><li><a>{MORE}</a></li><li>{TAGS}</li><li><a>{MORE}</a></li></ul>", f"{STORY}\n\n{MORE}"),
    # Menus lend nothing to a heading or to a last short paragraph.
    (f"<nav>Home</nav><h1>Short head</h1><p>{STORY}</p><p>The end.</p><footer>c</footer>", f"Short head\n\n{STORY}\n\nThe end."),
    ("<p>1 < 2 and </> <é> \"5\" <b", '1 < 2 and </> <é> "5"'), ("<b title=\"x>shown</b>", "shown"),
])
def test_blocks_are_judged_by_their_text(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<div>", "<form><p>x", "<b></p>x", "<a \"' ", "< ", "<!-- x ", "<a '>", "<article><b>y</p>"])
def test_time_for_broken_pages_grows_with_their_length(part):
    def seconds(size: int) -> float:
        page = "<div>" * (size // 50) + part * (size // len(part) // 2)
        start = time.process_time()
        page_text.main_text(page)
        return time.process_time() - start

    assert seconds(800_000) < 8 * max(seconds(200_000), 0.05)


def test_article_tags_are_not_needed(spark):
    pages = [r.html for r in tables.read(spark, tables_dir("0.01"), "pages").collect()]
    bare = [re.sub("</?(article|main)[^>]*>", "", page) for page in pages]
    assert np.mean([page_text.main_text(a) == page_text.main_text(b) for a, b in zip(pages, bare, strict=True)]) >= 0.9


@pytest.mark.parametrize("k", [1, 5])
def test_top_k_matches_brute_force(spark, tmp_path, k):
    rng = np.random.default_rng(k)
    rows = [(i % 97, rng.integers(-300, 300, 4).tolist()) for i in range(120)]
    rows += [(200 + i, [7, 7, 7, 7]) for i in range(30)] + [(300, None), (301, [1, 2]), (302, [3, 4]), (303, [10**9] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = topk.search(vectors, F.col("vec_id") % 10 == 1, k, str(tmp_path)).collect()
    expected = []
    for at, (i, v) in enumerate(rows):
        if v and i % 10 == 1:
            scores = [(-sum(a * b for a, b in zip(v, w, strict=True)), j) for other, (j, w) in enumerate(rows)
                      if w and len(w) == len(v) and other != at]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:k], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.search(vectors.limit(0), F.lit(True), k, str(tmp_path / "none")).count() == 0


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([float("inf")],)]
    found = spark.createDataFrame(rows, "e array<float>").select(topk.whole_numbers("e")).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None]


def texts(syllables: str, n: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(syllables.split(), rng.integers(1, 4)))
    return [" ".join(word() for _ in range(rng.integers(5, 60))) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    kinds = {"aa": "the ing er on th", "bb": "ung sch ei ch über", "cc": "ción ll os ar ñ"}
    rows = [(i, t, k) for k, s in kinds.items() for i, t in enumerate(texts(s, 60, 1))]
    model = language.fit(spark.createDataFrame(rows + [(1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    unseen = [(k, t, "x") for k, s in kinds.items() for t in texts(s, 20, 2)]
    unseen += [("und", t, "x") for t in (None, "", "12 %", "\n")]
    found = language.identify(spark.createDataFrame(unseen, "lang string, text string, score string"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(r["lang_pred"] == "und" and r["rejected"] and r["score"] == 0 for r in found if r["lang"] == "und")
    latin = texts("kwa zu mbi po yek vux", 20, 3)
    strangers = [*latin, *(" ".join(latin) for _ in range(2)), "ξψω жщ " * 60, "Пример короткого текста"]
    known = ["the thing on there " * 20, "erthing the on"]
    found = language.identify(spark.createDataFrame([(t,) for t in strangers + known], "text string"), model).collect()
    assert [r["rejected"] for r in found] == [True] * len(strangers) + [False] * len(known)


def test_keeping_known_languages_keeps_all_columns(spark):
    rows = [(i, t, "aa", i, "mine", None) for i, t in enumerate(texts("the ing er on th", 80, 1))]
    odd = [(100, None, "aa", 1, "", ""), (101, "", None, 1, "", ""), (102, "жщ ψω жщщ ωψ", None, 1, "", ""), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int, lang_pred string, rejected string")
    kept = language.keep_known(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("doc_id < 100").collect()))
    assert language.keep_known(docs.limit(0)).count() == 0


def test_toxic_texts_that_were_held_out(spark, tmp_path):
    """Insults are made-up words."""
    rng, rows = np.random.default_rng(4), []
    for i, t in enumerate(texts("the ing er on th re", 900, 5)):
        toxic = int(rng.random() < 0.3)
        rows.append((i, t + (" " + " ".join(rng.choice(["grobnik", "flarken", "snurtz"], 3)) if toxic else ""), toxic))
    rows += [(1000, None, 1), (1001, "", None), (1002, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 700"), str(tmp_path))
    found = toxicity.score(docs.where("doc_id >= 700"), model).collect()
    known = [r for r in found if r["doc_id"] < 1000]
    assert len(found) == 203 and all(0 <= r["score"] <= 1 for r in found)
    assert np.mean([(r["score"] >= 0.3) == bool(r["toxic"]) for r in known]) > 0.95
