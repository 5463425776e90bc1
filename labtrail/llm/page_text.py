"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at block-level tags; inline markup stays inside. The
first pass decides on each block by its length, its link density and its
stop-word density: running text is content, and what is mostly links is not.
Blocks too short to tell are left open. The second pass gives an open block the
label of its nearest decided neighbours, content if two are as near. A heading
follows the text below it.

Some blocks are taken out before, so that they lend their label to no others:
those in elements that never hold article text (menus, footers, forms, scripts,
comment sections and the like), and, when a page marks its article, those outside
it. Forms and elements with a telling class may also be wrapped around the whole
page. They do not count if they hold most of its text, nor for a main element
inside them, nor, in a form, for an article. A heading of a marked article may be
a link.

The time for a page grows with its length, however broken its markup is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import tables

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it of on or she that the this to was were with you "
    "als auf das der die du ein eine er es für im ist mit nicht sie sind und von zu "
    "au avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une "
    "con del el las lo los no para por se su una y".split())
# Elements whose text is never shown, elements that hold no article text, and
# elements that end a block of text.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea title".split())
ASIDE = frozenset("nav footer aside form button dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK = frozenset("address article blockquote body center dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
                  "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | ASIDE
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in a class, id or role that mark boilerplate. "has-sidebar" and the like
# tell what is beside or inside an element, not what it is.
BOILERPLATE = re.compile(
    r"(?i)(?<![a-z])(?<!\bhas-)(?<!\bno-)(?<!\bwith-)(?<!\bwithout-)(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])")
# Those that are no article text even where they are most of a page.
NEVER_TEXT = re.compile(r"(?i)comment|disqus|cookie|consent|popup|newsletter|menu|nav|footer")
# A tag from after its "<". Without a ">" outside quotes it ends at the next one at all.
TAG = re.compile(r"""(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
BROKEN_TAG = re.compile(r"(/?)([a-zA-Z][\w:-]*+)([^>]*+)>")
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""")
RAW_END = {tag: re.compile(rf"(?i)</{tag}\s*>") for tag in ("script", "style", "textarea", "title")}

LONG, SHORT = 25, 10  # words
MAX_LINKS, MIN_STOP_WORDS = 0.5, 0.15
# Signs that may stand around a word.
SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "\u00ab\u00bb\u201c\u201d\u201e\u2018\u2019\u2026\u00bf\u00a1"


class Block(NamedTuple):
    text: str
    links: float  # share of linked characters
    inside: bool  # the page's article
    heading: bool
    aside: bool  # in an element without article text


class Wrappers:
    """Elements that are boilerplate unless they hold most of a page's text.

    The wrappers around a block are a chain, named by its innermost link; 0 is
    none. Texts are counted at that link and added up once, at the end."""

    def __init__(self) -> None:
        self.outer, self.element, self.size = [0], [0], [0]
        self.elements = 0

    def add(self, chains: tuple[int, int], form: bool) -> tuple[int, int]:
        """The chains inside a new wrapper: with all wrappers, and without forms."""
        self.elements += 1
        inner = list(chains)
        for k in (0,) if form else (0, 1):
            self.outer.append(chains[k])
            self.element.append(self.elements)
            self.size.append(0)
            inner[k] = len(self.outer) - 1
        return inner[0], inner[1]

    def boilerplate(self, total: int) -> list[bool]:
        """For each chain, whether a wrapper in it holds at most half of ``total``."""
        sizes = [0] * (self.elements + 1)
        for link in range(len(self.outer) - 1, 0, -1):
            self.size[self.outer[link]] += self.size[link]
            sizes[self.element[link]] += self.size[link]
        found = [False]
        for link in range(1, len(self.outer)):
            found.append(found[self.outer[link]] or sizes[self.element[link]] <= total / 2)
        return found


def role_of(name: str, attributes: str, in_article: bool) -> str:
    """Hidden, aside, wrapper, article, link or nothing of these."""
    if name in HIDDEN:
        return "hidden"
    if name in ("article", "main"):
        return "article"
    if name == "a":
        return "link"
    if name in ASIDE and name != "form" or name == "header" and not in_article:
        return "aside"
    marks = "" if name in ("html", "body") else " ".join("".join(m) for m in NAMED.findall(attributes))
    named = BOILERPLATE.findall(marks)
    if any(map(NEVER_TEXT.match, named)):
        return "aside"
    return "wrapper" if named or name == "form" else ""


def blocks(page: str) -> list[Block]:
    """The blocks of a page, in order."""
    # Name, role, innermost block element and chains of wrappers of each open element.
    open_tags: list[tuple[str, str, str, tuple[int, int]]] = [("", "", "", (0, 0))]
    named, counts = Counter(), Counter()
    wrappers, found = Wrappers(), []
    text, linked, at = [], 0, 0

    def close() -> None:
        nonlocal text, linked
        whole = " ".join("".join(text).split())
        if whole:
            _, _, block, (chain, _) = open_tags[-1]
            heading, inside = block in HEADINGS, counts["article"] > 0
            wrappers.size[chain] += len(whole)
            found.append((whole, 0.0 if heading and inside else linked / len(whole), inside, heading, counts["aside"] > 0, chain))
        text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not counts["hidden"]:
            text.append(piece := html.unescape(piece))
            linked += len(piece) * (counts["link"] > 0)

    def pop() -> str:
        name, role, *_ = open_tags.pop()
        named[name] -= 1
        counts[role] -= 1
        return name

    while (start := page.find("<", at)) >= 0:
        add(page[at:start])
        following = page[start + 1:start + 3]
        if following[:1] in ("!", "?"):
            end = page.find("-->", start + 4) + 2 if page.startswith("<!--", start) else page.find(">", start)
            at = end + 1 if end > start else len(page)
            continue
        if not re.match("/?[a-zA-Z]", following):
            add("<")
            at = start + 1
            continue
        tag = TAG.match(page, start + 1) or BROKEN_TAG.match(page, start + 1)
        if not tag:  # the page ends inside it
            at = len(page)
            break
        at, name = tag.end(), tag[2].lower()
        if name == "br":
            add(" ")
        if name in BLOCK:
            close()
        if tag[1]:
            while named[name] and pop() != name:
                pass
        elif name in RAW_END:
            raw = RAW_END[name].search(page, at)
            at = raw.end() if raw else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and open_tags[-1][0] == name:
                pop()  # their end tags may be left out
            _, _, block, chains = open_tags[-1]
            role = role_of(name, tag[3], counts["article"] > 0)
            if role == "wrapper":
                chains = wrappers.add(chains, name == "form")
            elif role == "article":
                chains = (0, 0) if name == "main" else (chains[1], chains[1])
            open_tags.append((name, role, name if name in BLOCK else block, chains))
            named[name] += 1
            counts[role] += 1
    add(page[at:])
    close()
    boilerplate = wrappers.boilerplate(sum(len(text) for text, *_ in found))
    return [Block(*rest, aside or boilerplate[chain]) for *rest, aside, chain in found]


def decide(block: Block) -> bool | None:
    """First pass: whether a block is content, or None if that can't be told from it:
    it is short, or a list of words without a sentence."""
    if block.links > MAX_LINKS:
        return False
    words = [w.strip(SIGNS) for w in block.text.lower().split()]
    if len(words) < SHORT:
        return None
    if sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words):
        return True
    return True if len(words) >= LONG and block.text[-1] in ".!?\"'" else None


def main_text(page: str | None) -> str:
    """Blocks of the article in page order, joined by an empty line. Empty for a
    NULL or empty page and for a page without content."""
    found = [block for block in blocks(page or "") if not block.aside]
    if any(block.inside for block in found):
        found = [block for block in found if block.inside]
    first = [decide(block) for block in found]
    # Distance and label of the nearest decided block on either side.
    before, after = [], []
    for labels, sides in ((first, before), (first[::-1], after)):
        last = (len(found), True)  # without any decided block the page is nothing but short text
        for label in labels:
            last = (0, label) if label is not None else (last[0] + 1, last[1])
            sides.append(last)
    kept = []
    for block, label, above, below in zip(found, first, before, after[::-1], strict=True):
        if label is None:
            label = below[1] if block.heading and below[0] < len(found) else min(above, below, key=lambda s: (s[0], not s[1]))[1]
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of it."""

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None).astype(object)

    return pages.select(*[F.col(c) for c in pages.columns if c not in ("html", "text")], texts("html").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract(tables.read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
