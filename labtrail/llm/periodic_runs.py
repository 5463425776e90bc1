"""Runs of words that repeat with a short period.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, which no neighbouring word extends, and which is at least six words
and four periods long. Loops of a broken scraper or a stuck model look so.

A suffix automaton holds every group of words of a text. Its links form a tree
in which the path from a prefix to the root has all endings of that prefix. As
each word is appended, that path takes the word's position, as the access of a
link-cut tree does. The stretches of the path that had one colour before tell
where endings of some lengths occurred last. If such an ending is at least as
long as the distance between its last and its new end, both places together
are a square, a group of words that stands there twice in a row. Squares of one
period at consecutive words make a run.

The tree no longer changes once the text has been read, so the paths are kept
on its heavy chains: each chain is a stack of coloured stretches.

Most texts have no run. Before the automaton is built, groups of five words that
recur near by mark the stretches that can hold one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm import buffers, words

MIN_WORDS, MIN_PERIODS = 6, 4
# Each word of a run is in a group of this many words, all in the run, that
# recurs one period away. That holds for up to MIN_WORDS - 1 words.
GROUP = 5


def stretches(found: words.Words) -> list[tuple[int, int]]:
    """First and last word, exclusive, of the stretches that can hold a run."""
    groups, first = words.windows(found, GROUP)
    text = found.text[first]
    order = np.argsort(words.mixed(groups + words.mixed(text.astype(np.uint64))), kind="stable")
    same = (groups[order[1:]] == groups[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    before, after = first[order[:-1][same]], first[order[1:][same]]
    near = np.full(len(found.hash), np.iinfo(np.int64).max)
    np.minimum.at(near, before, after - before)
    np.minimum.at(near, after, after - before)
    at = np.flatnonzero(near < len(near))
    while len(at):
        # Texts are set apart by a gap, so that no stretch runs on into the next.
        place = at + found.text[at]
        begins = np.flatnonzero(np.diff(place, prepend=-GROUP - 1) > GROUP)
        ends = np.append(begins[1:], len(at)) - 1
        lengths = at[ends] + GROUP - at[begins]
        # A period is at most a quarter of its run.
        fits = near[at] * MIN_PERIODS <= np.repeat(lengths, ends - begins + 1)
        if fits.all():
            return list(zip(at[begins].tolist(), (at[ends] + GROUP).tolist(), strict=True))
        at = at[fits]
    return []


def suffix_automaton(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and link of each state, and the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    length, link, prefixes = [0], [-1], []
    last = 0
    for word in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state, last = last, new
        prefixes.append(new)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state < 0:
            continue
        target = steps[state][word]
        if length[target] > length[state] + 1:
            copy = len(steps)
            steps.append(steps[target].copy())
            length.append(length[state] + 1)
            link.append(link[target])
            link[target] = copy
            while state >= 0 and steps[state].get(word) == target:
                steps[state][word] = copy
                state = link[state]
            target = copy
        link[new] = target
    return length, link, prefixes


def heavy_chains(length: list[int], link: list[int]) -> list[int]:
    """The top state of the heavy chain that each state is on."""
    by_length = np.argsort(length, kind="stable").tolist()
    below = [1] * len(length)
    heavy = [0] * len(length)
    for state in reversed(by_length[1:]):
        up = link[state]
        below[up] += below[state]
        if not heavy[up] or below[state] > below[heavy[up]]:
            heavy[up] = state
    top = list(range(len(length)))
    for state in by_length[1:]:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs(text: list[int]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of a text of word numbers, by start
    and period."""
    length, link, prefixes = suffix_automaton(text)
    top = heavy_chains(length, link)
    # Per chain, stretches as the length of their last state and their colour;
    # the stretch at the top of the chain comes last.
    coloured: list[list[tuple[int, int]]] = [[] for _ in length]
    open_runs: dict[int, list[int]] = {}  # period: first and last end of its squares
    found = []

    def close(period: int, first: int, last: int) -> None:
        start = first - 2 * period + 1
        if last - start + 1 >= max(MIN_WORDS, MIN_PERIODS * period):
            found.append((start, last - start + 1, period))

    for end, state in enumerate(prefixes):
        while state:
            chain = top[state]
            stack, depth, above = coloured[chain], length[state], length[link[chain]]
            while stack and above < depth:
                lowest, colour = stack[-1]
                period = end - colour
                if above < period <= min(lowest, depth):
                    ends = open_runs.get(period)
                    if ends and ends[1] == end - 1:
                        ends[1] = end
                    else:
                        if ends:
                            close(period, *ends)
                        open_runs[period] = [end, end]
                above = lowest
                if lowest <= depth:
                    stack.pop()
            stack.append((depth, end))
            state = link[chain]
    for period, ends in open_runs.items():
        close(period, *ends)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(docs: DataFrame) -> DataFrame:
    """Each document with its runs, and its text without their repetitions.

    Takes ``doc_id, text`` and returns one row for each row: ``doc_id``, ``text``
    (the kept words, joined by one space), ``n_words``, and ``runs``, an array of
    ``start`` (number of the first word), ``length`` and ``period``, by start and
    period. Words go if any run contains them after its first period. NULL and
    empty texts have no words and no runs. Repeated rows and NULL ids are kept.
    """
    schema = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in buffers.slices(batch.column("text")):
                found = words.split(data, bounds)
                starts = np.searchsorted(found.text, np.arange(last - first + 1))
                every: list[list[dict[str, int]]] = [[] for _ in range(last - first)]
                dropped = np.zeros(len(found.hash) + 1, np.int64)
                for a, b in stretches(found):
                    text = int(found.text[a])
                    for start, length, period in runs(np.unique(found.hash[a:b], return_inverse=True)[1].tolist()):
                        every[text].append({"start": int(a + start - starts[text]), "length": length, "period": period})
                        dropped[a + start + period] += 1
                        dropped[a + start + length] -= 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[first:last],
                    "text": buffers.joined(data, found, np.cumsum(dropped[:-1]) == 0, last - first),
                    "n_words": np.diff(starts), "runs": pa.array(every, schema)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, text string, n_words long, runs array<struct<start:long,length:long,period:long>>")


def run_digest(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with checksums of all its runs and of
    the text that is left. Of equally long runs the one that starts first is
    taken, then the one with the least period."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"),
        "longest.period", F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
