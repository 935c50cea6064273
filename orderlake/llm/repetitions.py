"""Runs in texts: stretches of words that repeat with a period, such as looped sentences.

An enhanced suffix array (order, ranks and common prefixes of all suffixes) finds them.
Two suffixes whose common prefix is exactly as long as their distance begin a square,
two equal stretches side by side, that cannot be moved to the right. Every such pair is
parted at one value of the common-prefix array; it is enough to look from each suffix of
the smaller part at the ones that far before and behind it. Moving a square to the left
as long as words agree gives the whole run.

All texts of a batch share one array. Ranks begin with the text's number, so that no
suffix is compared with one of another text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch

#: Words whose suffixes are sorted together; a longer text is sorted alone.
TOGETHER = 200_000

#: Runs shorter than this many words are left alone.
SHORTEST = 12


def suffix_ranks(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; the last ranks are all different.

    Equal ranks mean that so many words are equal. ``text`` numbers the text of each word.
    """
    n = len(words)
    active = np.argsort(text * (int(words.max(initial=0)) + 1) + words, kind="stable")
    key = (text * (int(words.max(initial=0)) + 1) + words)[active]
    rank, base, levels, step = np.zeros(n, np.int64), np.zeros(n, np.int64), [], 1
    while True:
        new = np.ones(len(active), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))
        rank[active] = base + first
        levels.append(rank.astype(np.int32))
        # Only suffixes that share their rank are sorted again.
        last = np.append(new[1:], True)
        keep = ~(new & last)
        active = active[keep]
        if not len(active):
            return levels
        ahead = active + step
        inside = ahead < n
        inside[inside] = text[ahead[inside]] == text[active[inside]]
        behind = np.zeros(len(active), np.int64)
        behind[inside] = rank[ahead[inside]] + 1
        key = rank[active] * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        group = rank[active]
        begins = np.ones(len(active), bool)
        begins[1:] = group[1:] != group[:-1]
        start = np.maximum.accumulate(np.where(begins, np.arange(len(active)), 0))
        base = group - start
        step *= 2


def _agreeing(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from a and b on, or before them."""
    n, total = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = (a - total - (1 << k), b - total - (1 << k)) if back else (a + total, b + total)
        valid = np.flatnonzero((x >= 0) & (y >= 0) & (x < n) & (y < n))
        same = valid[levels[k][x[valid]] == levels[k][y[valid]]]
        total[same] += 1 << k
    return total


def _bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the nearest smaller value before it and the nearest one after it that is not larger.

    The first and the last value are smaller than all others.
    """
    before, after, open_ = [0] * len(values), [0] * len(values), [0]
    values = values.tolist()
    for at in range(1, len(values)):
        value = values[at]
        while values[open_[-1]] >= value and open_[-1]:
            after[open_.pop()] = at
        before[at] = open_[-1]
        open_.append(at)
    return np.array(before), np.array(after)


def runs(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    A run has its smallest period twice at least and ``shortest`` words, and no
    neighbouring word continues it.
    """
    n = len(words)
    if n < 2:
        return np.empty((0, 3), np.int64)
    levels = suffix_ranks(words, text)
    rank = levels[-1].astype(np.int64)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    shared = np.full(n + 1, -1, np.int64)
    shared[1:n] = _agreeing(levels, order[:-1], order[1:])
    # The first half of a run recurs one period on. Texts without a common prefix of that length have none.
    most = np.zeros(int(text[-1]) + 1, np.int64)
    np.maximum.at(most, text, shared[:n])  # suffixes are in the order of their texts
    held = 2 * most[text] >= shortest
    order, shared = order[held], np.append(shared[:n][held], -1)
    if not len(order):
        return np.empty((0, 3), np.int64)
    rank = np.where(held[rank], (np.cumsum(held) - 1)[rank], -1)
    # Each place parts the suffixes from low on and those before high: their common prefix is its value.
    low, high = _bounds(shared)
    place = np.flatnonzero(shared[:n] > 0)
    low, high, depth = low[place], high[place], shared[place]
    smaller_left = place - low <= high - place
    begin, end = np.where(smaller_left, low, place), np.where(smaller_left, place, high)
    other, until = np.where(smaller_left, place, low), np.where(smaller_left, high, place)
    size = end - begin
    node = np.repeat(np.arange(len(place)), size)
    suffix = order[begin[node] + np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)]
    found = []
    for sign in (1, -1):
        far = suffix + sign * depth[node]
        valid = np.flatnonzero((far >= 0) & (far < n))
        at, of = rank[far[valid]], node[valid]
        square = valid[(at >= other[of]) & (at < until[of])]
        found.append(np.stack([np.minimum(suffix[square], far[square]), depth[node[square]]]))
    first, period = np.concatenate(found, axis=1)
    start = first - _agreeing(levels, first, first + period, back=True)
    length = first + 2 * period - start
    # A run is also found with multiples of its period: the smallest one counts.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    keep = length >= shortest
    keep[1:] &= (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    found = np.stack([start, length, period], axis=1)[keep]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(texts: list[str | None], shortest: int = SHORTEST) -> tuple[list[list[dict[str, int]]], list[str]]:
    """The runs of each text, and its words without the repetitions, joined by single spaces."""
    split = [(text or "").encode("utf-8", "replace").split() for text in texts]
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    at = 0
    while at < len(split):
        end, size = at + 1, len(split[at])
        while end < len(split) and size + len(split[end]) <= TOGETHER:
            size += len(split[end])
            end += 1
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        sizes = [len(words) for words in split[at:end]]
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split[at:end])), np.int64, size)
        starts = np.cumsum([0, *sizes])
        text = np.repeat(np.arange(end - at), sizes)
        for start, length, period in runs(words, text, shortest).tolist():
            of = int(text[start])
            found[at + of].append({"start": start - int(starts[of]), "length": length, "period": period})
        at = end
    for words, some in zip(split, found, strict=True):
        if some:
            kept = np.ones(len(words), bool)
            for run in some:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words[:] = [words[i] for i in np.flatnonzero(kept)]
    return found, [b" ".join(words).decode("utf-8") for words in split]


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, n_words, runs (start, length and period in words) and text of every document.

    In ``text`` each run is reduced to its first period, and words are parted by single
    spaces. Null, empty and blank texts have no runs and become empty; repeated rows each
    give a row; other columns are ignored.
    """
    def work(rows: dict[str, list]) -> dict[str, list]:
        found, texts = collapse(rows["text"], shortest)
        return {"doc_id": rows["doc_id"], "runs": found, "text": texts}

    return by_batch(documents.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")
