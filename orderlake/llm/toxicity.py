"""Toxicity of documents by a weighted finite-state grammar over clauses.

Words fall into classes: insults, threats, targets, negations and verbs of
speech. Transducers rewrite the classes of a clause one after another: an insult
after a negation becomes a denied one, after "he said" a reported one, beside
"you" an aimed one, and a threat counts only with a target. They are composed
into one machine whose arcs carry the mark of each match; marks weigh differently.
Insult stems beyond a small starting list are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch

#: Insults to start from; stems cover their inflected forms.
INSULTS = ("idiot", "moron", "loser", "worthless", "pathetic", "scum", "stupid", "disgusting", "imbecile",
           "dumb", "trottel", "arschloch", "dummkopf", "connard", "abruti", "estúpido", "imbécil")
THREATS = ("kill", "murder", "strangle", "shoot", "töten", "umbringen", "tuer", "matar")
TARGETS = ("you", "your", "youre", "ya", "he", "she", "they", "du", "ihr", "tu", "toi", "vous", "usted")
NEGATIONS = ("not", "never", "no", "isnt", "arent", "nicht", "kein", "keine", "jamais", "nunca")
SPEECH = ("said", "says", "wrote", "called", "quoted", "claimed", "sagte", "dit", "dijo")

#: How far a matched clause shows that its document is toxic, by mark. One insult at nobody is not enough.
WEIGHTS = {"aimed": 0.97, "insult": 0.69, "menace": 0.9, "reported": 0.4, "denied": 0.25}

#: Words after a negation that it still reaches.
REACH = 3

#: Labelled documents of each kind that stems are learned from, at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 6000

#: Bytes of a word's start that may make a stem.
STEM = range(4, 10)

Arcs = dict[tuple[int, str], tuple[int, str]]

_WORDS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
_CLAUSE = re.compile(rb"[.!?;:\n]+")


def negation() -> Arcs:
    """Insults and threats within reach of a negation are denied."""
    arcs: Arcs = {}
    for left in range(REACH + 1):
        arcs[left, "not"] = REACH, "word"
        for kind in ("insult", "threat"):
            arcs[left, kind] = max(left - 1, 0), "denied" if left else kind
        for kind in ("word", "target", "says"):
            arcs[left, kind] = max(left - 1, 0), kind
    return arcs


def reported_speech() -> Arcs:
    """After a verb of speech, insults and threats are reported."""
    arcs: Arcs = {}
    for inside in (0, 1):
        arcs[inside, "says"] = 1, "word"
        for kind in ("word", "target", "denied"):
            arcs[inside, kind] = inside, kind
        for kind in ("insult", "threat"):
            arcs[inside, kind] = inside, "reported" if inside else kind
    return arcs


def aim() -> Arcs:
    """Insults beside a target are aimed; threats need one, before or after."""
    arcs: Arcs = {}
    for state in range(4):  # 1: a target was seen, 2: an open insult, 3: an open threat
        for kind in ("word", "denied", "reported"):
            arcs[state, kind] = state, kind
        arcs[state, "insult"] = (1, "aimed") if state == 1 else (2, "insult")
        arcs[state, "threat"] = (1, "menace") if state == 1 else (3, "word")
        arcs[state, "target"] = 1, {2: "aimed", 3: "menace"}.get(state, "word")
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """The transducer that feeds the output of ``first`` to ``second``; both start in 0."""
    inputs = sorted({symbol for _, symbol in first})
    number, arcs, todo = {(0, 0): 0}, {}, deque([(0, 0)])
    while todo:
        here = todo.popleft()
        for symbol in inputs:
            state, between = first[here[0], symbol]
            other, out = second[here[1], between]
            there = state, other
            if there not in number:
                number[there] = len(number)
                todo.append(there)
            arcs[number[here], symbol] = number[there], out
    return arcs


GRAMMAR = compose(compose(negation(), reported_speech()), aim())


class Lexicon(NamedTuple):
    """Insult stems with their weight, the classes of whole words, and what a match starts with."""

    stems: dict[bytes, float]
    words: dict[bytes, str]
    heads: frozenset[bytes]

    def kind(self, word: bytes) -> tuple[str, float]:
        """A word's class, and how surely it has it."""
        if found := self.words.get(word):
            return found, 1.0
        sure = max((self.stems.get(word[:n], 0.0) for n in STEM), default=0.0)
        return ("insult", sure) if sure else ("word", 0.0)


def lexicon(stems: dict[bytes, float] | None = None) -> Lexicon:
    """The starting words, with learned stems if there are any."""
    words = {word.encode(): kind for kind, group in (("threat", THREATS), ("target", TARGETS), ("not", NEGATIONS),
                                                     ("says", SPEECH)) for word in group}
    every = {word.encode()[:STEM[-1]]: 0.97 for word in INSULTS} | (stems or {})
    return Lexicon(every, words, frozenset(
        word[:STEM[0]] for word in [*every, *(word.encode() for word in THREATS)]))


def marks(text: str | None, known: Lexicon) -> list[tuple[str, float]]:
    """The marks that the grammar gives the clauses of a whole text, with the certainty of the insult or threat.

    A target that follows an insult turns the insult's own mark into an aimed one.
    """
    plain = (text or "").lower().replace("'", "").encode("utf-8", "replace")
    distinct = set(plain.translate(_WORDS).split())
    if known.heads.isdisjoint([word[:STEM[0]] for word in distinct]):
        return []
    kinds = {word: known.kind(word) for word in distinct}
    if not any(kind in ("insult", "threat") for kind, _ in kinds.values()):
        return []
    found = []
    for clause in _CLAUSE.split(plain):
        state = 0
        for word in clause.translate(_WORDS).split():
            kind, sure = kinds[word]
            state, mark = GRAMMAR[state, kind]
            if mark == "aimed" and kind == "target":
                found[-1] = mark, found[-1][1]
            elif mark in WEIGHTS:
                found.append((mark, sure))
    return found


def score(found: list[tuple[str, float]]) -> float:
    """The chance that at least one match makes the document toxic; 0.01 without any."""
    clean = 0.99
    for mark, sure in found:
        clean *= 1 - WEIGHTS[mark] * sure
    return 1 - clean


def stem_counts(text: str | None) -> Counter[bytes]:
    """How many different words of a text begin with each stem."""
    words = set((text or "").lower().encode("utf-8", "replace").translate(_WORDS).split())
    return Counter(word[:n] for word in words for n in STEM if n <= len(word))


def learn_stems(documents: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
                clean_sample: int = CLEAN_SAMPLE) -> dict[bytes, float]:
    """Word beginnings that mark toxic documents, with their smoothed precision.

    ``labels`` has doc_id and toxic (1 or 0) and only rows that may be learned
    from; of each kind, the documents with the smallest hashes of their ids are
    used, up to the given numbers. Copies and near copies count once.
    """
    order = F.xxhash64("doc_id")
    sample = (labels.where("toxic = 1").orderBy(order).limit(toxic_sample)
              .unionByName(labels.where("toxic = 0").orderBy(order).limit(clean_sample))
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).distinct())
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "toxic")

    def describe(rows: dict[str, list]) -> dict[str, list]:
        counts = [stem_counts(text) for text in rows["text"]]
        return {"toxic": rows["toxic"],
                "stems": [[{"stem": stem, "again": int(n > 1)} for stem, n in found.items()] for found in counts],
                "sketch": [min(map(xxhash.xxh32_intdigest, found), default=0) for found in counts]}

    each = (by_batch(texts, describe, "toxic int, stems array<struct<stem:binary,again:int>>, sketch long")
            .dropDuplicates(["toxic", "sketch"]))
    clean = 1 - F.col("toxic")
    counts = each.select("toxic", F.inline("stems")).groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum(clean).alias("clean"),
        F.sum(F.col("toxic") * F.col("again")).alias("toxic_again"), F.sum(clean * F.col("again")).alias("clean_again"))
    likely = counts.where("toxic >= 4 and toxic >= clean").collect()
    return choose_stems({bytes(row["stem"]): tuple(row[1:]) for row in likely})


def choose_stems(counts: dict[bytes, tuple[int, int, int, int]]) -> dict[bytes, float]:
    """Stems that mark toxic documents, with the certainty that one match gives.

    ``counts`` has for each stem the toxic and clean documents with a word of it, and
    those with several. By chance, many rare words occur only in toxic documents, so a
    stem must be nearly free of clean ones and about as frequent as the best, or
    come in several forms mostly in toxic ones. A stem that clean documents share
    counts for less than its precision: it takes more than one match to convince.
    Longer stems that a shorter one covers are left out.
    """
    pure = {stem: toxic for stem, (toxic, clean, _, _) in counts.items() if toxic >= 4 and clean <= 0.02 * toxic}
    tops = sorted(pure.values(), reverse=True)[:5]
    good = {stem for stem, toxic in pure.items() if toxic >= 0.3 * tops[-1]}
    good |= {stem for stem, (toxic, clean, again, clean_again) in counts.items()
             if again >= 6 and clean_again <= 0.25 * again and toxic >= clean}
    kept: dict[bytes, float] = {}
    for stem in sorted(good, key=lambda stem: (len(stem), stem)):
        if not any(stem[:n] in kept for n in STEM):
            toxic, clean = counts[stem][:2]
            kept[stem] = ((toxic + 0.5) / (toxic + clean + 1)) ** 2
    return kept


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing: one in three, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_scores(documents: DataFrame, stems: dict[bytes, float]) -> DataFrame:
    """doc_id, score (0 to 1) and the number of matches by mark, for every whole text.

    Null and empty texts score 0.01. Repeated rows each give a row; other columns
    are ignored; an empty table gives an empty result.
    """
    known = lexicon(stems)

    def work(rows: dict[str, list]) -> dict[str, list]:
        found = [marks(text, known) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "score": [score(x) for x in found],
                "matches": [list(Counter(mark for mark, _ in x).items()) for x in found]}

    return by_batch(documents.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, score double, matches map<string,int>")
