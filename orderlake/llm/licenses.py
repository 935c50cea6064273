"""License notices in documents, found through a positional index of rare words.

Every notice template lists its words at their positions. A document's rarest
licence words are looked up first; each says where a template would have to
start. The starts on which a template's words agree are scored by how much of the
template stands there, rare words counting more, and a match also needs the
template's key phrase. Exact phrases are counted beside the templates.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch

#: Phrases whose every occurrence counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as they stand in files, by label, each with the phrase that it must hold.
TEMPLATES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "source and binary forms"),
    "cc-by-4.0": ("licensed under cc by 4 0", "cc by 4"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-sa-4.0": ("licensed under cc by sa 4 0", "cc by sa"),
    "gpl-2.0": ("licensed under the gnu general public license version 2", "general public license version 2"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mit-text": ("permission is hereby granted free of charge to any person obtaining a copy of this software",
                 "permission is hereby granted"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
}

#: The share of a template, by word rarity, that must stand at one place.
MATCH = 0.8

#: A-Z become a-z; ASCII characters other than letters and digits separate words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text, lower-cased where they are A-Z."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


VOCABULARY = frozenset(word for text, _ in TEMPLATES.values() for word in words_of(text))


def word_rarity(documents: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of every licence word, over all documents."""
    def present(rows: dict[str, list]) -> dict[str, list]:
        found = defaultdict(int)
        for text in rows["text"]:
            for word in VOCABULARY.intersection(words_of(text)):
                found[word] += 1
        return {"word": [None, *found], "n": [len(rows["text"]), *found.values()]}

    counts = {row["word"] and bytes(row["word"]): row["n"] for row in by_batch(
        documents.select("text"), present, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(None, 0)
    return {word: math.log((total + 1) / (counts.get(word, 0) + 0.5)) for word in VOCABULARY}


class NoticeIndex:
    """Template postings of each licence word: which template, and at which position."""

    def __init__(self, rarity: dict[bytes, float]) -> None:
        self.rarity = rarity
        self.postings: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        self.weight: dict[str, float] = {}
        self.phrases = {label: words_of(phrase) for label, (_, phrase) in TEMPLATES.items()}
        anchors = set()
        for label, (text, phrase) in TEMPLATES.items():
            words = words_of(text)
            for at, word in enumerate(words):
                self.postings[word].append((label, at))
            self.weight[label] = sum(max(rarity[word], 0) for word in words) or 1.0
            anchors.add(max(words_of(phrase), key=lambda word: (rarity[word], word)))
        #: Without the rarest word of a key phrase, no template can match.
        self.anchors = frozenset(anchors)

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Labels found in a document, with the share of the template that matched."""
        starts: dict[tuple[str, int], float] = defaultdict(float)
        rare = self.anchors.intersection(words)
        if not rare:
            return {}
        wanted = {label for word in rare for label, _ in self.postings[word]}
        for place, word in enumerate(words):
            for label, at in self.postings.get(word, ()):
                if label in wanted:
                    starts[label, place - at] += max(self.rarity[word], 0) / self.weight[label]
        found: dict[str, float] = {}
        for (label, start), share in starts.items():
            if share >= MATCH and share > found.get(label, 0):
                near = words[max(start, 0):start + len(words_of(TEMPLATES[label][0]))]
                if phrase_places(near, self.phrases[label]):
                    found[label] = min(share, 1.0)
        return found


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of a phrase stand one after another."""
    places, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                places.append(at)
    except ValueError:
        return places


def scan(documents: DataFrame, rarity: dict[bytes, float]) -> DataFrame:
    """License phrases and notices in every whole text.

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (their first and last start, null without any), base_labels, labels
    (sorted and comma-joined, notices included) and score: 1 with an exact phrase,
    else the best match of a notice, else 0. Null texts count as empty; repeated
    rows each give a row; other columns are ignored.
    """
    phrases = [(words_of(phrase), label) for phrase, label in PHRASES.items()]

    def work(rows: dict[str, list]) -> dict[str, list]:
        index = NoticeIndex(rarity)
        out: dict[str, list] = {name: [] for name in names}
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            words = words_of(text)
            places = {label: phrase_places(words, phrase) for phrase, label in phrases}
            every = [place for found in places.values() for place in found]
            base = {label for label, found in places.items() if found}
            notices = index.match(words)
            row = (doc_id, len(words), len(every), min(every, default=None), max(every, default=None),
                   ",".join(sorted(base)), ",".join(sorted(base | notices.keys())),
                   1.0 if base else max(notices.values(), default=0.0))
            for name, value in zip(names, row, strict=True):
                out[name].append(value)
        return out

    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")
    names = [field.split()[0] for field in schema.split(", ")]
    return by_batch(documents.select(F.col("doc_id").cast("long"), "text"), work, schema)
