"""Importance weights, similarity joins and runs against brute force over built rows."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import jaccard, queries, repetitions, resampling
from orderlake.llm.common import likely_in

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in texts],
                                 "doc_id long, text string, print string, n string, score string")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, copies, a large group of near copies, a line that many share, and a long text."""
    draw = random.Random(7)
    prose = lambda n: " ".join(draw.choice(["River", "stone", "\u00dcber", "a,", "night"]) + str(draw.randrange(60)) for _ in range(n))
    made = [None, "", " \n\t", "one", "two words", "Two WORDS", prose(6000)]
    for size, copies in ((150, 30), (40, 12), (12, 5)):
        base = prose(size).split()
        for _ in range(copies):
            copy = [*base]
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(size)] = prose(1)
            made.append(" ".join(copy))
    made += [prose(draw.randrange(3, 60)) + "\nAll of this is free to share with everyone everywhere" for _ in range(40)]
    made += [made[20], made[20], made[6] + " end"]
    return list(enumerate(made)) + [(20, made[20]), (21, "another text under a repeated id")]


# Importance weights


def test_bit_sliced_sums_equal_plain_sums():
    draw = np.random.default_rng(3)
    gains = draw.integers(-9000, 9000, 1000)
    features = [draw.integers(0, 1000, n) for n in (0, 1, 7, 900)] + [np.full(5000, 7)]
    found = resampling.gain_sums(features, resampling.gain_planes(gains), 1000)
    assert found == [int(gains[some].sum()) for some in features]
    assert resampling.gain_sums([], resampling.gain_planes(gains), 1000) == []


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling(spark, texts, longest):
    target = [(0, "river0 stone1 STONE2 free to share"), (1, None), (2, "night5 night6")]
    found = [tuple(row) for row in resampling.resample(frame(spark, texts), frame(spark, target), 30, 10, longest).collect()]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    count = lambda some: collections.Counter(bucket for _, text in some for bucket in features(text)[1])
    s, t = count(texts), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scored = []
    for doc, text in texts:
        n_words, own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        scored.append((n_words >= 10, doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-row[4], row[1], row[2], row[3]) for row in scored if row[0])
    expected = [(doc, n, weight, -down, rank if rank <= len(able) * 30 // 100 else None)
                for rank, (down, doc, n, weight) in enumerate(able, 1)] + [(*row[1:], None) for row in scored if not row[0]]
    assert sorted(found, key=str) == sorted(expected, key=str)


# Similarity join


def brute_classes(texts, percent=90):
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root, links = [doc for doc, _ in texts], [0] * len(texts)
    near = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for i, j in near:
        links[i] += 1
        links[j] += 1
    while True:
        before = [*root]
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            return sorted((doc, len(own), first, n) for (doc, _), own, first, n in zip(texts, sets, root, links, strict=True))


@pytest.mark.parametrize(("dense", "rows"), [(8, 1500), (2, 7), (1000, 1500)])
def test_jaccard_classes(spark, texts, monkeypatch, dense, rows):
    monkeypatch.setattr(jaccard, "DENSE", dense)
    monkeypatch.setattr(jaccard, "ROWS", rows)
    found = sorted(map(tuple, jaccard.jaccard_classes(frame(spark, texts)).collect()))
    assert found == brute_classes(texts) and len({row[2] for row in found}) < len(found) - 10


@pytest.mark.parametrize("percent", [40, 84, 85, 100])
def test_jaccard_classes_for_other_limits(spark, texts, percent):
    found = sorted(map(tuple, jaccard.jaccard_classes(frame(spark, texts), percent=percent).collect()))
    assert found == brute_classes(texts, percent)


def test_texts_of_common_sentences_are_hardly_ever_candidates(spark):
    draw = random.Random(9)
    sentences = [" ".join(str(draw.randrange(10**9)) for _ in range(12)) for _ in range(200)]
    made = [(i, " ".join(draw.sample(sentences, 30))) for i in range(150)]
    sets = jaccard.token_sets(frame(spark, made + [(150, made[0][1] + " end")]), 3, 90)
    prints = {row["doc_id"]: row["print"] for row in sets.collect()}
    links = {frozenset(row) for row in jaccard.candidate_links(sets, 90).collect()}
    assert frozenset((prints[0], prints[150])) in links and len(links) < 5


def test_few_unwanted_rows_pass_the_filter(spark):
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "doc_id")
    passed = {row[0] for row in likely_in(rows, rows.where("doc_id % 100 = 0"), "doc_id").collect()}
    assert passed >= set(range(-20_000, 20_000, 100)) and len(passed) < 420


def test_texts_without_near_copies_are_not_shuffled(spark, workdir):
    draw = random.Random(8)
    prose = lambda: " ".join(str(draw.randrange(10**9)) for _ in range(300))
    made = [(i, prose()) for i in range(400)]
    frame(spark, made + [(400, made[0][1] + " end")]).write.parquet(f"{workdir}/texts")
    documents = spark.read.parquet(f"{workdir}/texts")
    texts = []
    original = type(documents).join

    def join(left, right, *how):
        if "text" in left.columns and "root" in right.columns:
            texts.append(left.count())
        return original(left, right, *how)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(documents), "join", join)
        found = jaccard.jaccard_classes(documents).collect()
    assert {row[0]: row[2] for row in found}[400] == 0 and len(found) == 401
    assert texts and max(texts) < 10


def test_prefixes_of_linked_sets_share_enough():
    draw = np.random.default_rng(5)
    for _ in range(300):
        size = int(draw.integers(1, 400))
        tokens = np.unique(draw.integers(0, 1 << 63, size + 40).astype(np.uint64))
        a = tokens[:size]
        b = np.concatenate([a[int(draw.integers(0, size // 10 + 1)):], tokens[size:size + int(draw.integers(0, size // 10 + 1))]])
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 90 * (len(a) + len(b) - shared):
            for order in jaccard.ORDERS:
                common = np.intersect1d(jaccard.prefix(a, order, 90), jaccard.prefix(b, order, 90))
                assert len(common) >= jaccard.least_shared(min(len(a), len(b)), 90)


@pytest.mark.parametrize("percent", [85, 90, 97])
def test_linked_sets_have_a_part_in_common(percent):
    draw = np.random.default_rng(percent)
    for _ in range(3000):
        a = int(draw.integers(1, 700))
        b = int(draw.integers(a, 100 * a // percent + 1))
        shared = -(-percent * (a + b) // (100 + percent))  # as few as linked sets may share
        tokens = draw.integers(0, 1 << 64, a + b, dtype=np.uint64)
        if shared <= a and (shared < a or a < b):
            one, other = np.sort(tokens[:a]), np.sort(tokens[a - shared:a - shared + b])
            assert len(np.intersect1d(jaccard.parts(one, percent), jaccard.parts(other, percent)))


# Runs


def brute_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("together", [1, 50, 200_000])
def test_runs(monkeypatch, together):
    monkeypatch.setattr(repetitions, "TOGETHER", together)
    draw = random.Random(together)
    for shortest in (2, 4, 12) * 30:
        made = [[draw.choice("abcdefghij"[:draw.choice([1, 2, 3, 10])]) for _ in range(draw.randrange(50))] for _ in range(4)]
        made += [(made[3] or ["x"]) * 3]
        found, kept = repetitions.collapse([" ".join(words) for words in made], shortest)
        for words, runs, text in zip(made, found, kept, strict=True):
            expected = brute_runs(words, shortest)
            assert sorted(tuple(run.values()) for run in runs) == expected
            gone = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert text == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_run_report(spark):
    rows = {row[0]: tuple(row)[1:] for row in queries.repeated_stretches(
        frame(spark, [(1, None), (2, "a b c " * 5 + "x " + "y " * 15), (3, "a b")])).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[2] == (2, 0, 15, 3, 5000, digest("0,15,3\n16,15,1\n"), digest("a b c x y"))
    assert rows[3][-1] == digest("a b")


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert jaccard.jaccard_classes(empty).count() == resampling.resample(empty, empty).count() == 0
    assert queries.repeated_stretches(empty).count() == 0


# Pipeline


def test_every_stage_takes_odd_rows(spark, texts, workdir):
    """Null texts, repeated rows and columns named like those that stages use inside."""
    labels = spark.createDataFrame([(i, 0, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{workdir}/labels.parquet")
    names = ["common_lines", "_id", "toxic", "_copy", "_words", "size", "taken", "print"]
    docs = frame(spark, texts).drop("print", "n", "score").withColumn("source", F.when(F.col("doc_id") % 3 > 0, "a"))
    docs = docs.withColumns({name: F.lit("own") for name in names}).dropDuplicates(["doc_id"])
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            found = stage(spark, rows, workdir)
            assert (found.count() > 0) == (rows is docs), name
            if name != "packing":
                assert found.columns == docs.columns, name
                assert found.where(" or ".join(f"{column} <> 'own'" for column in names)).isEmpty(), name
