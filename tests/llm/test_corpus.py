"""Corpus operators against brute force, exact round trips and built edge cases."""

import collections
import itertools
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import (components, licenses, line_quality, mixing, nearest, packing, sharding, simhash, token_files,
                           tokens, toxicity, url_filter)
from orderlake.llm.tokens import Encoder, load_spec
from orderlake.operators.ranges import running_total

SCHEMA = "doc_id long, text string, source string, score string, size string, print string"


@pytest.fixture(scope="module")
def tokenizer():
    return load_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up rows: null, empty and blank texts, copies, a long text, repeated rows, null keys."""
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice(["river", "stone", "Über", "a", "letter,", "night."]) + str(draw.randrange(50))
                               for _ in range(n))
    copy = prose(90)
    texts = [None, "", " \n\t", "one", "two words", copy, copy, copy + " end", prose(20_000), "x\x00y  z\u00a0 \n\n q"]
    texts += [prose(draw.randrange(1, 400)) for _ in range(60)]
    rows = [(i, text, [None, "a", "b", "a"][i % 4], "extra", "extra", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(frame):
    return [row.asDict(recursive=True) for row in frame.collect()]


def test_running_total_spans_blocks(spark):
    values = [(i * 977, i % 3, i % 7) for i in range(400)]
    frame = spark.createDataFrame(values, "id long, part int, v int").repartition(5)
    found = {row["id"]: row["t"] for row in rows(running_total(frame, "v", "t", "id", within=("part",)))}
    assert found == {i: sum(v for j, q, v in values if q == p and j < i) for i, p, _ in values}


@pytest.mark.parametrize("remembered", [0, 250_000])
def test_encoder_equals_plain_tokenizer(tokenizer, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED", remembered)
    own = Encoder(tokenizer)
    texts = ["a  b", " lead", "trail ", "x\n\ny", "tab\tz .,", "it's 12.5, ok...", "", "é\u2003 ü\u00a0", "a\x00b c", "<|endoftext|> a",
             "a <|endoftext|>", "x<|endoftext|>\n<|endoftext|>  y", "foo!!'s it's!'s [x] {y}$$$ ,z", "foo., bar.) baz", "\n a\n", "\x85x \x1cy\x1c z", "\u3000 a 's b's\n's", "foo. foo, it. 's.", " ", "\n"]
    for part in (texts[:8], texts[8:], texts[::-1]):
        own.encode(part)
    assert own.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in Tokenizer.from_str(tokenizer).encode_batch(
        texts, add_special_tokens=False)]


# Toxicity


def test_grammar_marks_clauses():
    known = toxicity.lexicon()
    said = lambda text: [mark for mark, _ in toxicity.marks(text, known)]
    assert said("You idiot") == ["aimed"]
    assert said("an idiot, you know") == ["aimed"] and said("an idiot, an idiot, you") == ["insult", "aimed"]
    assert said("he is not an idiot") == ["denied"]
    assert said("She wrote idiot") == ["reported"]
    assert said("They kill time") == ["menace"] and said("kill time") == []
    assert said("not. idiot") == ["insult"]
    assert said(None) == said("") == []
    rated = lambda text: toxicity.score(toxicity.marks(text, toxicity.lexicon({b"green": 0.3})))
    assert rated("green you") == rated("you green") < 0.5
    assert rated("an idiot") < 0.7 < min(rated("an idiot. a moron"), rated("you idiot"), rated("idiot, you"))


def test_toxic_stems_are_learned(spark):
    # Made-up labels: documents that call somebody a word on "grumf" are toxic.
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeiourstln") for _ in range(6))
    made = [(i, " ".join([word() for _ in range(40)] + ["you"] + ["grumf" + draw.choice(["", "er", "ig"])] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(400)]
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    stems = toxicity.learn_stems(frame.select("doc_id", "text"), frame.where("doc_id < 200").select("doc_id", "toxic"))
    found = rows(toxicity.toxic_scores(frame, stems).where("doc_id >= 200"))
    assert all((row["score"] >= 0.7) == (row["doc_id"] % 4 == 0) for row in found)


def test_toxicity_on_held_out_labels(spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scores = toxicity.toxic_scores(docs, toxicity.learn_stems(docs, labels.where(~toxicity.held_out("doc_id"))))
    found = rows(scores.join(labels, "doc_id").where(toxicity.held_out("doc_id")).select("score", "toxic"))
    right = sum((row["score"] >= 0.7) == bool(row["toxic"]) for row in found)
    caught = [row["score"] >= 0.7 for row in found if row["toxic"]]
    assert right >= 0.95 * len(found) and sum(caught) >= 0.85 * len(caught)


# Mixing


def brute_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in full]
        level = left / sum(weight[n] for n in open_) if open_ else 0
        over = [n for n in open_ if level * weight[n] > most * sizes[n]]
        if not over:
            return full | {n: level * weight[n] for n in open_}
        for n in over:
            full[n] = most * sizes[n]
            left -= full[n]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 2000, None: 30}, {"a": 5}, {"a": 0, "b": 7, "c": 900, "d": 1}])
def test_targets_reshare_what_is_left(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row["source"]: row["target"] for row in rows(mixing.source_targets(frame))}
    assert found == pytest.approx(brute_targets(sizes))


def test_mix_meets_targets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 8)
    found = rows(mixing.mix(documents))
    assert len(found) == documents.count()
    by_source = collections.defaultdict(list)
    for row in found:
        by_source[row["source"]].append(row)
        assert 0 <= row["taken"] <= 3 * row["size"]
    for group in by_source.values():
        assert sum(row["taken"] for row in group) == pytest.approx(group[0]["target"], abs=2)
    again = rows(mixing.mix(documents.repartition(7)))
    key = lambda row: tuple(map(str, row.values()))
    assert sorted(map(key, found)) == sorted(map(key, again))


def test_pivot_keeps_expectations():
    frame = pd.DataFrame({"doc_id": range(4), "source": "a", "size": [5, 3, 8, 2], "part": [0.2, 0.5, 0.7, 0.4]})
    runs = [mixing.pivot(frame, str(seed)).set_index("doc_id")["part"] for seed in range(3000)]
    mean = sum(runs) / len(runs)
    assert mean.sort_index().tolist() == pytest.approx(frame["part"].tolist(), abs=0.04)
    assert all(sum(0 < x < 1 for x in run) <= 1 for run in runs)


def test_mixed_documents_repeat_and_cut(spark):
    docs = spark.createDataFrame([(1, " a b\n c ", 8), (2, "d e", 3)], "doc_id long, text string, n_chars long")
    taken = spark.createDataFrame([(1, 3, 5), (2, 2, 0)], "doc_id long, size long, taken long")
    assert sorted(row["text"] for row in rows(mixing.mixed_documents(docs, taken))) == [" a b", " a b\n c "]


# URLs


def test_url_rules(spark):
    urls = [None, "no scheme", "http://Shop.EXAMPLE.com/en/1?x=http://a.net/es/", "https://www.example.com/en/", "ftp://a.net/es/?q",
            "http://notexample.com/en/", "http://a.org#x", "http://com", "x://example.com/en"]
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = {row["page_id"]: row for row in rows(url_filter.judge_urls(pages))}
    assert [found[i]["rule"] for i in range(9)] == [None, None, "example.com/en/", "www.example.com/en/", "net/es/", "com/", None, None, "com/"]
    assert (found[2]["host"], found[2]["path"]) == ("shop.example.com", "/en/1")
    assert found[0]["host"] == found[1]["path"] == ""
    assert all(row["verdict"] in ("allow", "block") for row in found.values())


def test_url_trees_learn_labels(spark):
    # Made-up labels: long query strings are blocked.
    made = [(i, f"http://h{i % 9}.org/a/{i}" + "?a=1&b=2&c=3" * (i % 2), i % 2) for i in range(400)]
    frame = spark.createDataFrame(made, "page_id long, url string, label int")
    found = rows(url_filter.judge_urls(frame.where("page_id >= 200"), rules={}, labelled=frame.where("page_id < 200")))
    assert all((row["verdict"] == "block") == bool(row["page_id"] % 2) for row in found)


# SimHash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(values, near):
    root = {v: v for v in values}
    for _ in values:
        for a, b in itertools.combinations(sorted(values), 2):
            if near(a, b):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(documents, empty):
    found = rows(simhash.near_duplicates(documents))
    texts = {row["doc_id"]: row["text"] for row in rows(documents)}
    assert len(found) == documents.count()
    prints = {i: brute_fingerprint(text) for i, text in texts.items()}
    assert all(row["fingerprint"] == f"{prints[row['doc_id']]:016x}" for row in found)
    root = brute_components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {row["doc_id"]: row["component_id"] for row in found} == root
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize(("dense", "distance"), [(1000, 2), (1, 2), (1, 1), (1000, 1)])
def test_links_connect_all_near_prints(spark, monkeypatch, dense, distance):
    monkeypatch.setattr(simhash, "DENSE", dense)
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(12)}
    for value in [*values]:
        for _ in range(4):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.near_links(spark.createDataFrame([(signed(v),) for v in values], "print long"), distance)
    assert all(((row["a"] ^ row["b"]) & (1 << 64) - 1).bit_count() <= distance for row in rows(links))
    found = {row["node"]: row["root"] for row in rows(components.components(links))}
    root = brute_components([signed(v) for v in values], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    assert {v: found.get(v, v) for v in root} == root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 500), (700, 600)], "a long, b long")
    found = {row["node"]: row["root"] for row in rows(components.components(links))}
    assert found == {i: 0 for i in range(101)} | {600: 600, 700: 600}


# Sharding


def test_transfers_move_the_fewest_bytes():
    sizes, capacities = {0: 50, 1: 10, 2: 30}, {0: 23, 1: 23, 2: 22, 3: 22}
    flow = sharding.transfers(sizes, capacities)
    assert sum(n for old, new, n in flow if old != new) == (50 - 23) + (30 - 22)
    assert {old: sum(n for o, _, n in flow if o == old) for old in sizes} == sizes
    assert all(sum(n for _, new, n in flow if new == shard) <= capacity for shard, capacity in capacities.items())


def test_reshard_round_trip(documents, spark):
    many = documents.unionByName(documents.withColumn("doc_id", F.col("doc_id") + 1000).where("length(text) < 9999")).where(
        "length(text) < 9999 or text is null")
    found = sharding.reshard(many, F.pmod("doc_id", F.lit(3)), 5).cache()
    key = lambda frame: sorted((row["doc_id"], row["text"] or "", row["text"] is None) for row in rows(frame))
    assert key(found) == key(many)
    sizes = [row["n"] for row in rows(found.groupBy("shard").agg(F.sum(sharding.stored_size()).alias("n")))]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 2500
    assert key(sharding.reshard(documents, F.pmod("doc_id", F.lit(3)), 5)) == key(documents)  # with the long text


def test_reshard_returns_untouched_shards(spark, workdir):
    # One text that outgrows every new shard, and fifteen short ones that can stay where they are.
    frame = spark.createDataFrame([(i, "x" * (100 if i else 100_000)) for i in range(16)], "doc_id long, text string")
    found = {row["doc_id"]: row for row in rows(sharding.reshard(frame, F.col("doc_id"), 24, f"{workdir}/shards"))}
    assert {i: len(row["text"]) for i, row in found.items()} == {i: 100 if i else 100_000 for i in range(16)}
    assert all(found[i]["shard"] == found[i]["old_shard"] == i for i in range(1, 16))
    assert spark.read.parquet(f"{workdir}/shards").count() < 16
    still = sharding.reshard(frame.where("doc_id = 0"), F.lit(0), 1, f"{workdir}/still")
    assert [row["shard"] for row in rows(still)] == [0]


# Packing


@pytest.mark.parametrize("seed", range(5))
def test_best_filling_is_optimal(seed):
    draw = random.Random(seed)
    counts = {draw.randrange(1, 30): draw.randrange(1, 4) for _ in range(5)}
    space = draw.randrange(10, 60)
    filling = packing.best_filling(counts, space)
    assert all(n <= counts[size] for size, n in filling.items())
    pieces = [size for size, n in counts.items() for _ in range(n)]
    best = max(total for k in range(len(pieces) + 1) for some in itertools.combinations(pieces, k) if (total := sum(some)) <= space)
    assert sum(size * n for size, n in filling.items()) == best


def test_packed_pieces_hold_every_token_once(documents, tokenizer, empty):
    found = rows(packing.pack_documents(documents.dropDuplicates(["doc_id"]), tokenizer, 64))
    texts = {row["doc_id"]: row["text"] or "" for row in rows(documents)}
    ids = dict(zip(texts, Encoder(tokenizer).encode(list(texts.values())), strict=True))
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for row in found:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
        whole = ids[row["doc_id"]] + bytes(4)
        assert row["ids_crc32"] == zlib.crc32(whole[4 * row["start"]:4 * (row["start"] + row["length"])])
    for group, start, total in ((by_doc, "start", None), (by_sequence, "offset", 64)):
        for pieces in group.values():
            at = 0
            for piece in sorted(pieces, key=lambda piece: piece[start]):
                assert piece[start] == at
                at += piece["length"]
            assert at <= (total or pieces[0]["doc_tokens"])
    assert by_doc.keys() == texts.keys() and sorted(by_sequence) == list(range(len(by_sequence)))
    assert packing.pack_documents(empty, tokenizer).count() == 0


# Licences


def test_license_notices(spark, empty):
    # Made-up notices.
    texts = ["Foo. Licensed under CC BY-NC 4.0.", "licensed UNDER the apache license; version 2.0 x", "All rights reserved. all rights reserved",
             "license", "the general public licenses", None, "", "Released under the\nMIT License"]
    frame = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, *["the of under a"] * 20])], "doc_id long, text string")
    found = {row["doc_id"]: row for row in rows(licenses.scan(frame, licenses.word_rarity(frame)))}
    assert [found[i]["labels"] for i in range(8)] == ["cc-by,cc-by-nc-4.0", "apache-2.0", "reserved", "", "", "", "", "mit"]
    assert [found[2][x] for x in ("n_words", "n_base", "first_word", "last_word", "base_labels", "score")] == [6, 2, 0, 3, "reserved", 1.0]
    assert found[5]["first_word"] is None and found[5]["score"] == 0
    assert licenses.scan(empty, licenses.word_rarity(empty)).count() == 0


# Quality rules


def brute_repeats(words):
    seen = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) for k in range(3) if seen[tuple(words[i:i + 3])] > 1})


@pytest.mark.parametrize("seed", range(20))
def test_repeated_words(seed):
    draw = random.Random(seed)
    words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(30))]
    assert line_quality.repeated_words(words) == brute_repeats(words)


def test_text_counts():
    assert line_quality.text_counts("a b#\n\n a\na b#\n \u00e9\u00a0x") == (6, 10, 2, 1, 0)
    assert line_quality.text_counts(None) == (0, 0, 0, 0, 0)


def test_common_lines_are_removed(spark, empty):
    word = lambda i, k: f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}"
    body = lambda i: " ".join(word(i, k) for k in range(60))
    menu = "Home  About 12 Contact"
    rows_in = [(i, f"{body(i)}\n{menu}", "a") for i in range(30)]
    rows_in += [(100, "\n".join([menu] * 30), "a"), (101, None, None), (102, body(0), None)]
    rows_in += [(200 + i, body(40) + "\nsame last line", "b") for i in range(50)]  # copies of one document
    frame = spark.createDataFrame(rows_in, "doc_id long, text string, source string")
    verdicts = line_quality.judge(frame)
    found = {row["doc_id"]: row for row in rows(verdicts)}
    assert {i for i, row in found.items() if not row["kept"]} == {100, 101}
    assert all(found[i]["n_common_words"] == 4 for i in range(30)) and found[220]["n_common_words"] == 0
    kept = {row["doc_id"]: row["text"] for row in rows(line_quality.kept_documents(frame, verdicts))}
    assert kept[3] == body(3) and kept[200].endswith("same last line")
    assert line_quality.judge(empty).count() == 0


def test_menus_of_many_lines_are_common(spark):
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    menu = "\n".join(f"menu entry {name(k)}" for k in range(20))
    texts = [f"{menu}\nabout {name(i)} alone" for i in range(40)] + [f"{name(i)} " * 3 for i in range(300)]
    frame = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {row["doc_id"]: row for row in rows(line_quality.judge(frame))}
    assert all(found[i]["n_common_words"] == 60 and not found[i]["kept"] for i in range(40))


def test_common_lines_do_not_depend_on_the_size_of_the_host(spark):
    texts = [f"page {chr(97 + i)}\nshared passage" for i in range(11)] + [f"other {chr(97 + i)}\nrare passage" for i in range(10)]
    frame = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    more = spark.range(100, 2100).select("id", F.concat(F.lit("own "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")), F.lit("a"))
    for host in (frame, frame.union(more)):
        found = {row["doc_id"]: row["n_common_words"] for row in rows(line_quality.judge(host))}
        assert {i for i, n in found.items() if n} == set(range(11))


# Token files


def test_token_files_round_trip(documents, tokenizer, spark, workdir, empty):
    token_files.write_tokens(documents, tokenizer, f"{workdir}/t")
    texts = {row["doc_id"]: row["text"] for row in rows(documents)}
    ids = dict(zip(texts, Encoder(tokenizer).encode(list(texts.values())), strict=True))
    found = rows(token_files.read_tokens(spark, f"{workdir}/t"))
    assert len(found) == documents.count()
    assert all(bytes(row["ids"]) == ids[row["doc_id"]] + bytes(4) for row in found)
    one = rows(token_files.read_tokens(spark, f"{workdir}/t", doc_id=7))
    assert [bytes(row["ids"]) for row in one] == [ids[7] + bytes(4)]
    token_files.write_tokens(empty, tokenizer, f"{workdir}/e")
    assert token_files.read_tokens(spark, f"{workdir}/e").count() == 0


# Nearest neighbours


@pytest.mark.parametrize("held", [1, 100_000])
def test_nearest_equals_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(nearest, "BLOCK", 40)
    monkeypatch.setattr(nearest, "HELD", held)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(150, 8)).astype("f4").tolist()
    vectors[7], vectors[9], vectors[11] = vectors[50], vectors[50], [2 * x for x in vectors[50]]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], []]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    found = collections.defaultdict(list)
    for row in rows(nearest.nearest(frame, frame.where("vec_id % 10 = 0 or vec_id > 150"), 5).orderBy("query_id", "rank")):
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    matrix = np.array(vectors, float)
    assert found.keys() == set(range(0, 150, 10))
    for query, answers in found.items():
        scores = nearest.cosines(np.repeat(matrix[[query]], len(matrix), 0), matrix)
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:5]
        assert answers == [(i, -s) for s, i in best]


def test_queries_are_not_broadcast_to_all_candidates(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 20)
    draw = np.random.default_rng(6)
    frame = spark.createDataFrame(list(enumerate(draw.normal(size=(200, 8)).tolist())), "vec_id long, embedding array<double>")
    found = nearest.nearest(frame, frame.where("vec_id % 10 = 0"), 5)
    assert len(found.collect()) == 100
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("held", "share"), [(7, 30), (16, 1000)])
def test_tiles_of_any_size_find_the_same(spark, monkeypatch, held, share):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(300, 8))
    vectors[100:180] = vectors[100]
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    answers = lambda: sorted(map(tuple, nearest.nearest(frame, frame.where("vec_id % 10 = 0"), 5).collect()))
    expected = answers()
    for name, value in {"BLOCK": 9, "HELD": held, "SHARE": share}.items():
        monkeypatch.setattr(nearest, name, value)
    assert answers() == expected and expected[50:55] == [(100, i, 100 + i, expected[50][3]) for i in range(1, 6)]


def test_nearest_of_repeated_rows(spark):
    draw = np.random.default_rng(4)
    vectors = list(enumerate(draw.normal(size=(40, 8)).tolist()))
    frame = lambda made: spark.createDataFrame(made, "vec_id long, embedding array<double>")
    answers = lambda made: sorted(map(tuple, nearest.nearest(frame(made), frame(made).where("vec_id < 9"), 5).drop("score").collect()))
    # Another vector under an id that exists: the nearer one counts.
    turned = [(i, [-x for x in vector]) for i, vector in vectors[20:]]
    best = {}
    for q, asked in vectors[:9]:
        for i, vector in vectors + turned:
            if i != q:
                score = float(nearest.cosines(np.array([asked]), np.array([vector]))[0])
                best[q, i] = max(score, best.get((q, i), -2))
    expected = [(q, rank, i) for q in range(9)
                for rank, (_, i) in enumerate(sorted((-s, i) for (p, i), s in best.items() if p == q)[:5], 1)]
    assert answers(vectors * 7 + turned * 2) == expected
