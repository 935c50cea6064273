"""Quality rules for documents: counts within each text, and lines that a host repeats.

Menus, headers and notices recur across a host's documents. Lines found in more
than a fixed number of a host's documents are removed, however many it has, and a
document that consists mostly of such lines is rejected.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import SPACES, by_batch, cut

#: Characters that mark tables, code and markup remains.
SYMBOLS = "#*$%&|<>"

#: A line is a host's boilerplate in more than this many different documents.
MOST = 10

#: A document is rejected when more than this share of its words is boilerplate.
DEPLETED = 0.5

_DIGITS = str.maketrans("123456789", "000000000")
_SCHEMA = ("doc_id long, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, text_hash long, lines array<struct<hash:long,words:int>>")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside any run of ``window`` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    runs = ids = np.array([seen.setdefault(word, len(seen)) for word in words], np.int64)
    for k in range(1, window):
        runs = runs[:-1] * len(seen) + ids[k:]
        if len(seen) > 2_000_000:  # three such numbers no longer fit one integer
            runs = np.unique(runs, return_inverse=True)[1]
    order = np.sort(runs)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words), bool)
    for start in [np.flatnonzero(np.isin(runs, twice))]:
        for k in range(window):
            covered[start + k] = True
    return int(covered.sum())


def line_hash(line: str) -> int:
    """Hash of a line with case, digits and spacing evened out."""
    return _signed_hash(" ".join(line.lower().translate(_DIGITS).split()).encode("utf-8", "replace"))


def text_hash(text: str | None) -> int:
    """Hash of a whole text with spacing evened out: equal for copies only."""
    return _signed_hash(b" ".join((text or "").encode("utf-8", "replace").split()))


def _signed_hash(value: bytes) -> int:
    number = xxhash.xxh64_intdigest(value)
    return number - (1 << 64) if number >> 63 else number


def _measure(rows: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {"doc_id": rows["doc_id"], "source": rows["source"], "lines": [],
                            "text_hash": [text_hash(text) for text in rows["text"]]}
    counts = [text_counts(text) for text in rows["text"]]
    for name, values in zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
                            zip(*counts, strict=True), strict=True):
        out[name] = list(values)
    for text in rows["text"]:
        out["lines"].append([{"hash": line_hash(line), "words": len(line.encode("utf-8", "replace").split())}
                             for line in (text or "").split("\n") if line.strip(SPACES)])
    return out


def common_lines(measured: DataFrame, most: int = MOST) -> DataFrame:
    """source and hash of the lines in more than ``most`` different documents of a host.

    Documents count as different when their whole texts differ, however many lines
    they share; copies of one document count once.
    """
    each = measured.select("source", "text_hash", F.explode(F.array_distinct("lines.hash")).alias("hash")).distinct()
    return (each.groupBy("source", "hash").agg(F.count("*").alias("_found"))
            .where(F.col("_found") > most).select("source", "hash"))


def judge(documents: DataFrame, most: int = MOST, depleted: float = DEPLETED) -> DataFrame:
    """Counts and verdict of every document, over its whole text.

    Reads doc_id, text and source (the host). Returns doc_id, the five counts of
    :func:`text_counts`, n_common_words (words in the host's common lines),
    common_lines (their hashes), base_failed (under 50 words, or over half of them
    in repeated word runs) and kept. Null texts count as empty and fail; a null
    source is a host of its own; repeated rows are judged alike.
    """
    measured = cut(by_batch(documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"),
                            _measure, _SCHEMA))
    common = cut(common_lines(measured, most))
    # Lines that are common somewhere, and where: each document then looks its own up.
    each = measured.select("doc_id", "source", F.inline("lines"))
    match = each["source"].eqNullSafe(common["source"]) & (each["hash"] == common["hash"])
    removed = (each.join(common, match, "left_semi").groupBy("doc_id")
               .agg(F.sum("words").alias("_words"), F.collect_set("hash").alias("common_lines")))
    copies = measured.groupBy("doc_id").agg(F.count("*").alias("_copies"))
    removed = removed.join(copies, "doc_id").withColumn("_words", F.floor(F.col("_words") / F.col("_copies")))
    lost = F.coalesce("_words", F.lit(0)).cast("long")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.join(removed, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        lost.alias("n_common_words"), "common_lines", failed.alias("base_failed"),
        (~failed & (lost <= depleted * F.col("n_words"))).alias("kept"))


def kept_documents(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents kept by :func:`judge`, without their common lines.

    Rows that repeat a doc_id share one verdict: kept if any of them is.
    """
    columns, schema = documents.columns, documents.schema
    lines = "common_lines"
    while lines in map(str.lower, columns):
        lines = f"_{lines}"
    plan = (verdicts.where("kept").select(F.col("doc_id").alias("_id"), F.col("common_lines").alias("_lines"))
            .dropDuplicates(["_id"]))
    rows = (documents.select(F.struct(*columns).alias("_row")).join(plan, F.col("_row.doc_id") == F.col("_id"))
            .select("_row.*", F.col("_lines").alias(lines)))

    def clean(batch: dict[str, list]) -> dict[str, list]:
        for i, (text, common) in enumerate(zip(batch["text"], batch[lines], strict=True)):
            if common:
                known = set(common)
                text = "\n".join(x for x in text.split("\n") if not x.strip(SPACES) or line_hash(x) not in known)
                batch["text"][i] = text
                if "n_chars" in batch:
                    batch["n_chars"][i] = len(text)
        return {name: batch[name] for name in columns}

    return by_batch(rows, clean,
                    ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))
