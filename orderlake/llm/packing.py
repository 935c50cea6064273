"""Pack token sequences to a fixed length with the least padding, by minimum bin slack.

Documents are cut into full sequences and a remainder. For each further sequence
the longest remainder is taken, and a subset-sum search over a bitset of reachable
lengths finds the others that fill it best; walking the search back gives how many
of each length to take. A filling is repeated while enough pieces remain.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch, cut, stored
from orderlake.llm.tokens import END, encoder

LENGTH = 1024

#: Pieces that one task packs together, on average.
GROUP = 20_000


def token_pieces(documents: DataFrame, tokenizer: str, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens with a closing 0, cut at multiples of ``length``.

    ``tokenizer`` is the tokenizer file's text. Returns doc_id, start, length,
    ids_crc32 and doc_tokens for each piece, and ids (little-endian, 4 bytes each)
    on request. Null texts count as empty: their one token is the closing id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def work(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in names}
        for doc_id, ids in zip(rows["doc_id"], encoder(shared.value).encode(rows["text"]), strict=True):
            ids += END.to_bytes(4, "little")
            for at in range(0, len(ids), 4 * length):
                piece = ids[at:at + 4 * length]
                for name, value in zip(names, (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece),
                                               len(ids) // 4, piece), strict=False):
                    out[name].append(value)
        return out

    return by_batch(documents.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids)


def best_filling(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length fill ``space`` best, without exceeding it."""
    reach, steps, mask = 1, [], (1 << (space + 1)) - 1
    for size in sorted(counts, reverse=True):
        left, some = min(counts[size], space // size), 1
        while left and not reach >> space & 1:
            some = min(some, left)
            steps.append((size, some, reach))
            reach |= reach << (size * some) & mask
            left, some = left - some, some * 2
    taken: dict[int, int] = defaultdict(int)
    filled = reach.bit_length() - 1
    for size, some, before in reversed(steps):
        if not before >> filled & 1:
            taken[size] += some
            filled -= size * some
    return dict(taken)


def fillings(counts: dict[int, int], length: int = LENGTH) -> list[tuple[dict[int, int], int]]:
    """Fillings (pieces by length) and how often each is used, until no piece is left."""
    counts, found = dict(counts), []
    while counts:
        longest = max(counts)
        rest = {size: n - (size == longest) for size, n in counts.items() if n > (size == longest)}
        filling = best_filling(rest, length - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[size] // n for size, n in filling.items())
        found.append((filling, times))
        for size, n in filling.items():
            counts[size] -= n * times
            if not counts[size]:
                del counts[size]
    return found


def pack_group(pieces: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """Add bin and offset to the pieces of one group."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ignore_index=True)
    waiting = {size: rows.tolist() for size, rows in pieces.groupby("length").groups.items()}
    bins, offsets, number = [0] * len(pieces), [0] * len(pieces), 0
    for filling, times in fillings({size: len(rows) for size, rows in waiting.items()}, length):
        for _ in range(times):
            offset = 0
            for size in sorted(filling, reverse=True):
                for _ in range(filling[size]):
                    row = waiting[size].pop()
                    bins[row], offsets[row] = number, offset
                    offset += size
            number += 1
    return pieces.assign(bin=bins, offset=offsets)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id (gapless from 0) and offset to pieces of 1 to ``length`` tokens.

    ``pieces`` has doc_id, start and length, and any other columns besides; it is
    read more than once, so pass a stored table. No sequence exceeds ``length``, and
    only the last one of each group has notable slack.
    """
    groups = max(1, -(-pieces.count() // GROUP))
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int")
    packed = cut(pieces.withColumn("_group", group).groupBy("_group").applyInPandas(
        lambda rows: pack_group(rows, length),
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", _group int, bin long, offset long"))
    used = packed.groupBy("_group").agg((F.max("bin") + 1).alias("_used"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = used.select("_group", F.coalesce(F.sum("_used").over(before), F.lit(0)).alias("_base"))
    return packed.join(bases, "_group").select(
        *pieces.columns, (F.col("_base") + F.col("bin")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Tokenize documents once and pack all of their tokens into sequences.

    Reads doc_id and text; repeated rows are packed each for itself, and an empty
    table gives no sequences.
    """
    return pack(stored(token_pieces(documents, tokenizer, length), "pieces"), length)
