"""Token files: documents as id arrays, each compressed with a dictionary they share.

Short documents compress badly alone. A dictionary trained on some of the id
arrays gives each of them the context of the rest, so one document can be read
without its neighbours. A file holds blocks of documents in ascending order of
doc_id: their compressed arrays one after another, an index of ids and offsets, and
the hash of the dictionary. Blocks and dictionary are rows of Parquet tables, so
that Spark commits whole files only and any store it can reach will do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch
from orderlake.llm.tokens import END, encoder

#: Documents whose ids train the dictionary, bytes of each that are used, and the dictionary's size.
SAMPLE, SAMPLE_BYTES, DICTIONARY = 1000, 16_384, 65_536

#: A block is closed at this many compressed bytes or documents.
BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 20, 4096

_BLOCK = "first_doc long, last_doc long, documents int, width int, dictionary string, ids binary, offsets binary, frames binary"


def write_tokens(documents: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode every whole text, append id 0, and write token files to ``folder``.

    ``tokenizer`` is the tokenizer file's text. Null texts count as empty, null
    doc_ids are left out, repeated rows are each kept; other columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    trained = train_dictionary(rows, tokenizer)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "hash string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value)
        width = 2 if known.tokenizer.get_vocab_size() <= 1 << 16 else 4
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained))
        ids, frames, size = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256).to_pydict()
                for doc_id, found in zip(part["doc_id"], known.encode(part["text"]), strict=True):
                    if size >= BLOCK_BYTES or len(ids) == BLOCK_DOCUMENTS:
                        yield _block(ids, frames, width, name)
                        ids, frames, size = [], [], 0
                    found = np.append(np.frombuffer(found, "<u4"), END).astype(f"<u{width}")
                    frames.append(press.compress(found.tobytes()))
                    ids.append(doc_id)
                    size += len(frames[-1])
        if ids:
            yield _block(ids, frames, width, name)

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, _BLOCK)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def train_dictionary(documents: DataFrame, tokenizer: str, sample: int = SAMPLE) -> bytes:
    """A dictionary for id arrays, from the ``sample`` documents with the smallest id hashes.

    Empty when there are too few documents to train one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    chosen = F.broadcast(documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample))

    def arrays(rows: dict[str, list]) -> dict[str, list]:
        known = encoder(shared.value)
        kind = "<u2" if known.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        return {"ids": [np.frombuffer(ids, "<u4").astype(kind).tobytes()[:SAMPLE_BYTES]
                        for ids in known.encode(rows["text"])]}

    found = [bytes(row[0]) for row in by_batch(
        documents.join(chosen, "doc_id", "left_semi").select("text"), arrays, "ids binary").sort("ids").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY, found).as_bytes() if found else b""
    except zstandard.ZstdError:
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _block(ids: list[int], frames: list[bytes], width: int, dictionary: str) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, frames)], dtype="<i8").tobytes()
    values = (ids[0], ids[-1], len(ids), width, dictionary, np.array(ids, "<i8").tobytes(), offsets, b"".join(frames))
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary())
    names = [field.split()[0] for field in _BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)


def read_tokens(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """doc_id and ids (little-endian, 4 bytes each) of all documents in token files, or of one.

    For one document, only its block is read and only its own array decompressed.
    """
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    dictionaries = {row["hash"]: bytes(row["content"]) for row in spark.read.parquet(f"{folder}/dictionary").collect()}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = {name: zstandard.ZstdDecompressor(dict_data=_dictionary(content)) for name, content in dictionaries.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ids, offsets = np.frombuffer(block["ids"], "<i8"), np.frombuffer(block["offsets"], "<i8")
                wanted = range(len(ids)) if doc_id is None else np.flatnonzero(ids == doc_id)
                kind = f"<u{block['width']}"
                found = [np.frombuffer(open_[block["dictionary"]].decompress(
                    block["frames"][offsets[k]:offsets[k + 1]]), kind).astype("<u4").tobytes() for k in wanted]
                yield pa.RecordBatch.from_arrays([pa.array([int(ids[k]) for k in wanted], pa.int64()),
                                                  pa.array(found, pa.binary())], ["doc_id", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, ids binary")
