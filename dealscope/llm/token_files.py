"""Token-id files: fixed-width bit packing with random access.

A written folder holds two Parquet tables.

* ``blocks``: consecutive documents in ascending id order.  ``packed`` holds
  the block's token ids, each in the fewest bits that hold any id of the
  vocabulary, least significant bit first; ``doc_ids`` and ``doc_ends`` say
  which document ends at which token of the block.  ``part`` and ``start``
  place the block: the part it was written in, and its first token there.
* ``parts``: the position of each part's first token in the whole.

Every id has the same width, so token ``i`` of a block starts at bit
``i * bits``: a reader unpacks any range with numpy, without what stands
before it.  Spark's writer commits the files, so a lost executor or a repeated
task leaves no partial block behind.

Texts that are null or empty give the end id alone.  Documents with a null id
come first; repeated ids stay separate documents, ordered by their text.
An empty table gives empty files.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm import tokens
from dealscope.session import new_run_dir, tables

BLOCK_TOKENS = 1 << 16
_BLOCKS = ("part int, start long, n_tokens long, bits int, doc_ids array<bigint>, "
           "doc_ends array<bigint>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, one after another, least significant bit first."""
    ids = np.ascontiguousarray(ids, "<u4")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    columns = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(columns[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only their bytes."""
    first, last = start * bits, stop * bits
    raw = np.frombuffer(packed, np.uint8)[first // 8:(last + 7) // 8]
    if bits in (8, 16, 32):
        return raw.view(f"<u{bits // 8}").astype(np.uint32)
    flat = np.unpackbits(raw, bitorder="little")[first % 8:first % 8 + last - first]
    out = np.zeros((stop - start, 32), np.uint8)
    out[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(out, axis=1, bitorder="little").view("<u4").ravel()


def _blocks(batches, tokenizer: str, end_id: int, bits: int, block_tokens: int):
    """Encode sorted documents and close a block whenever it is full."""
    encoder, part = tokens.encoder(tokenizer), TaskContext.get().partitionId()
    ids, docs, ends, size, start = [], [], [], 0, 0

    def block():
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([start]), pa.array([size]),
             pa.array([bits], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
             pa.array([ends], pa.list_(pa.int64())),
             pa.array([pack(np.concatenate(ids), bits)], pa.binary())],
            ["part", "start", "n_tokens", "bits", "doc_ids", "doc_ends", "packed"])

    for batch in batches:
        names = batch.column(0).to_pylist()
        for row, offsets, found in encoder.encode(batch.column(1), end_id):
            for k in range(len(offsets) - 1):
                ids.append(found[offsets[k]:offsets[k + 1]])
                size += len(ids[-1])
                docs.append(names[row + k])
                ends.append(size)
                if size >= block_tokens:
                    yield block()
                    ids, docs, ends, size, start = [], [], [], 0, start + size
    if docs:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write them under ``path``.

    ``tokenizer`` is a tokenizer file that every executor can read.  The texts
    are range-partitioned once; each task then encodes and writes its own part.
    """
    bits = max(1, (max(tokens.vocabulary_size(tokenizer), end_id + 1) - 1).bit_length())
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(partial(_blocks, tokenizer=tokenizer, end_id=end_id, bits=bits,
                               block_tokens=block_tokens), _BLOCKS).write.parquet(f"{path}/blocks")
    # One row per writing task, so this window stays small however large the corpus is.
    parts = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(
        F.sum("n_tokens").alias("n"))
    parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset")
                 ).write.parquet(f"{path}/parts")


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks, ``start`` counted from the first token of the whole."""
    parts = spark.read.parquet(f"{path}/parts")
    return (spark.read.parquet(f"{path}/blocks").join(F.broadcast(parts), "part")
            .withColumn("start", F.col("start") + F.col("offset")).drop("offset", "part"))


def _range_ids(batches, start: int, stop: int):
    for batch in batches:
        for row in batch.to_pylist():
            a, b = max(start, row["start"]), min(stop, row["start"] + row["n_tokens"])
            ids = unpack(row["packed"], row["bits"], a - row["start"], b - row["start"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([a]), pa.array([ids.tolist()], pa.list_(pa.int64()))], ["start", "ids"])


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Tokens ``start`` to ``stop`` of the whole, one row (start, ids) per block touched."""
    hit = read_blocks(spark, path).where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    return hit.select("start", "n_tokens", "bits", "packed").mapInArrow(
        partial(_range_ids, start=start, stop=stop), "start long, ids array<bigint>")


def _documents(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            start, n, bits, docs, ends, packed = (c[row].as_py() for c in batch.columns)
            ids, begins = unpack(packed, bits, 0, n).astype("<u4"), [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array([start + b for b in begins], pa.int64()),
                 pa.array([e - b for b, e in zip(begins, ends)], pa.int64()),
                 pa.array([zlib.crc32(ids[b:e].tobytes()) for b, e in zip(begins, ends)],
                          pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document starts, its length, and a checksum of its
    ids as little-endian 32-bit integers, all read from the files."""
    return (read_blocks(spark, path)
            .select("start", "n_tokens", "bits", "doc_ids", "doc_ends", "packed")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written as packed token ids, and indexed from the files."""
    path = new_run_dir(spark, "token-files")
    write_token_files(tables(spark, data_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return document_index(spark, path)
