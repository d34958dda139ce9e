"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, which is what attention within documents costs).
Pieces are placed from long to short.  Each goes to the open sequence that fits
it best among those where it exceeds no capacity: by ``rule`` "norm" the one
left with the smallest weighted norm of free capacity, by "dot" the one whose
free capacity points most in the piece's direction.  A new sequence opens only
when none can take the piece.

Documents are cut only when longer than a sequence.  Pieces are dealt at random
into groups of about ``GROUP_PIECES``, packed side by side; a group leaves at
most a few sequences partly filled, so the loss doesn't grow with the corpus.

Defined cases: a null or empty text is its end id alone; equal rows are packed
separately; a null doc_id stays null; an empty table gives no rows.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import tokens
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

GROUP_PIECES = 20_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(batches, tokenizer: str, end_id: int, max_tokens: int):
    encoder = tokens.encoder(tokenizer)
    for batch in batches:
        for row, offsets, ids in encoder.encode(batch.column(1), end_id):
            ids, sizes = ids.astype("<u4"), np.diff(offsets)
            counts = -(-sizes // max_tokens)
            owner = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * max_tokens
            length = np.minimum(sizes[owner] - start, max_tokens)
            begin = offsets[owner] + start
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row + owner)), pa.array(piece, pa.int32()),
                 pa.array(start), pa.array(length),
                 pa.array([zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(begin, length)],
                          pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int],
             weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; ``capacity`` and ``weights`` are those
    of tokens, documents and attention cost."""
    if len(lengths) and (lengths.max() > capacity[0] or lengths.max() ** 2 > capacity[2]
                         or capacity[1] < 1):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    cap = np.array(capacity, float)[:, None]
    weight = np.array(weights, float)[:, None]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, names = np.empty((3, 1024)), np.empty(1024, np.int64)
    opened = made = 0
    shortest = lengths.min() if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([[lengths[i]], [1], [lengths[i] ** 2]], float)
        left = free[:, :opened] - need
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            if rule == "norm":
                at = fits[np.argmin((weight * (left[:, fits] / cap) ** 2).sum(axis=0))]
            else:
                at = fits[np.argmax((weight * need / cap * free[:, fits] / cap).sum(axis=0))]
        else:
            if opened == free.shape[1]:
                free = np.concatenate([free, np.empty_like(free)], axis=1)
                names = np.concatenate([names, np.empty_like(names)])
            at, opened = opened, opened + 1
            free[:, at], names[at], made = cap[:, 0], made, made + 1
        sequence[i], offset[i] = names[at], capacity[0] - free[0, at]
        free[:, at] -= need[:, 0]
        if free[0, at] < shortest or free[1, at] < 1 or free[2, at] < shortest ** 2:
            opened -= 1  # nothing fits any more: the last open sequence takes the place
            free[:, at], names[at] = free[:, opened], names[opened]
    return sequence, offset


def _pack(group: pa.Table, capacity, weights, rule) -> pa.Table:
    # The order of a group's rows depends on the shuffle; the slot does not.
    group = group.sort_by("slot")
    sequence, offset = best_fit(group["length"].to_numpy(), capacity, weights, rule)
    first = group["bucket"][0].as_py() << 32
    return (group.drop_columns(["slot", "bucket"])
            .append_column("sequence_id", pa.array(first + sequence))
            .append_column("offset", pa.array(offset)))


def pack_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                   max_tokens: int = 4096, max_documents: int | None = None,
                   max_attention: int | None = None,
                   weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
                   rule: str = "norm") -> DataFrame:
    """Place every piece of ``docs`` (doc_id, text) in a sequence.

    Returns doc_id, piece, start (its document's tokens before it), length,
    ids_crc32, sequence_id and offset (its place in the sequence).  By default
    documents and attention cost are limited by the tokens alone.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2)
    longest = min(max_tokens, int(capacity[2] ** 0.5))
    pieces = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_pieces, tokenizer=tokenizer, end_id=end_id, max_tokens=longest), _PIECES)
        .withColumn("slot", F.monotonically_increasing_id()), f"{path}/pieces")
    buckets = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(group: pa.Table) -> pa.Table:
        return _pack(group, capacity, weights, rule)

    return (pieces.withColumn("bucket", F.pmod(F.xxhash64("slot"), F.lit(buckets)))
            .groupBy("bucket").applyInArrow(pack, f"{_PIECES}, sequence_id long, offset long"))


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack_documents(tables(spark, data_dir, "documents"), new_run_dir(spark, "packing"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
