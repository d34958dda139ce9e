"""Scoring texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts all word pairs of the training texts.  Tasks count their own texts
first and send sorted arrays instead of a row per pair.  The words' hashes deal
pairs out to shards; each shard is merged by one task and stored as sorted hash
arrays in the shared folder.  Workers map those files into memory, so the model
takes no memory of their own and only the pages that a text needs are read.

Probabilities follow Chen and Goodman: three discounts for pairs seen once,
twice or more often; the mass set free goes to how many different words a word
follows, smoothed likewise towards all words alike.  A text begins after a mark
of its own and ends with an end token, which is scored too.

Defined cases: a null or empty text is one end token; words are runs of
non-blank bytes with A-Z in lower case; with nothing to learn from, every token
is unknown and the model gives it all of the probability.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import hash_runs, mix, text_slices, word_runs
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

#: Word hashes have 48 bits; these two stand for the places before and after a text.
BEGIN, END = np.uint64(1), np.uint64(2)
_FLUSH = 3_000_000
_MAPPED: dict[tuple[str, str], tuple[np.ndarray, ...]] = {}


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a slice, each text closed by END, and where each text ends."""
    starts, ends, first = word_runs(data, offsets)
    tokens = np.insert(hash_runs(data, starts, ends) >> np.uint64(16), first[1:], END)
    return tokens, first[1:] + np.arange(1, len(first))


def _before(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The token before each token."""
    before = np.concatenate([[BEGIN], tokens[:-1]])
    before[ends[:-1]] = BEGIN
    return before


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit keys that sort pairs by their first word's shard."""
    both = mix(a * np.uint64(0x9E3779B97F4A7C15) + b)
    return (a >> np.uint64(24) << np.uint64(40)) | (both >> np.uint64(24))


def _shard(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> np.uint64(48 - bits)).astype(np.int64)


def _merge(a: np.ndarray, b: np.ndarray, n: np.ndarray):
    """Distinct pairs in key order with summed counts."""
    keys = _pair_keys(a, b)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    at = order[first]
    return a[at], b[at], np.add.reduceat(n[order], first) if len(n) else n


def _blocks(words: np.ndarray, bits: int, *columns: np.ndarray):
    """One row per shard, with the part of each column whose word belongs to it."""
    shard = _shard(words, bits)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange((1 << bits) + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        part = order[cuts[s]:cuts[s + 1]]
        yield [int(s), *(c[part].tobytes() for c in columns)]


def _halves(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return words.astype(np.uint32), (words >> np.uint64(32)).astype(np.uint16)


def _whole(low: pa.ChunkedArray, high: pa.ChunkedArray) -> np.ndarray:
    low, high = (np.frombuffer(b"".join(x.to_pylist()), t)
                 for x, t in ((low, np.uint32), (high, np.uint16)))
    return high.astype(np.uint64) << np.uint64(32) | low


_PAIRS = ["shard", "a_low", "a_high", "b_low", "b_high", "n"]


def _count(batches, bits: int):
    """Word pairs of this task's texts, as sorted arrays per shard."""
    held, size = [], 0

    def flush():
        a, b, n = _merge(*(np.concatenate(x) for x in zip(*held)))
        for row in _blocks(a, bits, *_halves(a), *_halves(b), n.astype(np.uint32)):
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], _PAIRS)

    for batch in batches:
        for _, offsets, data in text_slices(batch.column(0), 4 << 20):
            tokens, ends = _words(data, offsets)
            held.append(_merge(_before(tokens, ends), tokens, np.ones(len(tokens), np.int64)))
            size += len(held[-1][0])
            if size > _FLUSH:
                yield from flush()
                held, size = [], 0
    if held:
        yield from flush()


def _place(folder: str):
    """The file system of a folder, and its path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _store(folder: str, name: str, *columns: np.ndarray) -> None:
    """Write equally long columns one after another; repeated tasks replace the file."""
    files, path = _place(folder)
    files.create_dir(path, recursive=True)
    draft = f"{path}/draft-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        for column in columns:
            out.write(np.ascontiguousarray(column).data)
    files.move(draft, f"{path}/{name}")


def _mapped(folder: str, name: str, types: tuple) -> tuple[np.ndarray, ...]:
    """The columns of a stored file, mapped into memory; none if it doesn't exist."""
    if (folder, name) not in _MAPPED:
        files, path = _place(folder)
        size = files.get_file_info(f"{path}/{name}").size or 0
        if not size:
            raw = np.zeros(0, np.uint8)
        elif isinstance(files, fs.LocalFileSystem):
            raw = np.memmap(f"{path}/{name}", np.uint8, "r")
        else:  # a store without local paths: map a copy that vanishes with this worker
            with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{path}/{name}") as file:
                while part := file.read(1 << 22):
                    copy.write(part)
                copy.flush()
                raw = np.memmap(copy, np.uint8, "r")
        widths = [np.dtype(t).itemsize for t in types]
        rows, at, columns = len(raw) // sum(widths), 0, []
        for kind, width in zip(types, widths):
            columns.append(raw[at:at + rows * width].view(kind))
            at += rows * width
        _MAPPED[folder, name] = tuple(columns)
    return _MAPPED[folder, name]


def _count_of_counts(n: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()


def _store_pairs(group: pa.Table, folder: str, bits: int) -> pa.Table:
    """Merge a shard of pairs, store it with its first words' totals, and pass on
    how many different words each second word follows here."""
    name = group["shard"][0].as_py()
    a, b, n = _merge(_whole(group["a_low"], group["a_high"]),
                     _whole(group["b_low"], group["b_high"]),
                     np.frombuffer(b"".join(group["n"].to_pylist()), np.uint32).astype(np.int64))
    _store(folder, f"pairs-{name}", _pair_keys(a, b), n.astype(np.uint32))
    words, which = np.unique(a, return_inverse=True)
    total = np.bincount(which, n).astype(np.uint64)
    _store(folder, f"words-{name}", words, total,
           *(np.bincount(which, kind).astype(np.uint32) for kind in (n == 1, n == 2, n > 2)))
    second, follows = np.unique(b, return_counts=True)
    # One row also carries the sums that discounts are made from.
    facts = [*_count_of_counts(n), int(n.sum()), int(total[words == BEGIN].sum())]
    rows = list(_blocks(second, bits, *_halves(second), follows.astype(np.uint32)))
    return pa.table({
        "shard": pa.array([r[0] for r in rows], pa.int64()),
        **{c: pa.array([r[k + 1] for r in rows], pa.binary())
           for k, c in enumerate(("low", "high", "n"))},
        "facts": pa.array([facts if k == 0 else None for k in range(len(rows))],
                          pa.list_(pa.int64()))})


def _store_follows(group: pa.Table, folder: str) -> pa.Table:
    """Merge and store how many different words each word follows."""
    name = group["shard"][0].as_py()
    words, which = np.unique(_whole(group["low"], group["high"]), return_inverse=True)
    n = np.bincount(which, np.frombuffer(b"".join(group["n"].to_pylist()), np.uint32)).astype(int)
    _store(folder, f"follows-{name}", words, n.astype(np.uint32))
    return pa.table({"facts": pa.array([[*_count_of_counts(n), int(n.sum()), int((n > 2).sum())]],
                                       pa.list_(pa.int64()))})


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Discounts of counts 0, 1, 2 and more; fixed ones where the sums are too small."""
    if not (n1 and n2 and n3):
        return [0.0, 0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))]


def train(docs: DataFrame, path: str) -> dict:
    """Count and store a model of ``docs`` (text) under ``path``; returns its summary."""
    spark, folder = docs.sparkSession, f"{path}/model"
    bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()

    def pairs(group: pa.Table) -> pa.Table:
        return _store_pairs(group, folder, bits)

    def follows(group: pa.Table) -> pa.Table:
        return _store_follows(group, folder)

    counted = docs.select("text").mapInArrow(partial(_count, bits=bits), ", ".join(
        f"{c} {'long' if c == 'shard' else 'binary'}" for c in _PAIRS))
    found = stage(counted.groupBy("shard").applyInArrow(
        pairs, "shard long, low binary, high binary, n binary, facts array<bigint>"),
        f"{path}/follows")
    sums = lambda df, n: [df.select(*[F.sum(F.col("facts")[k]).alias(f"x{k}") for k in range(n)])
                          .first()[k] or 0 for k in range(n)]
    *high, tokens, texts = sums(found, 6)
    *low, pairs_seen, often = sums(stage(found.drop("facts").groupBy("shard").applyInArrow(
        follows, "facts array<bigint>"), f"{path}/facts"), 6)
    return {"folder": folder, "bits": bits, "tokens": tokens, "texts": texts,
            "known": low[0] + low[1] + often, "pairs": pairs_seen, "high": _discounts(*high), "low": _discounts(*low),
            "kinds": [low[0], low[1], often]}


def _find(model: dict, kind: str, types: tuple, words: np.ndarray, keys: np.ndarray) -> list:
    """Stored values of sorted ``keys``, 0 where there are none."""
    out = [np.zeros(len(keys), np.float64) for _ in types[1:]]
    cuts = np.searchsorted(_shard(words, model["bits"]), np.arange((1 << model["bits"]) + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        stored, *values = _mapped(model["folder"], f"{kind}-{s}", types)
        if len(stored):
            part = keys[cuts[s]:cuts[s + 1]]
            at = np.minimum(np.searchsorted(stored, part), len(stored) - 1)
            hit = stored[at] == part
            for column, value in zip(out, values):
                column[cuts[s]:cuts[s + 1]] = np.where(hit, value[at], 0)
    return out


def _score(batches, model: dict):
    high, low = np.array(model["high"]), np.array(model["low"])
    size = model["known"] + 1
    free = np.dot(low[1:], model["kinds"]) / model["pairs"] if model["pairs"] else 1.0
    u8, u4 = np.uint64, np.uint32
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1), 4 << 20):
            tokens, ends = _words(data, offsets)
            before = _before(tokens, ends)
            words, which = np.unique(np.append(tokens, BEGIN), return_inverse=True)
            total, one, two, more = _find(model, "words", (u8, u8, u4, u4, u4), words, words)
            follows, = _find(model, "follows", (u8, u4), words, words)
            count = total.copy()  # every token but the end comes before another one
            count[words == END] = model["texts"]
            base = np.log10((count + 0.1) / (model["tokens"] + 0.1 * size))
            alone = (np.maximum(follows - low[np.minimum(follows, 3).astype(int)], 0)
                     / max(1, model["pairs"]) + free / size)
            keys, first, pair = np.unique(_pair_keys(before, tokens), return_index=True,
                                          return_inverse=True)
            n, = _find(model, "pairs", (u8, u4), before[first], keys)
            a = np.searchsorted(words, before[first])
            rest = np.where(total[a] > 0, (one[a] * high[1] + two[a] * high[2] + more[a] * high[3])
                            / np.maximum(total[a], 1), 1.0)
            chance = (np.maximum(n - high[np.minimum(n, 3).astype(int)], 0)
                      / np.maximum(total[a], 1) + rest * alone[which[first]])
            begin = np.append(0, ends[:-1])
            which = which[:-1]
            rows = len(ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, rows), pa.array(np.diff(ends, prepend=0)),
                 pa.array(np.add.reduceat((count[which] > 0).astype(np.int64), begin)),
                 pa.array([model["tokens"]] * rows, pa.int64()),
                 pa.array(np.add.reduceat(base[which], begin)),
                 pa.array(np.add.reduceat(np.log10(chance)[pair], begin))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, model: dict) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its tokens, those known, and the log10
    probability of the text by word frequency alone (base_score) and by the model."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score, model=model), f"doc_id {kind}, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")


def perplexity(scored: DataFrame) -> DataFrame:
    """``scored`` with the model's perplexity per token of each text."""
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine tenths of them."""
    docs = tables(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = train(docs.where(~held_out), new_run_dir(spark, "language-model"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
