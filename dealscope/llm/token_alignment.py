"""How two tokenizers cut the same texts, and which of their ids belong together.

Tokens of a byte-level BPE (A) and of a sentencepiece model (B) are compared by
the bytes they stand for.  Two tokens are linked where their bytes overlap, and
byte offsets at which tokens of both end cut a text into groups.

Counts per id pair come from an inverted index.  Documents are numbered inside
blocks; each block lists, for every pair of ids linked in it, the documents as a
compressed bitmap: sorted 16-bit numbers while few, a bit set once that is
smaller.  Where a pair is linked several times in a document, further bitmaps
(planes) hold the binary digits of that number less one.  Blocks have no document
in common, so OR-merging a pair's bitmaps puts them side by side, and the
popcounts add up to its number of documents.  Each posting then returns its
pair's score to the documents of its block.

Neither tokenizer joins text across a single space, so stretches between such
spaces repeat far more often than they are new, and each is encoded and compared
once per worker.

Null and empty texts have no tokens, nor have texts that one of the tokenizers
can't give back byte by byte.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import hash_runs, text_slices
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Documents, and about how many bytes of text, that share one set of bitmaps.
BLOCK_DOCS = 1 << 12
BLOCK_BYTES = 8 << 20

#: Bytes that surely don't begin a white-space character of any script.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xF5] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False

_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_INDEX = f"block long, place int, row {{row}}, {_DOCUMENT}, a int, b int, plane int, n int, docs binary"
_ALIGNERS: dict[tuple, "Aligner"] = {}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``size`` numbers long, joined."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _byte_letters() -> dict[str, int]:
    """The letters that a byte-level BPE writes for the 256 bytes: visible Latin-1
    letters for themselves, those from U+0100 on for the rest, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Both tokenizers' ids of text stretches, and the links between them.

    ``max_kept`` bounds the stretches a worker remembers; beyond it the memory
    starts afresh, which changes the time taken and never the result.
    """

    def __init__(self, byte_bpe: str, pieces: str, max_kept: int = 400_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._a = Tokenizer.from_file(byte_bpe)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pieces)
        letters = _byte_letters()
        names = (self._a.id_to_token(i) for i in range(self._a.get_vocab_size()))
        self._bytes_a = [bytes(letters.get(c, 0) for c in n or "") for n in names]
        self._bytes_b = [bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else
                         n.replace("▁", " ").encode()
                         for i, n in enumerate(map(self._b.id_to_piece, range(len(self._b))))]
        self._sizes_a = np.fromiter(map(len, self._bytes_a), np.int64)
        self._sizes_b = np.fromiter(map(len, self._bytes_b), np.int64)
        self._max_kept = max_kept
        self._forget()

    def _forget(self):
        self._keys, self._at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.groups: list[str | None] = []
        #: n_a, n_b and n_groups of each stretch, and where its links start.
        self.counts, self.link_at = np.zeros((0, 3), np.int64), np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of every stretch ``data[start:end]``, each following a space."""
        keys, where, inverse = np.unique(hash_runs(data, starts, ends, fold_case=False),
                                         return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            first = len(self.groups)
            self._add([raw[a:b].decode("utf-8", "replace")
                       for a, b in zip(starts[where[new]], ends[where[new]])])
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._at = np.insert(self._at, at[new], np.arange(first, len(self.groups)))
            at = np.searchsorted(self._keys, keys)
        return self._at[at][inverse]

    def start_block(self):
        """Stretch numbers stay valid until the next call."""
        if len(self.groups) > self._max_kept:
            self._forget()

    def _add(self, texts: list[str]):
        ids_a = [e.ids for e in self._a.encode_batch_fast([" " + t for t in texts],
                                                          add_special_tokens=False)]
        ids_b = self._b.encode(texts, num_threads=1)
        whole = np.fromiter(
            (b"".join(map(self._bytes_a.__getitem__, a)) == b" " + t.encode()
             == b"".join(map(self._bytes_b.__getitem__, b))
             for t, a, b in zip(texts, ids_a, ids_b)), bool, len(texts))
        # A stretch that can't be compared keeps no tokens and voids its text.
        n_a = np.array([len(a) * w for a, w in zip(ids_a, whole)], np.int64)
        n_b = np.array([len(b) * w for b, w in zip(ids_b, whole)], np.int64)
        a = np.array([i for x, w in zip(ids_a, whole) if w for i in x], np.int64)
        b = np.array([i for x, w in zip(ids_b, whole) if w for i in x], np.int64)
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        first = np.searchsorted(ends_b, ends_a - self._sizes_a[a], "right")
        last = np.searchsorted(ends_b, ends_a, "left")
        sizes = last - first + 1
        self.links = np.concatenate([
            self.links, np.repeat(a << 32, sizes) | b[_ranges(first, sizes)]])
        links = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(n_a)]
        self.link_at = np.concatenate([self.link_at, self.link_at[-1] + links])
        # Groups close where a token of A ends with one of B.
        closes_a, closes_b = ends_b[last] == ends_a, np.isin(ends_b, ends_a)
        text_a, text_b = _id_texts(a, closes_a), _id_texts(b, closes_b)
        pairs = [f"{x}|{y}" for x, y in zip(text_a, text_b)]
        closed = np.concatenate([[0], np.cumsum(closes_a)])[np.concatenate([[0], np.cumsum(n_a)])]
        self.groups += [";".join(pairs[i:j]) if w else None
                        for i, j, w in zip(closed[:-1], closed[1:], whole)]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, np.diff(closed)], 1)])


def _id_texts(ids: np.ndarray, closes: np.ndarray) -> list[str]:
    """Ids joined by commas, one text per group."""
    out, texts, start = [], [str(i) for i in ids.tolist()], 0
    for end in (np.flatnonzero(closes) + 1).tolist():
        out.append(texts[start] if end == start + 1 else ",".join(texts[start:end]))
        start = end
    return out


def _stretches(data: np.ndarray, offsets: np.ndarray):
    """Cut texts at single spaces: starts, ends, and each text's first stretch."""
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & _SOLID[data[2:]]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    cut[edges] = cut[edges - 1] = False
    cuts, begins = np.flatnonzero(cut), offsets[:-1][np.diff(offsets) > 0]
    stops = offsets[1:][np.diff(offsets) > 0]
    starts = np.sort(np.concatenate([cuts + 1, begins]))
    return starts, np.sort(np.concatenate([cuts, stops])), np.searchsorted(starts, offsets)


def _bitmaps(pairs: np.ndarray, docs: np.ndarray, n_docs: int):
    """One bitmap per distinct pair; both arrays are sorted by pair, then document.

    Returns the pairs, their numbers of documents, and the bitmaps' bytes and
    offsets.  A bitmap of at least 1/16 of all bits is a bit set, else a list.
    """
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else \
        np.zeros(0, np.int64)
    n = np.diff(np.append(first, len(pairs)))
    width = (n_docs + 7) // 8
    dense = 2 * n >= width
    sizes = np.where(dense, width, 2 * n)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(offsets[-1], np.uint8)
    sparse = np.repeat(~dense, n)
    out[_ranges(offsets[:-1][~dense], sizes[~dense])] = docs[sparse].astype("<u2").view(np.uint8)
    for k in np.flatnonzero(dense):
        bits = np.zeros(n_docs, bool)
        bits[docs[first[k]:first[k] + n[k]]] = True
        out[offsets[k]:offsets[k + 1]] = np.packbits(bits, bitorder="little")
    return pairs[first], n, out, offsets


def _postings(pairs: np.ndarray, docs: np.ndarray, n_docs: int):
    """Bitmaps and planes of all links of a block, as (plane, pairs, n, bytes, offsets)."""
    ids, pair_no = np.unique(pairs, return_inverse=True)
    keys, times = np.unique(pair_no * n_docs + docs, return_counts=True)
    plane, rest = 0, np.ones(len(keys), np.int64)
    while rest.any():
        chosen = keys[(rest & 1).astype(bool)]
        found, *bitmap = _bitmaps(chosen // n_docs, chosen % n_docs, n_docs)
        yield plane, ids[found], *bitmap
        plane, rest = plane + 1, (times - 1) >> plane


def _index_blocks(batches, files: tuple[str, str], schema: pa.Schema, block_docs: int):
    """Align the texts; give a row per document and a row per pair and plane."""
    if files not in _ALIGNERS:
        _ALIGNERS[files] = Aligner(*files)
    aligner = _ALIGNERS[files]
    block, rows, links, size = TaskContext.get().partitionId() << 32, [], [], 0

    def output(columns: dict, n: int):
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema],
            schema=schema)

    def close():
        n_docs = sum(len(r[0]) for r in rows)
        place = 0
        for names, counts, shas in rows:
            yield output({"block": pa.array([block] * len(names), pa.int64()), "row": names,
                          "place": pa.array(range(place, place + len(names)), pa.int32()),
                          **{c: pa.array(counts[:, i]) for i, c in
                             enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                          "groups_sha256": pa.array(shas, pa.string())}, len(names))
            place += len(names)
        pairs = np.concatenate([p for p, _ in links])
        docs = np.concatenate([d for _, d in links])
        for plane, ids, n, data, offsets in _postings(pairs, docs, n_docs):
            bitmaps = pa.Array.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield output({"block": pa.array([block] * len(ids), pa.int64()),
                          "a": pa.array((ids >> 32).astype(np.int32)),
                          "b": pa.array((ids & 0xFFFFFFFF).astype(np.int32)),
                          "plane": pa.array([plane] * len(ids), pa.int32()),
                          "n": pa.array(n.astype(np.int32)), "docs": bitmaps}, len(ids))

    aligner.start_block()
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            for i in range(0, len(offsets) - 1, block_docs):
                ends = offsets[i:i + block_docs + 1]
                if rows and (size + ends[-1] - ends[0] > BLOCK_BYTES
                             or sum(len(r[0]) for r in rows) + len(ends) - 1 > block_docs):
                    yield from close()
                    block, rows, links, size = block + 1, [], [], 0
                    aligner.start_block()
                names = batch.column(0).slice(row + i, len(ends) - 1)
                found = _align(aligner, data[ends[0]:ends[-1]], ends - ends[0])
                links.append((found[2], found[3] + sum(len(r[0]) for r in rows)))
                rows.append((names, found[0], found[1]))
                size += ends[-1] - ends[0]
    if rows:
        yield from close()


def _align(aligner: Aligner, data: np.ndarray, offsets: np.ndarray):
    """Per text its counts and the checksum of its groups; all links and their texts."""
    starts, ends, first = _stretches(data, offsets)
    found, texts = aligner.look_up(data, starts, ends), np.repeat(
        np.arange(len(first) - 1), np.diff(first))
    groups, shas, void = aligner.groups, [], np.zeros(len(first) - 1, bool)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        parts = [groups[k] for k in found[a:b].tolist()]
        void[i] = None in parts
        shas.append(hashlib.sha256(";".join(parts).encode()).hexdigest()
                    if parts and not void[i] else "")
    kept = ~void[texts]
    found, texts = found[kept], texts[kept]
    sizes = aligner.link_at[found + 1] - aligner.link_at[found]
    counts = np.zeros((len(void), 4), np.int64)
    for i, column in enumerate([*aligner.counts[found].T, sizes]):
        counts[:, i] = np.bincount(texts, column, len(void)).astype(np.int64)
    return (counts, shas, aligner.links[_ranges(aligner.link_at[found], sizes)],
            np.repeat(texts, sizes))


def index_links(docs: DataFrame, path: str, byte_bpe: str, pieces: str, keep: list[str],
                block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Align every text and store the inverted index of linked id pairs under ``path``.

    Document rows carry ``row`` (the columns to keep) and the text's counts;
    posting rows carry a pair (a, b), a plane and its bitmap.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = _INDEX.format(row=rows.schema["row"].dataType.simpleString())
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    return stage(rows.mapInArrow(partial(_index_blocks, files=(byte_bpe, pieces), schema=arrow,
                                         block_docs=block_docs), schema), path)


def pair_scores(index: DataFrame) -> DataFrame:
    """Every linked pair's number of documents, and whether no other id of B is
    linked with its id of A in more."""
    counts = index.where("plane = 0").groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "count",
                                            (F.col("count") == F.col("highest")).alias("best"))


def _return_scores(block: pa.Table, schema: pa.Schema) -> pa.Table:
    """Add up the scores that one block's postings return to its documents."""
    is_doc = pc.is_valid(block["place"])
    docs, postings = block.filter(is_doc), block.filter(pc.invert(is_doc))
    n_docs = len(docs)
    best, total = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)
    width = (n_docs + 7) // 8
    for batch in postings.combine_chunks().to_batches():
        n, plane, count, is_best = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                                    for c in ("n", "plane", "count", "best"))
        bitmaps = batch["docs"].cast(pa.large_binary())
        _, offsets, data = bitmaps.buffers()
        offsets = np.frombuffer(offsets, np.int64)[bitmaps.offset:bitmaps.offset + len(batch) + 1]
        data = np.frombuffer(data, np.uint8)
        # Plane 0 stands for one link, plane k for another 2 ** (k - 1).
        times = np.where(plane > 0, 1 << np.maximum(plane - 1, 0), 1)
        dense = 2 * n >= width
        places = data[_ranges(offsets[:-1][~dense], 2 * n[~dense])].view("<u2").astype(np.int64)
        for out, value in ((best, times * is_best), (total, times * count)):
            np.add.at(out, places, np.repeat(value[~dense], n[~dense]))
        for k in np.flatnonzero(dense):
            bits = np.unpackbits(data[offsets[k]:offsets[k + 1]], count=n_docs, bitorder="little")
            best += bits * (times[k] * is_best[k])
            total += bits * (times[k] * count[k])
    place = docs["place"].to_numpy()
    columns = {"n_best": pa.array(best[place]), "count_sum": pa.array(total[place])}
    return pa.Table.from_arrays([columns.get(f.name, docs[f.name] if f.name in docs.column_names
                                             else None) for f in schema], schema=schema)


def align_tokens(docs: DataFrame, path: str, byte_bpe: str, pieces: str, keep: list[str],
                 block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``row`` with the columns to keep, and per text its tokens, groups and links,
    the links whose pair is the commonest of its id of A, and the sum of the pairs'
    document counts over all links."""
    from pyspark.sql.pandas.types import to_arrow_schema
    index = index_links(docs, f"{path}/index", byte_bpe, pieces, keep, block_docs)
    scores = stage(pair_scores(index), f"{path}/pairs")
    returned = index.where("plane IS NOT NULL").join(scores, ["a", "b"]).select(
        "block", "plane", "n", "docs", "count", "best")
    documents = index.where("place IS NOT NULL").select(
        "block", "place", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    schema = (f"row {index.schema['row'].dataType.simpleString()}, {_DOCUMENT}, "
              "n_best long, count_sum long")
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def add_up(block: pa.Table) -> pa.Table:
        return _return_scores(block, arrow)

    return documents.unionByName(returned, allowMissingColumns=True).groupBy("block").applyInArrow(
        add_up, schema)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents under a byte-level BPE and a sentencepiece model."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(tables(spark, data_dir, "documents"), new_run_dir(spark, "alignment"),
                         os.path.join(folder, "byte_bpe_50k.json"),
                         os.path.join(folder, "piece_bpe_32k.model"), ["doc_id"])
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        "groups_sha256")
