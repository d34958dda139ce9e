"""Encoding whole texts with a public tokenizer, each distinct piece of text once.

Words repeat far more often than they are new, and the byte-pair encoder is
slow on new words only.  Where the tokenizer cuts texts into words before
merging (``_WORD_PATTERN``), texts are cut at places where that pattern always
ends a piece, distinct pieces are encoded once and kept, and the ids of a text
are put together from them.  Any other tokenizer encodes each text as it is.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from dealscope.llm.words import BLANK, hash_runs, text_slices

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: The split pattern and the normalisers for which texts can be cut safely.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

#: Classes of bytes: 0 blank, 1 letter, 2 digit, 3 apostrophe, 4 other visible ASCII, 5 the rest.
_CLASS = np.full(256, 5, np.uint8)
_CLASS[0x21:0x7F] = 4
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[0x30:0x3A] = 2
_CLASS[0x27] = 3
_CLASS[BLANK] = 0
#: Neighbouring classes between which the pattern always ends a piece.
_CUT = np.zeros((6, 6), bool)
_CUT[0, 1:] = True
_CUT[1, [2, 3, 4]] = _CUT[2, [1, 2, 3, 4]] = _CUT[4, [1, 2]] = _CUT[3, 2] = True

_ENCODERS: dict[str, "TextEncoder"] = {}


def encoder(path: str) -> "TextEncoder":
    """The encoder of a tokenizer file, kept for later tasks of the same worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).get_vocab_size()


class TextEncoder:
    """Token ids of whole texts, without special tokens.

    ``max_kept`` bounds the distinct pieces a worker remembers; beyond it the
    memory starts afresh, which changes the time taken and never the ids.
    """

    def __init__(self, path: str, max_kept: int = 3_000_000):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self._tokenizer.to_str())
        norm = spec.get("normalizer") or {}
        pre = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self._by_piece = (
            [n.get("type") for n in norm.get("normalizers", [])] == _NORMALIZERS
            and (pre[0].get("pattern") or {}).get("Regex") == _WORD_PATTERN
            and not any(t["content"].isalpha() for t in spec.get("added_tokens", [])))
        #: Texts holding these strings are encoded whole: the tokenizer reads them as one token.
        self._special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        self._max_kept = max_kept
        self._forget()

    def _forget(self):
        self._keys = np.zeros(0, np.uint64)
        self._place = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array, end_id: int | None = None):
        """Yield (first row, offsets, ids) for runs of rows; ``end_id`` closes each text."""
        for row, offsets, data in text_slices(column, 6 << 20):
            raw = data.tobytes() if self._by_piece and self._special else b""
            if self._by_piece and not any(s in raw for s in self._special):
                ids, lengths = self._by_pieces(data, offsets)
            else:
                texts = [data[a:b].tobytes().decode("utf-8", "replace")
                         for a, b in zip(offsets[:-1], offsets[1:])]
                found = [e.ids for e in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False)]
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                ids = (np.concatenate([np.asarray(f, np.uint32) for f in found])
                       if len(found) else np.zeros(0, np.uint32))
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            yield row, np.concatenate([[0], np.cumsum(lengths)]), ids

    def _by_pieces(self, data, offsets):
        kind = _CLASS[data]
        first = np.zeros(len(data), bool)
        first[1:] = _CUT[kind[:-1], kind[1:]]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        first[edges] = kind[edges] != 0
        starts = np.flatnonzero(first)
        # A piece ends where the next one starts, less the blanks between them.
        last = kind != 0
        last[:-1] &= first[1:] | (kind[1:] == 0)
        inner = offsets[1:][offsets[1:] > 0] - 1
        last[inner] = kind[inner] != 0
        ends = np.flatnonzero(last) + 1
        keys, where, inverse = np.unique(hash_runs(data, starts, ends),
                                         return_index=True, return_inverse=True)
        place, size = self._look_up(keys, data, starts[where], ends[where])
        sizes = size[inverse]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(place[inverse] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def _look_up(self, keys, data, starts, ends):
        if len(self._keys) > self._max_kept:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new], ends[new])]
            found = [e.ids for e in self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            place = len(self._ids) + np.cumsum(size) - size
            self._ids = np.concatenate(
                [self._ids, np.fromiter((i for f in found for i in f), np.uint32, size.sum())])
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._place = np.insert(self._place, at[new], place)
            self._size = np.insert(self._size, at[new], size)
            at = np.searchsorted(self._keys, keys)
        return self._place[at], self._size[at]
