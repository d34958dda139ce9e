"""The numpy parts of the corpus operators against plain versions of the same."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from dealscope.llm import chat, language
from dealscope.llm.embedding_duplicates import links_between
from dealscope.llm.near_duplicates import DEPTH, _neighbours, shingle_sets
from dealscope.llm.packing import best_fit
from dealscope.llm.token_files import pack, unpack
from dealscope.llm.tokens import TextEncoder
from dealscope.llm.words import hash_runs, text_slices, word_runs

TEXTS = ["It's a  TEST--'s 12,5%", None, "", " \n", "naïve café… x²", "a" * 5000, "don't 'sword'"]


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packed_ids_round_trip_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    for start, stop in ((0, 101), (3, 3), (5, 42), (100, 101)):
        assert unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_encoder_agrees_with_the_tokenizer():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, found = Tokenizer.from_file(path), []
    for _, offsets, ids in TextEncoder(path).encode(pa.array(TEXTS), 1):
        found += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def test_words_match_a_plain_split():
    for row, offsets, data in text_slices(pa.array(TEXTS)):
        starts, ends, first = word_runs(data, offsets)
        words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
        assert row == 0 and words == [w for t in TEXTS for w in (t or "").encode().split()]
        assert np.diff(first).tolist() == [len((t or "").encode().split()) for t in TEXTS]
        hashes = hash_runs(data, starts, ends)
        assert len(set(hashes.tolist())) == len({w.lower() for w in words})


def test_shingle_sets_do_not_depend_on_neighbouring_texts():
    texts = ["a b c d e", "a b c d", "A B", "a b c d a b c d a", ""]
    (_, offsets, hashes), = shingle_sets(pa.array(texts), 4)
    together = [set(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    assert [len(s) for s in together] == [2, 1, 1, 4, 0] and together[1] < together[0]
    for text, want in zip(texts, together):
        (_, _, alone), = shingle_sets(pa.array([text]), 4)
        assert set(alone.tolist()) == want


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_respects_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    capacity = (100, 6, 4000)
    sequence, offset = best_fit(lengths, capacity, rule=rule)
    for s in range(sequence.max() + 1):
        part = np.flatnonzero(sequence == s)
        part = part[np.argsort(offset[part])]
        assert offset[part].tolist() == [0, *np.cumsum(lengths[part])[:-1]]
        assert lengths[part].sum() <= 100 and len(part) <= 6 and (lengths[part] ** 2).sum() <= 4000


def test_quantised_tiles_find_exactly_the_links():
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    x, y = (np.repeat(base, 5, axis=0) + rng.standard_normal((200, 16)) * 0.3 for _ in range(2))
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    assert (links_between(x, y, 0.93) == (unit(x) @ unit(y).T >= 0.93)).all()


def test_word_labels_are_the_best_path():
    rng = np.random.default_rng(3)
    scores = rng.standard_normal((11, 3)).astype(np.float32) * 3
    first = np.array([0, 6, 6, 11])
    got = language.label_words(scores, first, 2.0)
    for a, b in ((0, 6), (6, 11)):
        value = lambda p: scores[np.arange(a, b), list(p)].sum() - 2.0 * sum(
            x != y for x, y in zip(p, p[1:]))
        best = max(map(value, itertools.product(range(3), repeat=b - a)))
        assert value(got[a:b]) == pytest.approx(best, abs=1e-4)


def test_role_repair_is_the_cheapest():
    for roles in itertools.product(range(1, 5), repeat=3):
        path = chat._best_path([chat._COST[r] for r in roles], 0, chat._END)
        cost = lambda p: sum(chat._COST[r, a, b] for r, a, b in zip(roles, p, p[1:])) + chat._END[p[-1]]
        assert cost(path) == min(cost((0, *p)) for p in itertools.product(range(1, 4), repeat=3))


def test_nodes_at_the_border_of_a_task_are_marked():
    keys = [np.full(DEPTH, value, ">u4").tobytes() for value in (1, 2, 2, 3)]

    def marked(rows):
        batch = pa.RecordBatch.from_arrays(
            [pa.array([0] * len(rows)), pa.array([keys[k] for k in rows]), pa.array(rows)],
            ["tree", "key", "node"])
        return {a.as_py() for out in _neighbours([batch]) for a, b in zip(*out.columns) if a == b}

    assert 1 in marked([0, 1]) and 2 in marked([2, 3])
    assert marked([0, 1, 2, 3]) == {0, 3}
