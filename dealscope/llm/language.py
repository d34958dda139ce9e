"""Language identification with spans for mixed-language texts.

Each word gets a score per language: the log probability of its byte trigrams
under counts of that language's training texts.  The scripts of its letters
narrow the candidates first; a language that hardly uses them is ruled out for
the word.  Viterbi's algorithm then labels all words of a text together, and a
penalty for every switch keeps single odd words from breaking up a span.

The model has a fixed number of trigram buckets per language, counted in Spark
over all training texts.  Texts are labelled many at a time: step ``t`` handles
word ``t`` of every text that has one.

Defined cases: a null text, or one without a letter, is ``und`` with score 0,
and so is every text when nothing could be learned; rows with a null language
are not learned from; equal scores go to the language with more training text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import BLANK, mix, text_column, text_slices, with_text, word_runs
from dealscope.session import tables

UNKNOWN = "und"
SWITCH_PENALTY = 12.0
_BUCKETS = 1 << 14
#: Scripts by their first code points; code points up to the next entry belong to them.
SCRIPTS = [(0x00, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"),
           (0x590, "hebrew"), (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"),
           (0xE80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
           (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
           (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
           (0xD7B0, "other")]
_NAMES = sorted({name for _, name in SCRIPTS})
_FIRST = np.array([first for first, _ in SCRIPTS])
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_FOLD[BLANK] = 0
_HASH = [(mix(np.arange(k * 256 + 1, k * 256 + 257)) % _BUCKETS).astype(np.uint16)[_FOLD]
         for k in range(3)]


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for every byte: the byte with its neighbours in the word."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    before[1:], after[:-1] = data[:-1], data[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = after[edges - 1] = 0
    return _HASH[0][before] ^ _HASH[1][data] ^ _HASH[2][after]


def _scripts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where letters begin, and the script of each."""
    at = np.flatnonzero(_LETTER[data] | (data >= 0xC2))
    lead = data[at].astype(np.int64)
    follow = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 63 for k in (1, 2)]
    point = np.where(lead < 0x80, lead, np.where(
        lead < 0xE0, (lead & 31) << 6 | follow[0],
        np.where(lead < 0xF0, (lead & 15) << 12 | follow[0] << 6 | follow[1], 0x1F000)))
    return at, _SCRIPT[np.searchsorted(_FIRST, point, "right") - 1]


def _count(batches):
    """Trigrams and scripts of each language in this task's texts."""
    totals = {}
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for row, offsets, data in text_slices(batch.column(0)):
            names = sorted(set(languages[row:row + len(offsets) - 1]))
            owner = np.repeat([names.index(x) for x in languages[row:row + len(offsets) - 1]],
                              np.diff(offsets))
            inside, width = ~BLANK[data], _BUCKETS + len(_NAMES)
            at, script = _scripts(data)
            found = np.bincount(np.concatenate([
                owner[inside] * width + _trigrams(data, offsets)[inside],
                owner[at] * width + _BUCKETS + script]), minlength=len(names) * width)
            for name, counts in zip(names, found.reshape(-1, width)):
                totals[name] = totals.get(name, 0) + counts
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used)), pa.array(used, pa.int32()), pa.array(counts[used])],
            ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame) -> dict:
    """A model from ``docs`` (text, lang): language names, trigram scores, and
    the scripts each language is written in."""
    counted = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
               .mapInArrow(_count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages, which = np.unique(np.array(counted["lang"].to_pylist(), object),
                                 return_inverse=True) if len(counted) else ([], [])
    counts = np.zeros((len(languages), _BUCKETS + len(_NAMES)))
    if len(languages):
        counts[which, counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    order = np.argsort(-counts[:, :_BUCKETS].sum(axis=1), kind="stable")
    counts = counts[order]
    grams, scripts = counts[:, :_BUCKETS] + 0.5, counts[:, _BUCKETS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True))
    uses = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return {"languages": [languages[i] for i in order], "scores": scores.astype(np.float32),
            "uses": uses}


def _word_scores(data, offsets, starts, model) -> np.ndarray:
    """Log probability of each word in each language."""
    grams, blank = _trigrams(data, offsets), BLANK[data]
    scores = np.empty((len(starts), len(model["languages"])), np.float32)
    for k, table in enumerate(model["scores"]):
        values = table[grams]
        values[blank] = 0
        scores[:, k] = np.add.reduceat(values, starts)
    at, script = _scripts(data)
    seen = np.zeros((len(starts), len(_NAMES)), bool)
    seen[np.searchsorted(starts, at, "right") - 1, script] = True
    fits = seen @ model["uses"].T
    scores[~fits & fits.any(axis=1, keepdims=True)] -= 1e4
    return scores - scores.max(axis=1, keepdims=True)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    moved, origin = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, now = begin[:n] + t, best[:n]
        if t:
            top = now.argmax(axis=1)
            switch = now[np.arange(n), top][:, None] - penalty
            moved[at], origin[at] = switch > now, top
            np.maximum(now, switch, out=now)
        now += scores[at]
    state, labels = best.argmax(axis=1), np.zeros(len(scores), np.int64)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(moved[at, state[:n]], origin[at], state[:n])
    return labels


def _identify(batches, model: dict, penalty: float):
    languages = np.array([*model["languages"], UNKNOWN], object)
    for batch in batches:
        for row, offsets, data in text_slices(text_column(batch)):
            rows = len(offsets) - 1
            shares = np.zeros((rows, len(languages)))
            starts, _, first = word_runs(data, offsets)
            if len(starts) and len(languages) > 1:
                labels = label_words(_word_scores(data, offsets, starts, model), first, penalty)
                at, _ = _scripts(data)
                letters = np.bincount(np.searchsorted(starts, at, "right") - 1,
                                      minlength=len(starts))
                text = np.repeat(np.arange(rows), np.diff(first))
                np.add.at(shares, (text, labels), letters)
            total = shares.sum(axis=1)
            ascii_letters = np.add.reduceat(np.append(_LETTER[data], False), offsets[:-1]) \
                * (np.diff(offsets) > 0)
            for k in np.flatnonzero((total > 0) & (ascii_letters == 0)):
                # Bytes alone don't tell letters from other signs beyond ASCII.
                text = data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "replace")
                total[k] *= any(map(str.isalpha, text))
            known = total > 0
            top = np.where(known, shares.argmax(axis=1), len(languages) - 1)
            score = np.where(known, shares.max(axis=1) / np.maximum(total, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, rows), pa.array(languages[top].tolist(), pa.string()),
                 pa.array(np.minimum(score, 1.0))], ["row", "lang_pred", "lang_score"])


def identify_languages(docs: DataFrame, model: dict, penalty: float = SWITCH_PENALTY,
                       keep: list[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``lang_score``, the share of the
    text's letters in spans of that language."""
    kept = with_text(docs, keep)
    kind = kept.schema["row"].dataType.simpleString()
    return kept.mapInArrow(partial(_identify, model=model, penalty=penalty),
                           f"row {kind}, lang_pred string, lang_score double").select(
        "row.*", "lang_pred", "lang_score")


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = tables(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
