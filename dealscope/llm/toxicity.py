"""Toxicity by a support vector machine with a subsequence string kernel.

The kernel compares two words by the three-letter subsequences they share;
every letter skipped inside a subsequence halves its weight.  So an insult is
still recognised with inserted characters, other endings or a changed letter.
Signs inside words are dropped, digits are read as the letters they resemble,
and single letters in a row count as one word.

Labels mark whole texts, so learning starts from the words that set apart the
sentences of toxic texts.  The kernel is approximated from ``LANDMARKS`` of them
(Nystroem's method), which makes the machine linear in subsequence counts: one
table of weights replaces all support vectors, and scoring costs the same for
any number of landmarks.  A text scores as its most toxic word does, and a
logistic curve turns that into a probability.

Learning uses at most ``sample_size`` labelled texts of each label, chosen by a
hash of doc_id; scoring reads every whole text.

Defined cases: null labels are ignored; texts labelled both ways count as toxic;
a null or empty text, or one without a word of three letters, has score 0, and
so has every text when the labels don't show both kinds or no telling word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import (hash_runs, mix, text_column, text_slices, with_text,
                                 word_runs)
from dealscope.session import tables

SAMPLE_SIZE = 4000
LANDMARKS = 256
_GAPS = [(a, b, 0.5 ** (a + b - 2)) for a in (1, 2, 3) for b in (1, 2, 3)]
_START = 63
#: Bytes to letters: a-z are 1 to 26, digits and signs are the letters they resemble,
#: bytes that continue a character beyond ASCII are 27 to 58; 0 is dropped.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)
for _sign, _letter in zip(b"013457@$", b"oieastas"):
    _LETTERS[_sign] = _letter - 96
_LETTERS[0x80:0xC0] = 27 + np.arange(64) % 32
#: Norm of a word by its length, as if all its subsequences were different.
_NORM = np.sqrt([max(1.0, sum(max(0, n - a - b) * w * w for a, b, w in _GAPS))
                 for n in range(256)])


def letter_units(data: np.ndarray, offsets: np.ndarray):
    """The letters of all words with a mark before each: (letters, where each
    word begins, the word's text, the word's first run, the runs' hashes)."""
    starts, ends, first = word_runs(data, offsets)
    letters = _LETTERS[data]
    at = np.flatnonzero(letters)
    run = np.searchsorted(starts, at, "right") - 1
    inside = at < ends[run] if len(starts) else np.zeros(0, bool)
    letters, run = letters[at[inside]], run[inside]
    size = np.bincount(run, minlength=len(starts))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    single = size == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    unit = (np.cumsum(~joined) - 1)[run]
    begin = np.flatnonzero(np.diff(unit, prepend=-1))
    return (np.insert(letters, begin, _START), begin + np.arange(len(begin)), text[run[begin]],
            run[begin], hash_runs(data, starts, ends))


def _subsequences(letters: np.ndarray, begin: np.ndarray):
    """Yield (positions, subsequence codes, weight) for every pattern of gaps."""
    unit = np.repeat(np.arange(len(begin), dtype=np.int32),
                     np.diff(np.append(begin, len(letters))))
    wide = letters.astype(np.int32)
    for a, b, weight in _GAPS:
        if len(wide) > a + b:
            at = np.flatnonzero(unit[:-a - b] == unit[a + b:])
            yield at, wide[at] << 12 | wide[at + a] << 6 | wide[at + a + b], weight


def margins(letters: np.ndarray, begin: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The machine's value for each word."""
    if not len(begin):
        return np.zeros(0)
    total = np.zeros(len(letters), np.float32)
    for at, codes, weight in _subsequences(letters, begin):
        total[at] += table[codes] * np.float32(weight)
    size = np.minimum(np.diff(np.append(begin, len(letters))), 255)
    return np.where(size > 3, np.add.reduceat(total, begin) / _NORM[size], -np.inf)


def _text_margins(batches, table: np.ndarray):
    """Each row's first column with the text's largest margin; minus infinity
    without a word."""
    for batch in batches:
        for row, offsets, data in text_slices(text_column(batch)):
            letters, begin, text, _, _ = letter_units(data, offsets)
            best = np.full(len(offsets) - 1, -np.inf)
            np.maximum.at(best, text, margins(letters, begin, table))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(best)), pa.array(best)],
                [batch.schema.names[0], "margin"])


def _words(batches):
    """Each word of a labelled text with a hash of the words around it."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            letters, begin, text, run, hashes = letter_units(data, offsets)
            around = mix(np.append(hashes, 0)[run + 1]) + np.append(0, hashes)[run].astype(np.uint64)
            raw, stop = letters.tobytes(), np.append(begin[1:], len(letters))
            keep = np.flatnonzero((stop - begin > 3) & (stop - begin < 40))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row + text[keep])),
                 pa.array([raw[a:b] for a, b in zip(begin[keep], stop[keep])], pa.binary()),
                 pa.array(around[keep].view(np.int64))], ["toxic", "word", "around"])


def _join(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes


def _features(word: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences of one word and their normalised weights."""
    letters = np.frombuffer(word, np.uint8)
    found = [(codes, np.full(len(codes), weight))
             for _, codes, weight in _subsequences(letters, np.zeros(1, np.int64))]
    codes, weights = (np.concatenate(part) for part in zip(*found))
    return codes, weights / _NORM[min(len(letters), 255)]


def _table(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """One weight per subsequence: the weighted sum of the words' features."""
    table = np.zeros(1 << 18, np.float32)
    for word, weight in zip(words, weights):
        codes, values = _features(word)
        np.add.at(table, codes, values * weight)
    return table


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    letters, begin = _join(words)
    return np.stack([margins(letters, begin, _table([mark], np.ones(1))) for mark in landmarks],
                    axis=1)


def _separate(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method."""
    each = cost * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(40):
        active = y * (x @ w) < 1
        part = x[active] * each[active, None]
        new = np.linalg.solve(part.T @ x[active] + np.eye(len(w)), part.T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def fit_machine(toxic: list[bytes], clean: list[bytes], landmarks: int = LANDMARKS,
                rounds: int = 4, cost: float = 10.0) -> np.ndarray:
    """Weights of all subsequences, from words of either kind.

    Each round adds the clean words that the machine finds most toxic, to the
    training words and to the landmarks, so that it learns what tells an insult
    from its harmless neighbours.
    """
    letters, begin = _join(clean)
    against, near = clean[:3000], clean[:landmarks // 8]
    for _ in range(rounds):
        marks = toxic[:landmarks // 2] + near[-(landmarks // 2):]
        values, vectors = np.linalg.eigh(_kernel(marks, marks))
        keep = values > 1e-4
        root = vectors[:, keep] / np.sqrt(values[keep])
        x = _kernel(toxic + against, marks) @ root
        y = np.repeat([1.0, -1.0], [len(toxic), len(against)])
        # The last column is the machine's threshold; the logistic curve replaces it later.
        w = _separate(np.hstack([x, np.ones((len(x), 1))]), y, cost)
        table = _table(marks, root @ w[:-1])
        hardest = [clean[i] for i in np.argsort(-margins(letters, begin, table))[:1000]]
        near = list(dict.fromkeys(near + hardest[::8]))
        against = list(dict.fromkeys(against + hardest))
    return table


def _fit_curve(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities."""
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    # Targets short of 0 and 1 keep the slope finite when margins tell all labels apart.
    y = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(slope, x.T @ (weight * (y - p)) - 1e-3 * w)
        w = w + np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE):
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), or
    None when they hold nothing to learn from."""
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return None
    order = F.xxhash64("doc_id")
    chosen = marked.where("toxic = 1").orderBy(order).limit(sample_size).unionByName(
        marked.where("toxic = 0").orderBy(order).limit(sample_size))
    # At most 2 * sample_size rows are broadcast; their texts are then kept apart.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", "text").dropDuplicates().repartition(F.xxhash64("text")).persist()
    # A passage that copies share counts once: only different surroundings add up.
    found = texts.mapInArrow(_words, "toxic int, word binary, around long").groupBy("word").agg(
        F.count_distinct(F.when(F.col("toxic") == 1, F.col("around"))).alias("t"),
        F.count_distinct(F.when(F.col("toxic") == 0, F.col("around"))).alias("c")
    ).where("c > 0 OR t > 2").toArrow()
    t, c = found["t"].to_numpy(), found["c"].to_numpy()
    words = found["word"].to_pylist()
    base = t.sum() / max(1, t.sum() + c.sum())
    # As many sightings in toxic texts only as chance doesn't give any of the words.
    telling = (t * -np.log(max(base, 1e-9)) > np.log(len(t) + 1) + 1) & (c <= 0.02 * t)
    toxic = [words[i] for i in np.lexsort((words, -t)) if telling[i]][:500]
    clean = [words[i] for i in np.lexsort((words, -c)) if c[i] and not telling[i]]
    if not toxic or not clean:
        texts.unpersist()
        return None
    table = fit_machine(toxic, clean)
    scored = texts.mapInArrow(partial(_text_margins, table=table),
                              "toxic int, margin double").toArrow()
    texts.unpersist()
    margin, kind = scored["margin"].to_numpy(), scored["toxic"].to_numpy() == 1
    real = np.isfinite(margin)
    share = counts[1] / (counts[0] + counts[1])
    weight = np.where(kind, share / max(kind.mean(), 1e-9), (1 - share) / max(1 - kind.mean(), 1e-9))
    return table, *_fit_curve(margin[real], kind[real], weight[real])


def score_toxicity(docs: DataFrame, model, keep: list[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that the text is toxic."""
    kept = with_text(docs, keep)
    if model is None:
        return kept.select("row.*", F.lit(0.0).alias("score"))
    table, slope, offset = model
    kind = kept.schema["row"].dataType.simpleString()
    return kept.mapInArrow(partial(_text_margins, table=table), f"row {kind}, margin double").select(
        "row.*", F.when(F.col("margin") > float("-inf"),
                        1 / (1 + F.exp(-(F.col("margin") * slope + offset)))).otherwise(0.0)
        .alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = tables(spark, data_dir, "documents", "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
