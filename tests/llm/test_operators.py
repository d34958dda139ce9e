"""Corpus operators on small made-up tables with nulls, repeats and no rows."""

import os
import random

import pytest

import corpus_pipeline
from dealscope.llm import (chat, embedding_duplicates, language, language_model, mixing,
                           near_duplicates, packing, token_files, toxicity, vector_search)
from dealscope.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, score string"
LONG = " ".join(f"word{k}" for k in range(60))
#: Invented texts: an exact copy, a near copy, null and empty ones, a repeated id.
ROWS = [(1, LONG, "xx", "a", "s"), (2, LONG, "xx", "a", "s"), (3, LONG + " end", "xx", None, "s"),
        (4, None, "xx", "b", None), (5, "", None, "b", "s"), (6, "one two", "yy", "b", "s"),
        (6, "one two", "yy", "b", "s"), (None, "more words", "yy", "c", "s"), (8, "12 !", "yy", "c", "s")]


@pytest.fixture(params=[ROWS, []], ids=["rows", "empty"])
def docs(spark, request):
    return spark.createDataFrame(request.param, DOCS)


def test_every_operator_keeps_every_row(spark, docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path, n = new_run_dir(spark, "test"), docs.count()
    token_files.write_token_files(docs, f"{path}/t", tokenizer, 1, block_tokens=64)
    index = sorted(token_files.document_index(spark, f"{path}/t").collect(), key=lambda r: r.start)
    assert len(index) == n and [r.start for r in index] == [
        sum(x.n_tokens for x in index[:k]) for k in range(n)]
    packed = packing.pack_documents(docs, f"{path}/p", tokenizer, 1, max_tokens=50).collect()
    assert sum(r.length for r in packed) == sum(r.n_tokens for r in index)
    model = language.learn_languages(docs)
    found = language.identify_languages(docs, model).collect()
    assert [r.lang_pred for r in found if r.doc_id in (4, 5, 8)] == ["und"] * (3 if n else 0)
    assert len(found) == n
    words = language_model.train(docs, f"{path}/l")
    scored = language_model.score_texts(docs, words).collect()
    assert len(scored) == n and all(r.score <= 1e-9 for r in scored)
    sizes = mixing.sized(docs)
    mixed = mixing.with_copies(sizes, mixing.plan_mix(sizes, f"{path}/m")).collect()
    assert len(mixed) == n and all(0 <= r.copies <= 2 for r in mixed)
    groups = near_duplicates.near_duplicates(docs, f"{path}/n").collect()
    assert len(groups) == n
    assert {r.component_id for r in groups if r.doc_id in (1, 2, 3)} == ({1} if n else set())


def test_near_duplicates_in_a_crowd_are_all_found(spark):
    # Made-up forms: any two have three quarters of their words in common, and the two
    # of a pair have 0.82.
    form = " ".join(f"form{i}" for i in range(120))
    rows = [(k, " ".join([form, *(f"pair{k // 2}x{i}" for i in range(6)),
                          *(f"own{k}x{i}" for i in range(14))])) for k in range(400)]
    got = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "test"),
        words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k - k % 2 for k in range(400)}


def test_corpus_keeps_texts_alike_only_in_short_shingles(spark):
    # Made-up texts: five of 203 words differ, which leaves 0.82 of the four-word
    # shingles in common and 0.78 of the five-word ones.
    words = [f"word{k}" for k in range(203)]
    changed = [f"new{k}" if k % 40 == 20 else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))],
                                 "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2


def test_toxicity_without_labels_scores_zero(spark, docs):
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} <= {0.0}


def test_vectors_that_cannot_be_compared_stay_alone(spark):
    odd = [None, [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [1.0]]
    rows = [(k, [1.0, 0.01 * k], 1) for k in range(4)] + [(9, [1.0, 0.0], None)] + [
        (10 + k, v, 1) for k, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_duplicate_vectors(
        vectors, new_run_dir(spark, "test")).collect()}
    assert got == {k: (3, 0) if k < 4 else (0, k) for k, *_ in rows}
    near = vector_search.nearest(vectors, vectors.where("vec_id IN (1, 11)"),
                                 new_run_dir(spark, "test"), k=3)
    assert [(r.query_id, r.rank, r.vec_id) for r in near.orderBy("rank").collect()] == [
        (1, 1, 3), (1, 2, 2), (1, 3, 0)]


def test_conversations_are_repaired_across_segments(spark, monkeypatch):
    rows = [(1, 0, "user", "a"), (1, 1, "user", None), (1, 2, "assistant", "b"),
            (2, 0, "user", "x"), (2, 1, "bot", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    results = []
    for segment in (1 << 14, 1):
        monkeypatch.setattr(chat, "SEGMENT", segment)
        out = chat.format_conversations(turns, new_run_dir(spark, "test")).orderBy("position")
        results.append([tuple(r)[3:] for r in out.collect()])
    assert results[0] == results[1]
    assert [r[:2] for r in results[0]] == [
        ("user", "keep"), ("user", "merge"), ("assistant", "keep"), ("user", "keep"),
        ("assistant", "relabel")]
    assert "".join(r[2] for r in results[0][:3]) == (
        "<|im_start|>user\na\n<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n")


def test_outsiders_of_a_crowd_form_few_pairs(spark, tmp_path):
    # Made up for the test: one text with some words replaced at random places.
    rng = random.Random(5)

    def variant(name: str, changes: int, apart: int) -> list[str]:
        words = [f"w{k}" for k in range(400)]
        for k in range(changes):
            words[k * apart + rng.randrange(apart - 5)] = f"{name}x{k}"
        return words

    crowd = [variant(f"in{n}", 4, 99) for n in range(200)]
    outsiders = [variant(f"out{n}", 12, 33) for n in range(200)]
    copies = [[*words[:-1], "end"] for words in outsiders[:40]]
    texts = [" ".join(words) for words in crowd + outsiders + copies]
    got = near_duplicates.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path), words=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == {
        n: 0 if n < 200 else n if n < 400 else n - 200 for n in range(440)}
    assert spark.read.parquet(f"{tmp_path}/more_likely").count() < 10 * len(texts)


def test_texts_with_a_common_passage_form_few_pairs(spark, tmp_path):
    # Made-up texts: all have 100 words in common and 60 of their own, and every tenth
    # comes with a near copy.
    passage = [f"common{k}" for k in range(100)]
    texts = [[*passage, *(f"own{n}x{k}" for k in range(60))] for n in range(300)]
    copies = [[*words[:-1], "end"] for words in texts[::10]]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts + copies)]
    got = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), words=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == {
        n: n if n < 300 else (n - 300) * 10 for n in range(330)}
    assert spark.read.parquet(f"{tmp_path}/pairs").where("a < b").count() < len(texts)
