"""Token alignment against a plain version that encodes every text as a whole."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from dealscope.llm import token_alignment

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up for the test: white space of all kinds, texts that one tokenizer can't give
# back, names of special tokens, and one very long text.
TEXTS = ["", None, "a", " a", "a ", "  a  b  ", "x\u2581y", "tab\tq \n z", "a \u00a0b", "a\u3000 b",
         "<|endoftext|> <s> </s>", "e\u0301 é", "x\x00y", "it's 'tis 's", "漢字 かな 한국어", "🙂 🙂🙂",
         "a a a a a a a a a", "a a a a a a a a a", "… “q” —x", "\r\n\r\n  if x:\n    y", " ", "  ",
         "a\n b", "the unbelievable " * 3000]


def token_ends(pieces):
    ends = [0]
    for piece in pieces:
        ends.append(ends[-1] + len(piece))
    return ends


def plain_alignment(texts):
    first, second = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    found, documents = {}, Counter()
    for key, text in enumerate(texts):
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found[key] = None
            continue
        ends_a, ends_b, links, j = token_ends(bytes_a), token_ends(bytes_b), [], 0
        for i, token in enumerate(a):
            while ends_b[j + 1] <= ends_a[i]:
                j += 1
            k = j
            while k < len(b) and ends_b[k] < ends_a[i + 1]:
                links.append((token, b[k]))
                k += 1
        groups, last = [], 0
        for end in sorted(set(ends_a[1:]) & set(ends_b[1:])):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, ends[1:]) if last < e <= end)
                                   for ids, ends in ((a, ends_a), (b, ends_b)))
                          if len(text) < 1000 else "")
            last = end
        documents.update(set(links))
        found[key] = len(a), len(b), groups, links
    return found, documents


def test_counts_match_whole_texts(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.row.doc_id: r for r in token_alignment.align_tokens(
        docs.repartition(3), str(tmp_path), BYTE_BPE, PIECES, ["doc_id"], block_docs=4).collect()}
    want, documents = plain_alignment(TEXTS)
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    assert len(got) == len(TEXTS)
    for key, found in want.items():
        row = got[key]
        counts = (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum)
        if found is None:
            assert counts == (0,) * 6 and row.groups_sha256 == ""
            continue
        n_a, n_b, groups, links = found
        assert counts == (n_a, n_b, len(groups), len(links),
                          sum(documents[p] == highest[p[0]] for p in links),
                          sum(documents[p] for p in links)), TEXTS[key]
        if len(TEXTS[key]) < 1000:
            assert row.groups_sha256 == hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_empty_table_and_clashing_names(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two", 7, "x")], "n_a int, text string, block int, docs string")
    keep = ["n_a", "block", "docs"]
    row = token_alignment.align_tokens(docs, f"{tmp_path}/one", BYTE_BPE, PIECES, keep).first()
    assert tuple(row.row) == (1, 7, "x") and row.n_a == 2
    assert token_alignment.align_tokens(docs.limit(0), f"{tmp_path}/none", BYTE_BPE, PIECES,
                                        keep).collect() == []
