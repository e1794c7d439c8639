"""Alignment of two tokenizers, against a plain walk over the bytes."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewire.llm import alignment
from tidewire.llm.packing import read_ranks


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def byte_alphabet():
    """The characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


ALPHABET = byte_alphabet()


def walked(text, tokenizers):
    """Ids of A, ids of B and the groups of a text: cut wherever both sides have taken the same number of bytes."""
    a, b = tokenizers
    whole = b" " + (text or "").encode()
    side_a = [(i, bytes(ALPHABET[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
    side_b = []
    for i in b.encode(text or ""):
        piece = b.id_to_piece(i)
        side_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != whole for side in (side_a, side_b)):
        return [], [], []
    cuts = []
    for side in (side_a, side_b):
        at, ends = 0, []
        for i, token in side:
            at += len(token)
            ends.append((at, i))
        cuts.append(ends)
    groups, done = [], 0
    for end in sorted({e for e, _ in cuts[0]} & {e for e, _ in cuts[1]}):
        groups.append(tuple([i for e, i in ends if done < e <= end] for ends in cuts))
        done = end
    return [i for i, _ in side_a], [i for i, _ in side_b], groups


def expected(rows, tokenizers):
    texts = [(doc_id, *walked(text, tokenizers)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for *_, groups in texts for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for doc_id, ids_a, ids_b, groups in texts:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        linked = [(counts[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        out.append((doc_id, len(ids_a), len(ids_b), len(groups), digest, len(groups), sum(n == m for n, m in linked), sum(n for n, _ in linked)))
    return sorted(map(repr, out))


ODD = [None, "", " ", "\n\t  x", "<s> </s> <|endoftext|>", "a ▁ b", "x\x00y", "漢字\U0001f600 é", "  two  blanks  ", "word " * 3000]


def test_documents_match_a_walk_over_their_bytes(spark, tokenizers):
    random.seed(6)
    words = ["the", "unhappiness", "1234", "grüße", "你好", ",", "...", "\n", "  ", "x_y", "Ab"]
    rows = list(enumerate(ODD * 2)) + [(None, "no id"), (3, "an id again")]
    rows += [(100 + i, " ".join(random.choices(words, k=random.randint(1, 60)))) for i in range(200)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, block int, links string")
    found, counts = alignment.token_alignment(docs.repartition(5), read_ranks(), alignment.read_model(), block_links=500)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    assert sorted(repr(tuple(r[c] for c in columns)) for r in found.collect()) == expected(rows, tokenizers)
    pairs = Counter((a[-1], b[-1]) for _, text in rows for a, b in walked(text, tokenizers)[2])
    assert {(r["id_a"], r["id_b"]): r["count"] for r in counts.collect()} == pairs


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(alignment.byte_level_tokenizer(read_ranks()), alignment.piece_tokenizer(alignment.read_model()))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=4))
def test_any_texts_align(tokenizers, aligner, texts):
    for text, (n_a, n_b, n_groups, _, links) in zip(texts, aligner(texts)):
        ids_a, ids_b, groups = walked(text, tokenizers)
        assert (n_a, n_b, n_groups) == (len(ids_a), len(ids_b), len(groups))
        assert links.tolist() == [a[-1] * 32000 + b[-1] for a, b in groups]


def test_no_documents(spark):
    found, counts = alignment.token_alignment(spark.createDataFrame([], "doc_id bigint, text string"), read_ranks(), alignment.read_model())
    assert found.count() == counts.count() == 0
