"""Packing of token pieces into sequences."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewire.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer_file(tokenizer):
    encode = packing.byte_pair_encoding(packing.read_ranks()).encode_to_numpy
    random.seed(1)
    for _ in range(3000):
        text = "".join(random.choices(" \n\t aB'sé1² \x1c😀漢-_.,ñ́\r\x00", k=random.randint(0, 25)))
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_and_places(spark, tokenizer):
    texts = [None, "", "short <|endoftext|> text", "word " * 90, "a b c d e f g", "longer than one sequence " * 40] * 5
    rows = [(i if i else None, t, "x", 9) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, offset string, length int")
    packed = packing.pack(packing.token_pieces(docs, packing.read_ranks(), capacity=64), capacity=64).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: r["piece"]):
        assert r["start"] == len(ids[r["doc_id"]]) and len(r["ids"]) == 4 * r["length"]
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        assert r["piece"] == 0 or r["length"] == 64
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _, _ in rows}
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 64


def test_the_fullest_combination_is_found():
    random.seed(2)
    for _ in range(300):
        lengths = random.choices(range(1, 30), k=random.randint(1, 8))
        room = random.randint(0, 60)
        sums = {sum(c) for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n)}
        taken = packing.fullest(dict(Counter(lengths)), room)
        assert not Counter(taken) - Counter(lengths)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)


def test_the_plan_uses_every_piece_and_few_sequences():
    random.seed(4)
    counts = Counter(min(2048, int(random.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    plan = packing.fill_plan(dict(counts))
    used = Counter()
    for times, combination in plan:
        assert sum(k * n for k, n in combination.items()) <= 2048
        used.update({k: times * n for k, n in combination.items()})
    assert used == counts
    least = math.ceil(sum(k * n for k, n in counts.items()) / 2048)
    assert sum(times for times, _ in plan) <= least * 1.002 + 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(packing.token_pieces(none, packing.read_ranks())).count() == 0
