import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import DOCS, documents
from tokenizers import Tokenizer

from padron.llm.packing import encoder, fullest, narrow, pack_documents, recipes, token_ids
from padron.llm.storage import stored

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def spec():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


def test_tokens_equal_the_tokenizer_files_own(spec):
    rng = random.Random(1)
    signs = [chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x80, 0x3000), rng.randrange(0x1F300, 0x1F700)])) for _ in range(4000)]
    texts = ["Don't  stop\n\n \tnow <|endoftext|> 12345 %%%", "é" * 3000, " " * 500 + "x", "".join(signs), *(f"a {s}{s} 1{s}\n{s}" for s in signs[:500])]
    own = Tokenizer.from_file(FILE)
    for text in texts:
        assert encoder(spec).encode(text, allowed_special="all") == own.encode(text, add_special_tokens=False).ids


def test_very_long_white_space(spec):
    own = Tokenizer.from_file(FILE)
    for text in ("a" + " " * 1_500_000 + "b", "\n" * 1_500_000):
        assert token_ids(text, spec).tolist() == own.encode(text, add_special_tokens=False).ids


def test_every_token_has_one_place_in_a_full_sequence(spark, spec):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["one", "zwei", "très", "!!", "42"], k=int(rng.expovariate(1 / 30)))) for _ in range(200)]
    texts += ["", None, "same text", "same text", "long " * 4000]
    rows = pack_documents(documents(spark, texts), spec, capacity=64, with_ids=True).collect()
    own, by_doc, by_sequence = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.input_ids, "<u4").tobytes()) and r.length == len(r.input_ids) > 0
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = [x for r in pieces for x in r.input_ids]
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 64 for r in pieces[1:]) and [r.piece for r in pieces] == [*range(len(pieces))]
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 2


def test_token_ids_take_two_bytes_where_they_fit():
    assert narrow(np.array([2, 65_535], "<u4")) == b"\x02\x00\xff\xff"
    assert narrow(np.array([2, 65_536], "<u4")) == b"\x02\x00\x00\x00\x00\x00\x01\x00"


def test_ids_above_two_bytes_come_back_whole(spark, spec):
    rows = pack_documents(documents(spark, ["one two", "", None]), spec, end_id=70_000, with_ids=True).collect()
    own = Tokenizer.from_file(FILE)
    assert sorted((r.doc_id, r.input_ids) for r in rows) == [(0, [*own.encode("one two", add_special_tokens=False).ids, 70_000]), (1, [70_000]), (2, [70_000])]


def test_stored_texts_are_compressed_well(spark):
    table = stored(documents(spark, ["one two"]), "texts")
    assert all(name.endswith(".zstd.parquet") for name in table.inputFiles()) and [r.text for r in table.collect()] == ["one two"]


def test_fullest_combination_against_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        supply = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 6))}
        room, sums = rng.randint(1, 60), {0}
        for length, count in supply.items():
            sums = {s + k * length for s in sums for k in range(count + 1)}
        chosen = fullest(room, supply)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(c <= supply[n] for n, c in chosen.items())


def test_recipes_use_up_the_supply():
    rng = random.Random(4)
    supply = Counter(rng.randint(1, 100) for _ in range(5000))
    used, sequences = Counter(), 0
    for times, recipe in recipes(supply, 100):
        assert times > 0 and sum(n * c for n, c in recipe.items()) <= 100
        used.update({n: times * c for n, c in recipe.items()})
        sequences += times
    assert used == supply and sequences <= -(-sum(n * c for n, c in supply.items()) // 100) * 1.01


def test_no_documents(spark, spec):
    assert pack_documents(spark.createDataFrame([], DOCS), spec).collect() == []
