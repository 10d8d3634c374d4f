"""Stored token ids against plain encoding, and the perfect hash of their keys."""

import os
import random
import zlib

import numpy as np
import pytest

from starmart.llm import jobs, token_store

SCHEMA = "doc_id long, text string, start string, task string"


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 3000])
def test_the_hash_fills_every_slot_once(n):
    keys = np.random.default_rng(n).choice(10**12, size=n, replace=False) - 10**11
    seeds, slots = token_store.perfect_hash(keys)
    assert sorted(slots) == list(range(n))
    assert not n or (token_store.find_slots(keys, seeds, n) == slots).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_stored_ids_equal_plain_encoding(spark, monkeypatch):
    from tokenizers import Tokenizer

    random.seed(5)
    parts = ["word", "Wörter", "12", "!?", " ", "  ", "\n", "\t", " ", "\x1c", "\r\n", "　", "<|endoftext|>", "日本", "'s", "🙂"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(400)] + ["", None, "long " * 60_000 + "end", " "]
    rows = [(n, text, "x", None) for n, text in enumerate(texts)] + [(3, texts[3], "x", None)] * 2 + [(7, "other", "", ""), (None, "no key", "", "")]
    monkeypatch.setattr(token_store, "REMEMBERED", 40)
    found = token_store.read_tokens(token_store.write_tokens(spark.createDataFrame(rows, SCHEMA), jobs.tokenizer_file())).collect()

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((-1 if doc_id is None else doc_id, len(ids), zlib.crc32(ids.tobytes())))
    found = sorted((row["start"], -1 if row["doc_id"] is None else row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in found)
    assert sorted(row[1:] for row in found) == sorted(expected)
    # Documents follow one another in key order, without gaps.
    assert [row[1] for row in found] == sorted(row[1] for row in found)
    assert [row[0] for row in found] == [0, *np.cumsum([row[2] for row in found])[:-1]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_an_empty_table_has_no_ids(spark):
    assert token_store.read_tokens(token_store.write_tokens(spark.createDataFrame([], SCHEMA), jobs.tokenizer_file())).collect() == []
