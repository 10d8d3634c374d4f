"""Spelling variants against a comparison of every pair of words."""

import random
import re
import zlib
from collections import Counter

from starmart.llm import spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def edits(one, two):
    """Edit distance by the whole matrix."""
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def expected(counts):
    near = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and edits(w, v) == 1] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.add((word, form, root, n, len(near[word]), counts[form] if form else None))
    return rows


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(3)
    words = {"".join(random.choices("abé", k=random.randint(6, 9))): random.choice([5, 6, 30, 200, 1500]) for _ in range(400)}
    words |= {"x" * 3000: 5, "x" * 3001: 40, "x" * 2999 + "y": 5}
    found = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(row) for row in found.collect()} == expected(words)


def test_small_blocks_give_the_same_pairs(spark, monkeypatch):
    random.seed(4)
    words = list({"".join(random.choices("ab", k=random.randint(6, 8))) for _ in range(300)})
    monkeypatch.setattr(spelling_variants, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(spelling_variants, "WORDS_AT_ONCE", 3)
    rows = spelling_variants.filed_by_half(spark.createDataFrame([(word, 5) for word in words], "word string, n long"))
    files = rows.orderBy("size", "side", "half", "rest").toPandas()
    pairs = spelling_variants.compare_files(files)
    found = list(zip(pairs["word"], pairs["near"]))
    assert len(found) == len(set(found))
    assert set(found) == {(one, two) for one in words for two in words if edits(one, two) == 1}


def test_words_are_counted_in_whole_texts_with_their_misprints(spark):
    rows = [(n, " ".join(f"Straße{'abcdefgh'[(n * k) % 8]} ÉCOLES9Garden's" for k in range(40)), None, "x") for n in range(60)]
    rows += [(None, "letters " * 9, "", ""), (7, None, None, None), (8, "", None, None), rows[1], rows[1]]
    docs = spark.createDataFrame(rows, SCHEMA)
    for misprints in (False, True):
        counts = Counter()
        for doc_id, text, *_ in rows:
            for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                word = "".join(c.lower() if c.isascii() else c for c in word)
                chance = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
                if misprints and chance % 199 == 0:
                    word = word[: chance % len(word)] + word[chance % len(word) + 1 :]
                counts[word] += 1
        found = {tuple(row) for row in spelling_variants.count_words(docs, misprints).collect()}
        assert found == {(w, n) for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_an_empty_table_has_no_words(spark):
    words = spelling_variants.count_words(spark.createDataFrame([], SCHEMA))
    assert spelling_variants.group_variants(words).collect() == []
