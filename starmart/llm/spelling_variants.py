"""Group spelling variants: words one edit apart, of which one is much more frequent.

Words are counted over all texts. Two words that differ by one edit agree in their first or
their last half, so each word is filed under its halves and only compared within a file. Inside
one, the list of remainders is sorted and scanned once per word: the rows of the edit matrix
(three cells beside the diagonal) are computed once for a prefix that neighbours share, and a
whole range of the list is skipped as soon as its shared prefix is more than one edit away.
All words of a block move down the list together, one character at a time.

NULL and empty texts have no words. Repeated rows count as often as they occur. Very long texts
and words are taken whole. Where words tie in frequency, the first in code-point order wins.
An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chains import chain_ends
from starmart.llm.text import stored

LETTERS = re.compile("[a-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
FREQUENCY_RATIO = 5  # a form is at least this many times as frequent as its variant
MISPRINT_EVERY = 199
ROWS_AT_ONCE = 50_000
WORDS_AT_ONCE = 4_096
HELD_WORDS = 500_000


def count_words(docs: DataFrame, misprints: bool = False) -> DataFrame:
    """word and n of every word of enough letters and occurrences.

    With ``misprints``, one letter is dropped from about every 199th word of a document, chosen by
    a checksum of doc_id and word, so that texts without spelling mistakes hold some.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                # Lower-casing bytes changes A to Z alone.
                words = Counter(LETTERS.findall((text or "").encode("utf-8", "replace").lower().decode()))
                start = zlib.crc32(f"{doc_id or ''}:".encode())
                for word, n in words.items():
                    if len(word) < MIN_LENGTH:
                        continue
                    if misprints:
                        chance = zlib.crc32(word.encode(), start)
                        if chance % MISPRINT_EVERY == 0:
                            gap = chance % len(word)
                            word = word[:gap] + word[gap + 1 :]
                    total[word] += n
                if len(total) >= HELD_WORDS:
                    yield pd.DataFrame({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pd.DataFrame({"word": pd.Series(list(total), dtype=object), "n": pd.Series(list(total.values()), dtype="int64")})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = rows.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT))


def filed_by_half(words: DataFrame) -> DataFrame:
    """(size, side, half, rest, word, n): each word under both halves, for either length of its partner.

    ``size`` is the length of the shorter word of a pair. Suffixes are filed with their rest reversed.
    """
    sized = words.withColumn("length", F.length("word"))
    sized = sized.withColumn("size", F.explode(F.array(F.col("length"), F.col("length") - 1))).where(F.col("size") >= MIN_LENGTH)
    head = F.floor(F.col("size") / 2).cast("int")
    tail = F.col("size") - head
    sides = F.array(
        F.struct(F.lit("head").alias("side"), F.left("word", head).alias("half"), F.substr("word", head + 1).alias("rest")),
        F.struct(
            F.lit("tail").alias("side"),
            F.right("word", tail).alias("half"),
            F.reverse(F.left("word", F.col("length") - tail)).alias("rest"),
        ),
    )
    return sized.withColumn("file", F.explode(sides)).select("size", "file.*", "word", "n")


def shared_prefixes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before it; -1 where a file begins."""
    shared = np.where(new, -1, 0)
    rows = np.flatnonzero(~new)
    depth = 0
    while len(rows):
        rows = rows[(sizes[rows] > depth) & (sizes[rows - 1] > depth)]
        rows = rows[codes[starts[rows] + depth] == codes[starts[rows - 1] + depth]]
        depth += 1
        shared[rows] = depth
    return shared


def one_edit_apart(rests: list[str], new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (word, other) of all pairs one edit apart within a file, in both directions.

    ``rests`` are sorted within each file; ``new`` marks the first row of each.
    """
    sizes = np.array([len(rest) for rest in rests])
    starts = np.cumsum(sizes) - sizes
    codes = np.frombuffer("".join(rests).encode("utf-32-le"), dtype=np.uint32)
    codes = np.append(codes, np.zeros(3, dtype=np.uint32))
    shared = shared_prefixes(codes, starts, sizes, new)
    file_start = np.maximum.accumulate(np.where(new, np.arange(len(rests)), 0))
    file_end = np.append(np.flatnonzero(new)[1:], len(rests))[np.cumsum(new) - 1]

    def letter(word: np.ndarray, place: int) -> np.ndarray:
        inside = (place >= 0) & (place < sizes[word])
        return np.where(inside, codes[starts[word] + np.minimum(max(place, 0), sizes[word])], 0)

    found = []
    for first in range(0, len(rests), WORDS_AT_ONCE):
        word = np.arange(first, min(first + WORDS_AT_ONCE, len(rests)))
        low, high = file_start[word], file_end[word]
        # Edits between the prefix of the list and the word's prefix that is one shorter, as long, one longer.
        row = np.tile(np.array([9, 0, 1], dtype=np.int8), (len(word), 1))
        depth = 0
        while len(word):
            ended = sizes[low] == depth
            left = sizes[word] - depth
            hit = ended & (np.abs(left) <= 1)
            hit[hit] = row[hit, left[hit] + 1] == 1
            found.append((word[hit], low[hit]))
            low = low + ended
            # Ranges of the list that share one more character.
            heads = np.flatnonzero((shared <= depth) & (sizes > depth))
            begin, end = np.searchsorted(heads, low), np.searchsorted(heads, high)
            times = end - begin
            parent = np.repeat(np.arange(len(word)), times)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(times) - times, times) + begin[parent]
            low = heads[child]
            high = np.where(child + 1 < end[parent], heads[np.minimum(child + 1, len(heads) - 1)], high[parent])
            word, row = word[parent], row[parent]
            character = codes[starts[low] + depth]
            shorter = np.minimum(row[:, 1] + 1, row[:, 0] + (character != letter(word, depth - 1)))
            equal = np.minimum(np.minimum(row[:, 2] + 1, row[:, 1] + (character != letter(word, depth))), shorter + 1)
            longer = np.minimum(row[:, 2] + (character != letter(word, depth + 1)), equal + 1)
            row = np.stack([shorter, equal, longer], axis=1).astype(np.int8)
            near = row.min(axis=1) <= 1
            word, low, high, row = word[near], low[near], high[near], row[near]
            depth += 1
    return np.concatenate([one for one, _ in found]), np.concatenate([other for _, other in found])


def compare_files(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, n, near_n) for the near words of whole files, each pair from one file only."""
    keys = rows[["size", "side", "half"]]
    new = (keys != keys.shift()).any(axis=1).to_numpy()
    new[0] = True
    word, other = one_edit_apart(rows["rest"].tolist(), new)
    one, two = rows.iloc[word].reset_index(drop=True), rows.iloc[other].reset_index(drop=True)
    shorter = np.minimum(one["word"].str.len(), two["word"].str.len()) == one["size"]
    # Words that also agree in their first half are compared under that half.
    heads = [a[: size // 2] == b[: size // 2] for a, b, size in zip(one["word"], two["word"], one["size"])]
    once = shorter & ((one["side"] == "head") | ~np.array(heads, dtype=bool))
    return pd.DataFrame({"word": one["word"], "near": two["word"], "near_n": two["n"]})[once]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of words that one inserted, deleted or replaced character separates."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            if len(held) < ROWS_AT_ONCE:
                continue
            last = held.iloc[-1]
            open_file = (held["half"] == last["half"]) & (held["side"] == last["side"]) & (held["size"] == last["size"])
            if not open_file.all():
                yield compare_files(held[~open_file].reset_index(drop=True))
                held = held[open_file].reset_index(drop=True)
        if len(held):
            yield compare_files(held)

    files = filed_by_half(words).repartition("size", "side", "half").sortWithinPartitions("size", "side", "half", "rest")
    return files.mapInPandas(compare, "word string, near string, near_n long")


def group_variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of a (word, n) table.

    The form is the most frequent near word, if it is frequent enough; the root is the last form of the chain.
    """
    words = stored(words, "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    best_n = -F.col("best.order")
    frequent = best_n >= FREQUENCY_RATIO * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, best_n).alias("form_n"),
    )
    judged = stored(judged, "judged-words")
    # A form is several times as frequent as its variant, so forms never lead in a circle.
    chains = judged.where("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("next"))
    roots = chain_ends(chains).toDF("word", "root")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
