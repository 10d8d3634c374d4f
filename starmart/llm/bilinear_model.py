"""Score texts with a log-bilinear neural language model over word classes.

Frequent words are classes of their own, the others share hashed classes. Two
context classes predict the next one: their vectors are added and multiplied with
each class's output vector. Noise-contrastive estimation fits the vectors to the
class trigrams of the whole training corpus. One batch of matrix products then gives
normalised log-probabilities for all contexts. Inside a shared class, the two words
before predict each frequent word itself; rarer words have their smoothed share of the
corpus counts, which cover every training document. Tasks
look up the counts of the ``TABLE_WORDS`` most frequent words in a small table;
all other words are joined with the counts.

NULL text is empty: it has the end token alone. Equal rows get equal results.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import END, utf8, word_hashes
from starmart.llm.text import stored
from starmart.llm.word_trees import WordTrees, train as train_trees

OWN_CLASSES = 95
SHARED_CLASSES = 32
CLASSES = 1 + OWN_CLASSES + SHARED_CLASSES
DIMENSIONS = 16
TABLE_WORDS = 100_000


def tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(utf8(text)), END)


def classes(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """0 is the end, then the frequent words (sorted hashes), then shared classes."""
    if not len(frequent):
        frequent = np.array([END])
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    shared = 1 + OWN_CLASSES + (words % np.uint64(SHARED_CLASSES)).astype(np.int64)
    return np.where(words == END, 0, np.where(frequent[place] == words, 1 + place, shared))


def contexts(states: np.ndarray) -> np.ndarray:
    """Per token, the number of the two classes before it."""
    before = np.concatenate([[0, 0], states])
    return before[:-2] * CLASSES + before[1:-1]


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash) and its count over all of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n = np.unique(np.concatenate([tokens(text) for text in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("known"))


def count_trigrams(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Counts of class trigrams over all of ``docs``: at most CLASSES ** 3 rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES**3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                states = classes(tokens(text), frequent)
                found, n = np.unique(contexts(states) * CLASSES + states, return_counts=True)
                total[found] += n
        seen = np.flatnonzero(total)
        for start in range(0, len(seen), 100_000):
            part = seen[start : start + 100_000]
            yield pd.DataFrame({"gram": part, "n": total[part]})

    return docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` words with the highest counts; ties go to the smallest hash.

    A histogram of the counts' magnitudes finds how frequent a word must be, so only
    little more than ``size`` rows are sorted, however many words there are.
    """
    magnitude = F.floor(F.log2("known") * 8)
    reached, least = 0, 0
    for row in counts.groupBy(magnitude.alias("magnitude")).count().orderBy(F.desc("magnitude")).collect():
        reached, least = reached + row["count"], row["magnitude"]
        if reached >= size:
            break
    return counts.where(magnitude >= least).orderBy(F.desc("known"), "word").limit(size)


def train(grams: np.ndarray, n: np.ndarray, steps: int = 2000, batch: int = 1024, noise: int = 8, seed: int = 5) -> np.ndarray:
    """Natural log-probabilities, one row per context and one column per class."""
    random = np.random.default_rng(seed)
    first, second, target = grams // CLASSES**2, grams // CLASSES % CLASSES, grams % CLASSES
    unigrams = np.bincount(target, n, CLASSES) + 0.5
    unigrams /= unigrams.sum()
    left, right, out = (random.normal(0, 0.1, (CLASSES, DIMENSIONS)) for _ in range(3))
    bias = np.log(unigrams)
    speed = [np.full(p.shape, 1e-3) for p in (left, right, out, bias)]
    ends = np.cumsum(n) / max(1, n.sum())
    for _ in range(steps if len(n) else 0):
        row = np.minimum(np.searchsorted(ends, random.random(batch)), len(n) - 1)
        a, b = first[row], second[row]
        words = np.column_stack([target[row], random.choice(CLASSES, (batch, noise), p=unigrams)])
        context = left[a] + right[b]
        scores = np.einsum("bd,bkd->bk", context, out[words]) + bias[words]
        # P(from the data, not the noise), minus what it was.
        error = 1 / (1 + np.exp(-(scores - np.log(noise * unigrams[words]))))
        error[:, 0] -= 1
        error /= batch
        pull = np.einsum("bk,bkd->bd", error, out[words])
        changes = [np.zeros_like(p) for p in (left, right, out, bias)]
        np.add.at(changes[0], a, pull)
        np.add.at(changes[1], b, pull)
        np.add.at(changes[2], words, error[:, :, None] * context[:, None, :])
        np.add.at(changes[3], words, error)
        for values, change, seen in zip((left, right, out, bias), changes, speed):
            seen += change**2
            values -= 0.1 * change / np.sqrt(seen)
    scores = (left[:, None, :] + right[None, :, :]).reshape(-1, DIMENSIONS) @ out.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigrams) and score (the model)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    training = docs.where(~held_out)
    counts = stored(count_words(training), "word-counts")
    sums = counts.agg(F.coalesce(F.sum("known"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    smoothed = sums["n"] + 0.5 * (sums["v"] + 1)
    # Arrow columns: rows as Python objects would take ten times the driver's memory.
    table = most_frequent(counts, TABLE_WORDS).toArrow().to_pandas()
    top = table[table["word"] != 0].head(OWN_CLASSES)
    frequent = np.sort(top["word"].to_numpy(np.int64).view(np.uint64))
    grams = count_trigrams(training, frequent).toArrow().to_pandas()
    gram, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.float64)
    distinct = np.ones(CLASSES)
    shared = counts.where(~F.col("word").isin([0, *top["word"].tolist()])).groupBy(F.pmod("word", F.lit(SHARED_CLASSES)).alias("s"))
    for row in shared.count().collect():
        distinct[1 + OWN_CLASSES + row["s"]] = row["count"] + 1 / SHARED_CLASSES
    mass = (np.bincount(gram % CLASSES, n, CLASSES) + 0.5 * distinct) / smoothed
    gains = ((train(gram, n) - np.log(mass)) / np.log(10)).astype(np.float32)

    table_words = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(table_words)
    table_words = np.append(table_words[order], np.uint64(2**64 - 1))
    known_counts = table["known"].to_numpy(np.float64)[order] + 0.5
    owners = classes(table_words[:-1], frequent) - 1 - OWN_CLASSES
    owners = np.where(owners >= 0, owners, -1)
    rest = mass[1 + OWN_CLASSES :] * smoothed - np.bincount(owners[owners >= 0], known_counts[owners >= 0], SHARED_CLASSES)

    def located(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = tokens(text)
        return words, classes(words, frequent) - 1 - OWN_CLASSES

    trees = None
    if len(order):
        trees = train_trees(training, WordTrees(table_words[:-1], known_counts, owners, np.maximum(rest, 0.5 / SHARED_CLASSES)), located)
    table_scores = np.append(np.log10((table["known"].to_numpy(np.float64)[order] + 0.5) / smoothed), 0.0)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = tokens(text)
                states = classes(words, frequent)
                gain = float(gains[contexts(states), states].sum(dtype=np.float64))
                if trees:
                    gain += trees.gains(words, states - 1 - OWN_CLASSES) / np.log(10)
                distinct_words, times = np.unique(words, return_counts=True)
                place = np.searchsorted(table_words[:-1], distinct_words)
                listed = (table_words[place] == distinct_words) & (place < len(order))
                base = float(times[listed] @ table_scores[place[listed]])
                others = distinct_words[~listed].view(np.int64), times[~listed]
                rows.append((len(words), int(times[listed].sum()), base, gain, *others))
            columns = ["n_tokens", "n_listed", "listed_score", "gain", "words", "times"]
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), pd.DataFrame(rows, columns=columns)], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(
        measure,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_listed long, listed_score double, gain double, "
        "words array<long>, times array<long>",
    )
    # Row numbers are stored with the rows, so both reads below see the same ones.
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "measured-texts")
    known = F.coalesce("known", F.lit(0))
    others = (
        measured.select("row", F.explode(F.arrays_zip("words", "times")).alias("at"))
        .select("row", F.col("at.words").alias("word"), "at.times")
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(known > 0, F.col("times")).otherwise(0)).alias("n_joined"),
            F.sum(F.col("times") * F.log10((known + 0.5) / F.lit(smoothed))).alias("joined_score"),
        )
    )
    base_score = F.col("listed_score") + F.coalesce("joined_score", F.lit(0.0))
    return measured.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_joined", F.lit(0))).alias("n_known"),
        F.lit(sums["n"]).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )
