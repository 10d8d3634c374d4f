"""Score text quality with supervised subword embeddings.

Words, word pairs and four-byte character n-grams are hashed to learned vectors,
averaged per document and fed to a softmax. Stochastic gradient descent in numpy
fits a bounded sample of labelled documents. After training, each vector's pull
towards label 1 is one number, so scoring sums a small table over the whole text.

NULL and empty texts have no n-grams and get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import scramble, shingles, utf8, word_hashes

BUCKETS = 2**16
DIMENSIONS = 12
TRAINING_DOCUMENTS = 4000
GOOD = 0.7


def ngram_ids(text: str | None) -> np.ndarray:
    data = utf8(text, lower=False)
    words = word_hashes(data)
    wide = data.astype(np.uint64)
    chars = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16) | wide[3:] << np.uint64(24)
    pairs = shingles(words, 2) if len(words) > 1 else words[:0]
    ids = np.concatenate([words, pairs, scramble(chars + np.uint64(1))]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    # Bucket 0 stands for a word that follows itself.
    return np.concatenate([ids.astype(np.int64), np.zeros(np.count_nonzero(words[1:] == words[:-1]), dtype=np.int64)])


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Per bucket, how far it moves the score towards label 1, and the bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    bags = []
    for text in texts:
        ids, counts = np.unique(ngram_ids(text), return_counts=True)
        bags.append((ids.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    steps, done = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for number in random.permutation(len(bags)):
            ids, shares = bags[number]
            step = rate * (1 - done / steps)
            mean = shares @ vectors[ids]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(labels[number])] -= 1
            pull = output @ error
            output -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # Shares are small, so vectors take larger steps than the output layer.
            vectors[ids] -= np.minimum(20 * step * shares, 0.5)[:, None] * pull
            done += 1
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score_text(text: str | None, pulls: np.ndarray, bias: float) -> float:
    ids = ngram_ids(text)
    logit = bias + (float(pulls[ids].mean(dtype=np.float64)) if len(ids) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def score_quality(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Learns from at most ``training_documents`` labelled documents, chosen by hash, none of them held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    sample = (
        labels.where(~held_out & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_documents)
    )
    rows = docs.select("doc_id", "text").join(sample, "doc_id").orderBy(F.xxhash64("doc_id", "text")).limit(training_documents)
    known = rows.select("text", "quality").toPandas()
    pulls, bias = train(list(known["text"]), known["quality"].to_numpy())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [score_text(text, pulls, bias) for text in batch["text"]]
            yield batch[["doc_id", "held_out"]].assign(score=scores)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(
        score, f"doc_id {kind}, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
