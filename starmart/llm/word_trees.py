"""Predict words inside shared classes from the two words before them.

Every frequent word has vectors of its own: two for its places before another word
and those of the branches that lead to it in the tree of its class. At each branch
the sum of the context vectors decides between both sides. Without a context, words
have their share of the corpus counts. Probabilities are normalised by construction.

Tasks train on every text they hold, so training grows with the corpus; the vectors
of all tasks are averaged, weighted by how often each was used. They are added up in
two stages, so no group receives a block from every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 16
BATCH = 2048
BLOCK = 256  # vectors sent as one row
TASKS_ADDED = 256  # tasks whose vectors are added up in one group


class WordTrees:
    """``words``: sorted hashes; ``owners``: the tree of each, -1 for none; ``rest``: counts of all other words of a tree."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, owners: np.ndarray, rest: np.ndarray) -> None:
        self.words = words
        sizes = np.bincount(owners[owners >= 0], minlength=len(rest)) + 1
        self.depth = max(1, int(sizes.max() - 1).bit_length())
        self.leaves = np.full(len(words), -1)
        masses = np.zeros((len(rest), 2**self.depth))
        masses[:, 0] = rest  # the first leaf stands for all words without vectors
        for tree in range(len(rest)):
            own = np.flatnonzero(owners == tree)
            own = own[np.argsort(-counts[own], kind="stable")]
            self.leaves[own] = tree * 2**self.depth + 1 + np.arange(len(own))
            masses[tree, 1 : 1 + len(own)] = counts[own]
        self.bias = np.zeros((len(rest), 2**self.depth), dtype=np.float32)
        for level in range(self.depth - 1, -1, -1):
            left, right = masses[:, ::2], masses[:, 1::2]
            odds = np.log(np.maximum(left, 1e-9)) - np.log(np.maximum(right, 1e-9))
            self.bias[:, 2**level : 2 ** (level + 1)] = np.clip(odds, -30, 30)
            masses = left + right
        self.bias = self.bias.reshape(-1)
        random = np.random.default_rng(5)
        # The last row is for words without vectors and the start of a text.
        self.before = random.normal(0, 0.3, (2 * (len(words) + 1), DIMENSIONS)).astype(np.float32)
        self.before[[len(words), -1]] = 0
        self.branches = np.zeros((len(self.bias), DIMENSIONS), dtype=np.float32)

    def places(self, tokens: np.ndarray, trees: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaf and both context rows of every token that belongs to a tree (``trees`` >= 0)."""
        none = len(self.words)
        place = np.minimum(np.searchsorted(self.words, tokens), none - 1)
        place = np.where(self.words[place] == tokens, place, none)
        before = np.concatenate([[none, none], place])
        at = np.flatnonzero(trees >= 0)
        leaf = np.append(self.leaves, -1)[place[at]]
        leaf = np.where(leaf >= 0, leaf, trees[at] * 2**self.depth)
        return leaf, before[at + 1], before[at] + none + 1

    def path(self, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The branches from the root to each leaf, and 1 for left or -1 for right."""
        levels = np.arange(self.depth)
        inside = (leaf & (2**self.depth - 1))[:, None]
        nodes = (leaf - inside[:, 0])[:, None] + 2**levels + (inside >> (self.depth - levels))
        return nodes, (1 - 2 * ((inside >> (self.depth - 1 - levels)) & 1)).astype(np.float32)

    def gains(self, tokens: np.ndarray, trees: np.ndarray) -> float:
        """By how much the contexts change the natural log-probability of the tokens inside their trees."""
        gain = 0.0
        leaf, last, second = self.places(tokens, trees)
        for start in range(0, len(leaf), 4 * BATCH):
            part = slice(start, start + 4 * BATCH)
            nodes, sides = self.path(leaf[part])
            pull = np.matmul(self.branches[nodes], (self.before[last[part]] + self.before[second[part]])[:, :, None])[:, :, 0]
            bias = self.bias[nodes]
            change = np.log1p(np.exp(-sides * bias)) - np.log1p(np.exp(-sides * np.clip(bias + pull, -60, 60)))
            gain += float(change.sum(dtype=np.float64))
        return gain

    def learn(self, leaf: np.ndarray, last: np.ndarray, second: np.ndarray, seen: list[np.ndarray], used: list[np.ndarray]) -> None:
        nodes, sides = self.path(leaf)
        context = self.before[last] + self.before[second]
        vectors = self.branches[nodes]
        score = self.bias[nodes] + np.matmul(vectors, context[:, :, None])[:, :, 0]
        error = sides / (1 + np.exp(np.clip(sides * score, -60, 60)))
        pull = np.matmul(error[:, None, :], vectors)[:, 0]
        steps = (error[:, :, None] * context[:, None, :]).reshape(-1, DIMENSIONS)
        none = len(self.words)
        rows = np.concatenate([last, second])
        known = (rows != none) & (rows != 2 * none + 1)
        for values, at, change, past, times in (
            (self.branches, nodes.reshape(-1), steps, seen[0], used[0]),
            (self.before, rows[known], np.concatenate([pull, pull])[known], seen[1], used[1]),
        ):
            touched, to = np.unique(at, return_inverse=True)
            sums = np.column_stack([np.bincount(to, change[:, d], len(touched)) for d in range(DIMENSIONS)])
            past[touched] += (sums**2).mean(axis=1)
            times[touched] += np.bincount(to, minlength=len(touched))
            values[touched] += 0.3 * sums / np.sqrt(past[touched])[:, None]


def train(docs: DataFrame, model: WordTrees, located) -> WordTrees:
    """``model`` after one pass over all of ``docs``; ``located`` gives a text's tokens and their trees."""
    split = len(model.branches)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [np.full(len(v), 1e-2) for v in (model.branches, model.before)]
        used = [np.zeros(len(v)) for v in (model.branches, model.before)]
        for batch in batches:
            found = [model.places(*located(text)) for text in batch["text"]]
            leaf, last, second = (np.concatenate(part) for part in zip(*found))
            for start in range(0, len(leaf), BATCH):
                part = slice(start, start + BATCH)
                model.learn(leaf[part], last[part], second[part], seen, used)
        times = np.concatenate(used)
        sums = np.column_stack([np.concatenate([model.branches, model.before]) * times[:, None], times]).astype(np.float32)
        blocks = [n for n in range(0, len(sums), BLOCK) if times[n : n + BLOCK].any()]
        yield pd.DataFrame({"block": blocks, "sums": [sums[n : n + BLOCK].tobytes() for n in blocks]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(one, np.float32).astype(np.float64) for one in sorted(rows["sums"]))
        return rows.head(1).assign(sums=[sums.astype(np.float32).tobytes()])

    parts = docs.select("text").mapInPandas(learn, "block long, sums binary")
    parts = parts.withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_ADDED))
    parts = parts.groupBy("block", "tasks").applyInPandas(add, "block long, sums binary, tasks long").drop("tasks")
    vectors = np.concatenate([model.branches, model.before])
    for row in parts.groupBy("block").applyInPandas(add, "block long, sums binary").toLocalIterator():
        sums = np.frombuffer(row["sums"], np.float32).reshape(-1, DIMENSIONS + 1)
        block = vectors[row["block"] : row["block"] + BLOCK]
        used = sums[:, -1] > 0
        block[used] = sums[used, :-1] / sums[used, -1:]
    model.branches, model.before = vectors[:split], vectors[split:]
    return model
