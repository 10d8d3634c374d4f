"""Encode texts as token ids and store them for keyed access.

Documents are sorted by doc_id and packed into shards of bounded size. A shard
is one row: raw ids (little-endian unsigned 32-bit) of its documents back to back,
the documents' places, and a minimal perfect hash of its keys. A lookup hashes the
key twice, reads one slot, and compares the stored fingerprint, so an absent key is
recognised. Most words of a corpus repeat, so each different word is encoded once and its
ids are reused, as long as the tokenizer never joins text across white space.

Shards are written by Spark's Parquet writer, which commits whole tasks only, so lost
executors leave no half-written shard. NULL text is empty: its ids are the end id alone.
Rows that share a key keep their own ids, and the key leads to the first of them.
NULL keys come first and are not indexed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import stored

SHARD_TOKENS = 1_000_000
KEYS_PER_BUCKET = 4
TRIES_AT_ONCE = 1 << 14
TEXTS_AT_ONCE = 256
REMEMBERED = 2_000_000  # characters of words after which a worker process drops those not met since
# A word with the white space before it, and white space at the end.
PIECE = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
# A word with at most one blank before it: a line break around it never changes its ids.
LONE_WORD = re.compile(r" ?[^ \t\r\n]+")
# Characters that count as white space for some regular expressions only, or join with a blank after them.
RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
SHARDS = (
    "first_key long, last_key long, seq int, n_docs long, n_tokens long, payload binary, "
    "keys binary, has_key binary, offsets binary, seeds binary, slots binary, fingerprints binary"
)
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
SHARD_LAYOUT = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (column.split() for column in SHARDS.split(","))])


def mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of integer keys under a seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + (np.asarray(seed, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds per bucket and the slot of each distinct key: n keys fill n slots without a gap.

    Large buckets choose first. All buckets of one size try many seeds at once; each takes its first
    seed that puts its keys on free slots, and those that collide with a bucket before them try again.
    """
    n = len(keys)
    seeds = np.zeros(max(1, -(-n // KEYS_PER_BUCKET)), dtype=np.uint32)
    slots, taken = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
    buckets = (mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets, minlength=len(seeds))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0])[::-1]:
        open_buckets = np.flatnonzero(sizes == size)
        members = order[starts[open_buckets][:, None] + np.arange(size)]
        seed = 1
        while len(open_buckets):
            tries = np.arange(seed, seed + max(1, TRIES_AT_ONCE // members.size))
            at = (mixed(keys[members][:, None, :], tries[None, :, None]) % np.uint64(n)).astype(np.int64)
            ordered = np.sort(at, axis=2)
            free = ~taken[at].any(axis=2) & (ordered[:, :, 1:] != ordered[:, :, :-1]).all(axis=2)
            choice = free.argmax(axis=1)
            chosen = at[np.arange(len(at)), choice]
            able = np.flatnonzero(free.any(axis=1))
            places, first = np.unique(chosen[able], return_index=True)
            owner = np.zeros(n, dtype=np.int64)
            owner[places] = able[first // size]
            placed = able[(owner[chosen[able]] == able[:, None]).all(axis=1)]
            taken[chosen[placed]] = True
            slots[members[placed]] = chosen[placed]
            seeds[open_buckets[placed]] = tries[choice[placed]]
            rest = np.setdiff1d(np.arange(len(open_buckets)), placed)
            open_buckets, members, seed = open_buckets[rest], members[rest], seed + len(tries)
    return seeds, slots


def find_slots(keys: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    bucket_seeds = seeds[(mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    return (mixed(keys, bucket_seeds) % np.uint64(n_slots)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 2**40) >> np.uint64(32)).astype(np.uint32)


def pack_shard(keys: list, ids: list[bytes], seq: int) -> dict:
    """One shard of documents in key order, from the raw ids of each."""
    has_key = np.array([not pd.isna(key) for key in keys])
    numbers = np.array([0 if pd.isna(key) else int(key) for key in keys], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum([len(one) // 4 for one in ids])]).astype(np.int64)
    known = np.flatnonzero(has_key)
    distinct, first = np.unique(numbers[known], return_index=True)
    seeds, places = perfect_hash(distinct)
    slots, prints = np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=np.uint32)
    slots[places], prints[places] = known[first], fingerprints(distinct)
    return {
        "first_key": int(numbers[0]) if has_key[0] else None,
        "last_key": int(numbers[-1]) if has_key[-1] else None,
        "seq": seq,
        "n_docs": len(keys),
        "n_tokens": int(offsets[-1]),
        "payload": b"".join(ids),
        "keys": numbers.tobytes(),
        "has_key": has_key.tobytes(),
        "offsets": offsets.tobytes(),
        "seeds": seeds.tobytes(),
        "slots": slots.tobytes(),
        "fingerprints": prints.tobytes(),
    }


class Shard:
    """Read access to one packed shard."""

    def __init__(self, row) -> None:
        self.ids = np.frombuffer(row.payload, dtype="<u4")
        self.keys = np.frombuffer(row.keys, dtype=np.int64)
        self.has_key = np.frombuffer(row.has_key, dtype=bool)
        self.offsets = np.frombuffer(row.offsets, dtype=np.int64)
        self.seeds = np.frombuffer(row.seeds, dtype=np.uint32)
        self.slots = np.frombuffer(row.slots, dtype=np.int64)
        self.prints = np.frombuffer(row.fingerprints, dtype=np.uint32)

    def locate(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document in the shard, -1 where absent."""
        if not len(self.slots):
            return np.full(len(keys), -1)
        at = find_slots(keys, self.seeds, len(self.slots))
        return np.where(self.prints[at] == fingerprints(keys), self.slots[at], -1)

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.offsets[place] : self.offsets[place + 1]]


def keeps_words_apart(definition: str) -> bool:
    """True if the tokenizer never joins characters across the beginning of white space."""
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    by_bytes = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    plain = not any(token.get("lstrip") or token.get("rstrip") or re.search(r"\s", token["content"]) for token in parts.get("added_tokens", []))
    return by_bytes and plain and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding")


def raw_ids(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


class Encoder:
    """Encodes texts; remembers the ids of the words met lately.

    Words are kept in two sets of bounded size. When the newer one is full it becomes the older
    one, whose words are dropped next time unless they are met again: frequent words stay.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs a task per core already; threads of the library's own would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = keeps_words_apart(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def encode_new(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces not met before. Most are encoded in one go, as lines of one text."""
        lone = [piece for piece in pieces if self.by_word and LONE_WORD.fullmatch(piece)]
        lines, line_break = self.tokenizer.encode_batch_fast(["".join(piece + "\n" for piece in lone), "\n"], add_special_tokens=False)
        ids = np.array(lines.ids, dtype="<u4")
        ends = np.flatnonzero(ids == line_break.ids[0]) if len(line_break.ids) == 1 else []
        if len(ends) != len(lone):
            lone, ends = [], []
        raw, found, start = ids.tobytes(), {}, 0
        for piece, end in zip(lone, 4 * np.asarray(ends, dtype=np.int64)):
            found[piece] = raw[start:end]
            start = end + 4
        rest = list(pieces - found.keys())
        found.update(zip(rest, (raw_ids(one.ids) for one in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        # Texts with rare white space are encoded whole.
        pieces = [PIECE.findall(text) if self.by_word and not RARE_SPACE.search(text) else [text] for text in texts]
        if self.held > REMEMBERED:
            self.known, self.older, self.held = {}, self.known, 0
        missing = set().union(*pieces) - self.known.keys()
        again = missing & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in again)
        self.known.update(self.encode_new(missing - again))
        self.held += sum(map(len, missing))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in pieces]


@lru_cache(maxsize=1)
def encoder_of_process(definition: str) -> Encoder:
    """One encoder for all tasks that a worker process runs, so that they share what it remembers."""
    return Encoder(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode every text and store the shards; returns them with ``start``, the ids before each shard."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of_process(definition), raw_ids([end_id])
        keys, ids, size, seq = [], [], 0, 0
        for batch in batches:
            # Only the texts encoded together become Python strings; the rest of a batch stays in its buffer.
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE).to_pydict()
                for key, encoded in zip(part["doc_id"], encoder.encode([text or "" for text in part["text"]])):
                    keys.append(key)
                    ids.append(encoded + end)
                    size += len(ids[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield pa.RecordBatch.from_pylist([pack_shard(keys, ids, seq)], SHARD_LAYOUT)
                        keys, ids, size, seq = [], [], 0, seq + 1
        if keys:
            yield pa.RecordBatch.from_pylist([pack_shard(keys, ids, seq)], SHARD_LAYOUT)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("content"))
    # The content splits a key that many rows share over several tasks.
    ordered = rows.repartitionByRange("doc_id", "content").sortWithinPartitions("doc_id", "content")
    tasks = ordered.select("doc_id", "text").mapInArrow(encode, SHARDS).withColumn("task", F.spark_partition_id())
    shards = stored(tasks, "token-shards")
    before = Window.orderBy("task", "seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("task", "seq", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return shards.join(stored(starts, "shard-starts"), ["task", "seq"])


def read_tokens(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every stored document, looked up by its key."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zlib

        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row)
                firsts = shard.locate(shard.keys)
                places = np.arange(len(shard.keys))
                # Rows of one key follow the place that its lookup gives.
                same = np.searchsorted(shard.keys[shard.has_key], shard.keys) + np.count_nonzero(~shard.has_key)
                places = np.where(shard.has_key, firsts + places - same, places)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.Series(shard.keys, dtype="Int64").where(shard.has_key),
                        "start": row.start + shard.offsets[places],
                        "n_tokens": shard.offsets[places + 1] - shard.offsets[places],
                        "ids_crc32": [zlib.crc32(shard.document(place).tobytes()) for place in places],
                    }
                )

    return shards.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
