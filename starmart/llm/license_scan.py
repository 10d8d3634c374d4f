"""Find licence texts by exact set-similarity search against templates.

A text is cut into overlapping blocks of words, longer ones for long templates. A template is found in a block
that holds at least the stated share of its distinct words. Words are ordered by
how often the whole corpus uses them, rarest first, which gives the usual exact
filters: a match must share a word of both prefixes (rare words), the block must
be long enough, and the places of the first shared word must leave enough words.

The templates are a short list held by the caller, so the search needs no shuffle
except to count their words. NULL and empty texts have no words and no match;
equal rows get equal results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import let, lower_ascii, split_words, whole_text

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = "array<struct<label:string,at:int>>"
FOUND = "array<struct<label:string,share:double>>"
MIN_STRIDE = 32  # a passage of up to 33 words lies whole inside one block of 64


class Template(NamedTuple):
    label: str
    text: str
    share: float = 0.8  # of its distinct words
    phrase: bool = False  # the words must also stand one after the other


TEMPLATES = (
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
    Template("lgpl", "gnu lesser general public license", 1.0),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
)


def words_of(text: Column) -> Column:
    return split_words(lower_ascii(text), NOT_WORD)


def rare_first(docs: DataFrame, templates: tuple[Template, ...]) -> list[str]:
    """The words of the templates, the rarest in ``docs`` first."""
    vocabulary = sorted({word for template in templates for word in template.text.split()})
    used = docs.select(F.explode(F.filter(words_of(whole_text()), lambda w: w.isin(vocabulary))).alias("word"))
    counts = {row["word"]: row["count"] for row in used.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """doc_id, n_words, phrases (label, at, length), found (label, share) of every row."""
    order = rare_first(docs, templates)
    sets = [sorted({order.index(word) for word in template.text.split()}) for template in templates]
    needs = [math.ceil(template.share * len(ranks)) for template, ranks in zip(templates, sets)]
    prefixes = [ranks[: len(ranks) - need + 1] for ranks, need in zip(sets, needs)]
    rare = sorted({order[rank] for prefix in prefixes for rank in prefix})
    ranked = F.array(*[F.lit(word) for word in order])

    # Half as many words again leave room for words added to a passage.
    strides = [max(MIN_STRIDE, 3 * len(template.text.split()) // 2) for template in templates]

    def block(words: Column, start: Column, stride: int) -> Column:
        known = F.filter(F.slice(words, start + 1, 2 * stride), lambda w: w.isin(order))
        ranks = F.sort_array(F.array_distinct(F.transform(known, lambda w: F.array_position(ranked, w).cast("int") - 1)))
        return F.struct(start.alias("start"), ranks.alias("ranks"))

    def overlap(ranks: Column, number: int) -> Column:
        """Shared words if the block passes every filter and reaches the template's need, else NULL."""
        own = F.array(*[F.lit(rank) for rank in sets[number]])
        need, size = needs[number], F.size(ranks)
        prefix = F.slice(ranks, 1, F.greatest(size - need + 1, F.lit(0)))
        shared = F.array_min(F.array_intersect(prefix, F.array(*[F.lit(rank) for rank in prefixes[number]])))
        places = F.least(len(sets[number]) - F.array_position(own, shared), size - F.array_position(ranks, shared))
        both = F.size(F.array_intersect(ranks, own))
        return F.when((size >= need) & shared.isNotNull() & (places + 1 >= need) & (both >= need), both)

    def phrase_places(words: Column, blocks: Column, number: int) -> Column:
        parts = templates[number].text.split()
        starts = F.flatten(
            F.transform(
                F.filter(blocks, lambda b: overlap(b["ranks"], number).isNotNull()),
                lambda b: F.sequence(b["start"], b["start"] + strides[number] - 1),
            )
        )
        exact = F.filter(starts, lambda at: F.slice(words, at + 1, len(parts)) == F.array(*[F.lit(p) for p in parts]))
        return F.transform(exact, lambda at: F.struct(F.lit(templates[number].label).alias("label"), at.alias("at")))

    def passages(blocks: Column, number: int) -> Column:
        shared = F.filter(F.transform(blocks, lambda b: overlap(b["ranks"], number)), lambda n: n.isNotNull())
        label, size = F.lit(templates[number].label), len(sets[number])
        return F.transform(shared, lambda n: F.struct(label.alias("label"), (n / size).alias("share")))

    def hits(words: Column, blocks: Column, stride: int) -> Column:
        phrases = [phrase_places(words, blocks, n) for n, t in enumerate(templates) if t.phrase and strides[n] == stride]
        found = [passages(blocks, n) for n, t in enumerate(templates) if not t.phrase and strides[n] == stride]
        return F.struct(
            F.concat(F.array().cast(PHRASES), *phrases).alias("phrases"), F.concat(F.array().cast(FOUND), *found).alias("found")
        )

    def search(words: Column, stride: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(stride))
        blocks = F.filter(
            starts, lambda start: F.exists(F.slice(words, start + 1, 2 * stride), lambda w: w.isin(rare))
        )
        return let(F.transform(blocks, lambda start: block(words, start, stride)), lambda found: hits(words, found, stride))

    def scan(words: Column) -> Column:
        matched = F.when(
            F.exists(words, lambda w: w.isin(rare)),
            let(
                F.array(*[search(words, stride) for stride in sorted(set(strides))]),
                lambda parts: F.struct(
                    F.flatten(parts["phrases"]).alias("phrases"), F.flatten(parts["found"]).alias("found")
                ),
            ),
        )
        return F.struct(F.size(words).cast("long").alias("n_words"), matched.alias("hits"))

    return docs.select("doc_id", let(words_of(whole_text()), scan).alias("scan")).select(
        "doc_id", "scan.n_words", "scan.hits.phrases", "scan.hits.found"
    )


def license_report(scanned: DataFrame) -> DataFrame:
    """Counts, places and labels per row of ``scan_licenses``."""
    phrases = F.coalesce("phrases", F.array().cast(PHRASES))
    found = F.coalesce("found", F.array().cast(FOUND))
    named = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["at"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["at"])).cast("long").alias("last_word"),
        named(phrases["label"]).alias("base_labels"),
        named(F.concat(phrases["label"], found["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(found["share"]), F.lit(0.0))).alias("score"),
    )
