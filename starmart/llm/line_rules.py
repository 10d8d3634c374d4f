"""Quality rules: text statistics and lines that many documents of one host repeat.

A line is boilerplate when many documents of its host hold it *between different
neighbours*. Boilerplate may have several lines, so the neighbours are the nearest
lines outside the repeated run. Lines of copied documents keep their neighbours, so
copies stay for deduplication to handle. Lines are compared lower-cased, with digits as 0 and
white space collapsed. A document that loses most of its words with its
boilerplate lines is rejected.

NULL text counts as empty, NULL hosts form one host, equal rows get equal results,
and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import SPACE, let, row_key, split_words, stored, total, whole_text

HAS_WORD = r"[^\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``."""

    def covered(pairs: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        places = F.filter(
            F.transform(
                pairs,
                lambda pair, i: F.when(
                    F.get(pairs, i - 1)["hash"].eqNullSafe(pair["hash"])
                    | F.get(pairs, i + 1)["hash"].eqNullSafe(pair["hash"]),
                    pair["at"],
                ),
            ),
            lambda at: at.isNotNull(),
        )
        return let(
            F.sort_array(places),
            lambda at: total(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))),
        )

    def windows(all_words: Column) -> Column:
        starts = F.slice(all_words, 1, F.greatest(F.size(all_words) - 2, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2)))

    return let(
        let(words, windows),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), covered)
        ),
    )


def text_statistics(text: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    counts = let(
        split_words(text),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), repeated_window_words(words).alias("repeated")),
    )
    return {
        "counts": counts,
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
    }


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), SPACE, " "), "[0-9]", "0")))


def document_lines(docs: DataFrame) -> DataFrame:
    """Per row its key, host and lines with a word, in order: hash and number of words."""
    lines = F.transform(
        F.filter(F.split(whole_text(), "\n"), lambda line: line.rlike(HAS_WORD)),
        lambda line: F.struct(line_hash(line).alias("line"), F.size(split_words(line)).alias("words")),
    )
    return docs.select(
        row_key("doc_id", "source", "text").alias("key"), F.xxhash64("source").alias("host"), lines.alias("lines")
    )


def repeated_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """(host, line, varied) of lines in at least ``min_documents`` documents of their host.

    ``varied`` lines have other lines next to them in at least every second document.
    """
    per_line = F.array_distinct(
        F.transform(
            "lines",
            lambda x, i: F.struct(
                x["line"].alias("line"),
                F.xxhash64(F.get("lines", i - 1)["line"], F.get("lines", i + 1)["line"]).alias("between"),
            ),
        )
    )
    # A line repeated inside one document counts once: its first place stands for it.
    once = F.filter(
        let(F.sort_array(per_line), lambda x: F.transform(x, lambda p, i: F.when(~F.get(x, i - 1)["line"].eqNullSafe(p["line"]), p))),
        lambda p: p.isNotNull(),
    )
    return (
        documents.select("host", F.explode(once).alias("at"))
        .groupBy("host", "at.line", "at.between")
        .agg(F.count("*").alias("n"))
        .groupBy("host", "line")
        .agg(F.sum("n").alias("documents"), F.count("*").alias("surroundings"))
        .where(F.col("documents") >= min_documents)
        .select("host", "line", (2 * F.col("surroundings") >= F.col("documents")).alias("varied"))
    )


def surroundings(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """(host, line, n): between how many different pairs of lines the runs of repeated lines with ``line`` stand.

    Documents that consist mostly of repeated lines are likely copies with small changes, so they do not count.
    """

    def runs(places: Column) -> Column:
        first = F.filter(places, lambda p, i: ~F.get(places, i - 1).eqNullSafe(p - 1))
        last = F.filter(places, lambda p, i: ~F.get(places, i + 1).eqNullSafe(p + 1))
        return F.zip_with(
            first,
            last,
            lambda a, b: F.struct(
                F.xxhash64(F.get("lines", a - 1)["line"], F.get("lines", b + 1)["line"]).alias("between"),
                F.slice("lines", a + 1, b - a + 1)["line"].alias("run"),
            ),
        )

    places = (
        documents.select("key", "host", F.posexplode("lines").alias("place", "at"))
        .select("key", "host", "place", "at.line")
        .join(repeated, ["host", "line"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    words = total(F.transform("places", lambda p: F.get("lines", p)["words"]))
    return (
        documents.join(places, "key")
        .where(2 * words <= total(F.col("lines")["words"]))
        .select("host", F.explode(let(F.col("places"), runs)).alias("at"))
        .select("host", "at.between", F.explode("at.run").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
    )


def boilerplate_lines(documents: DataFrame, min_documents: int = 20) -> DataFrame:
    """(host, line) of the repeated lines that stand between different neighbours."""
    repeated = stored(repeated_lines(documents, min_documents), "repeated-lines")
    return (
        repeated.join(surroundings(documents, repeated), ["host", "line"], "left")
        .where(F.col("varied") | (F.col("n") >= min_documents))
        .select("host", "line")
    )


def apply_rules(
    docs: DataFrame, max_lost_share: float = 0.8, carry: list[str] | None = None, **limits: float
) -> DataFrame:
    """Each row as ``doc`` with its statistics, boilerplate line hashes and verdict ``kept``.

    ``carry`` names the columns that ``doc`` keeps; all of them by default.
    """
    documents = stored(document_lines(docs), "document-lines")
    lost = (
        documents.select("key", "host", F.explode("lines").alias("at"))
        .select("key", "host", "at.*")
        .join(stored(boilerplate_lines(documents, **limits), "boilerplate-lines"), ["host", "line"])
        .groupBy("key")
        .agg(F.sum("words").alias("lost_words"), F.collect_set("line").alias("lost_lines"), F.count("*").alias("n_lost_lines"))
    )
    key = docs.select(row_key("doc_id", "source", "text").alias("key"))
    measured = docs.select(
        row_key("doc_id", "source", "text").alias("key"),
        F.struct(*(carry or ["*"])).alias("doc"),
        *[column.alias(name) for name, column in text_statistics(whole_text()).items()],
    )
    n_words, repeated = F.col("counts.n_words"), F.col("counts.repeated")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    # Equal rows share a key, so their lost words were added up once per copy.
    depleted = F.coalesce(F.col("lost_words") > max_lost_share * n_words * F.col("copies"), F.lit(False))
    copies = key.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    lost = lost.join(copies, "key", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    lost = stored(lost, "lost-lines")
    return measured.join(lost, "key", "left").select(
        "doc",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        F.coalesce("lost_lines", F.array().cast("array<long>")).alias("lost_lines"),
    )


def clean_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """The kept documents, in their own columns, without their boilerplate lines."""
    judged = apply_rules(docs, **limits).where("kept")
    lines = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("lost_lines", line_hash(line)))
    text = F.when(F.size("lost_lines") == 0, F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    return judged.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
