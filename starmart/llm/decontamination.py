"""Find benchmark passages in documents, also when their numbers, names or units were changed.

Words are canonicalised: numbers, names (capitalised inside a sentence) and units
become typed placeholders. Windows of canonical words are joined by hash. A match
counts when its slots are consistent: one benchmark value always stands for one
document value inside the window.

NULL texts have no window. An item no longer than a window is searched as a whole. Equal
rows get equal results; an empty benchmark matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import let, row_key, split_words, stored, whole_text

WINDOW = 10
MIN_LITERALS = 5
MIN_PASSAGE = 3
UNITS = (
    "mm cm m km mg g kg ml l s h min mph kmh inch inches foot feet mile miles pound pounds ounce ounces "
    "second seconds minute minutes hour hours day days week weeks year years dollar dollars euro euros percent"
).split()


def canonical_words(text: Column) -> Column:
    """Per word: ``form`` (canonical) and ``value`` (the slot's own text, NULL for literal words)."""

    def forms(words: Column) -> Column:
        def one(word: Column, i: Column) -> Column:
            # Checked last: few words start with a capital.
            inside = (i > 0) & ~F.coalesce(F.get(words, i - 1), F.lit(".")).rlike(r"[.!?:]\W*$")

            def named(bare: Column) -> Column:
                form = (
                    F.when(bare.rlike(r"^\p{N}[\p{N}.,]*$"), "<number>")
                    .when(bare.isin(UNITS), "<unit>")
                    .when(word.rlike(r"^[^\p{L}]*\p{Lu}\p{Ll}") & inside, "<name>")
                    .otherwise(bare)
                )
                return F.struct(form.alias("form"), bare.alias("value"))

            return let(F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")), named)

        return F.filter(F.transform(words, one), lambda w: w["value"] != "")

    return let(split_words(text), forms)


def windows(words: Column, size: int | Column, whole: bool = False) -> Column:
    """Hash and slot values of every window of ``size`` words.

    Windows with few literal words are hashed with their slot values, so only equal ones match. ``whole`` windows
    stand for whole items: their first word is read as the start of a sentence, whatever stands before it.
    """

    def window(at: Column) -> Column:
        def described(part: Column) -> Column:
            return let(
                F.filter(part, lambda w: w["form"].startswith("<")),
                lambda slots: F.when(
                    F.size(part) - F.size(slots) >= MIN_LITERALS,
                    F.struct(F.xxhash64(part["form"]).alias("window"), slots["value"].alias("slots")),
                ).otherwise(
                    F.struct(
                        F.xxhash64(F.lit("values"), part["value"]).alias("window"),
                        F.array().cast("array<string>").alias("slots"),
                    )
                ),
            )

        def opened(part: Column) -> Column:
            def first(w: Column, i: Column) -> Column:
                named = (i == 0) & (w["form"] == "<name>")
                return F.struct(F.when(named, w["value"]).otherwise(w["form"]).alias("form"), w["value"].alias("value"))

            return F.transform(part, first)

        part = F.slice(words, at, size)
        return let(opened(part) if whole else part, described)

    size = F.lit(size) if isinstance(size, int) else size
    # One or two words are no passage: they match only a text that has no others.
    fits = (size > 0) & (F.size(words) >= size) & ((size >= MIN_PASSAGE) | (F.size(words) == size))
    starts = F.when(fits, F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, window)


def consistent(ours: Column, theirs: Column) -> Column:
    """Each benchmark value maps to one document value."""
    pairs = F.array_distinct(F.arrays_zip(theirs.alias("theirs"), ours.alias("ours")))
    return F.size(pairs) == F.size(F.array_distinct(theirs))


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document row content and item: key, doc_id, item_id, matched windows."""
    def item_windows(words: Column) -> Column:
        at = F.when(F.size(words) > size, windows(words, size)).otherwise(windows(words, F.size(words), whole=True))
        return F.struct(F.size(words).alias("n_words"), at.alias("at"))

    items = stored(
        benchmark.select("item_id", let(canonical_words(whole_text()), item_windows).alias("item"))
        .select("item_id", "item.n_words", F.explode("item.at").alias("at"))
        .select("item_id", "n_words", "at.window", F.col("at.slots").alias("item_slots"))
        .distinct(),
        "benchmark-windows",
    )
    # At most ``size`` lengths.
    short = [row["n_words"] for row in items.where(F.col("n_words") <= size).select("n_words").distinct().collect()]

    def document_windows(words: Column) -> Column:
        return F.concat(windows(words, size), *[windows(words, n, whole=True) for n in sorted(short)])

    held = docs.select(
        row_key("doc_id", "text").alias("key"),
        "doc_id",
        F.explode(let(canonical_words(whole_text()), document_windows)).alias("at"),
    ).select("key", "doc_id", "at.window", "at.slots")
    return (
        held.join(items, "window")
        .where(consistent(F.col("slots"), F.col("item_slots")))
        .groupBy("key", "doc_id", "item_id")
        .agg(F.countDistinct("window").alias("n_windows"))
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, the items found in it and the number of matching windows; clean documents are absent."""
    return (
        find_leaks(docs, benchmark)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.sum("n_windows").alias("n_windows"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, in their own columns."""
    leaks = stored(find_leaks(docs, benchmark).select("key").distinct(), "leaking-documents")
    keyed = docs.select(row_key("doc_id", "text").alias("key"), F.struct("*").alias("doc"))
    return keyed.join(leaks, "key", "left_anti").select("doc.*")
