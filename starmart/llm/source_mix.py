"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight; within its
source, documents are taken in key order until the source's word budget is met.
Whole passes over a source come before the part chosen by keys. Keys derive from
the content, so reruns agree.

Key order is summed in slices of the key range, cut at measured quantiles, so one large
source spreads evenly over many tasks, however its weights are distributed. NULL text has size 0, NULL sources form the last source, equal rows
draw equal keys, and empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import let, row_key, split_words, stored, whole_text

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
SLICE_ROWS = 2000
QUANTILES = 100


def letter_share(text: Column) -> Column:
    """A quality weight in (0, 1]: the share of letters and spaces, at least 0.05."""
    length = F.char_length(text)
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.when(length == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.05), letters / length))


def key_cuts() -> Column:
    """The quantiles of a source's keys, from the least to the greatest."""
    return F.percentile_approx("key", [n / QUANTILES for n in range(QUANTILES + 1)])


def slice_of_key() -> Column:
    """Numbers slices in key order. Between two quantiles, keys are taken as evenly spread."""

    def share_before(part: Column) -> Column:
        low, high = F.get("cuts", part), F.get("cuts", part + 1)
        inside = F.coalesce((F.col("key") - low) / F.nullif(high - low, F.lit(0.0)), F.lit(1.0))
        return (part + F.greatest(F.lit(0.0), F.least(inside, F.lit(1.0)))) / QUANTILES

    reached = F.size(F.filter("cuts", lambda cut: cut <= F.col("key"))) - 1
    part = F.greatest(F.lit(0), F.least(reached, F.lit(QUANTILES - 1)))
    return F.floor(let(part, share_before) * F.col("source_rows") / SLICE_ROWS)


def source_targets(sized: DataFrame) -> DataFrame:
    """Word targets per source: shares by weight, none above its limit, the excess shared again.

    Sources fill in order of limit / weight, so one running sum finds those that stop at their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"), key_cuts().alias("cuts"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    everything = Window.partitionBy()
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weighted = (
        sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), place))
        .withColumn("limit", (MAX_PASSES * F.col("source_size")).cast("double"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("budget", TOTAL_SHARE * F.sum("source_size").over(everything))
        .withColumn("left_words", F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("left_words") >= F.col("fill") * F.col("left_weight"))
    )
    open_words = F.first("budget").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return weighted.withColumn("open_words", open_words).withColumn("open_weight", open_weight).select(
        F.col("source").alias("of_source"),
        "source_size",
        "source_rows",
        "cuts",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("open_words") / F.col("open_weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame, seed: int = 17, carry: list[str] | None = None, quality: Column | None = None
) -> DataFrame:
    """Each row as ``doc`` with size, source_size, target and taken (words the mix takes of it).

    ``carry`` names the columns that ``doc`` keeps; all of them by default. ``quality`` is the weight
    of a document, above 0, such as a classifier's score; the share of letters in its text by default.
    """
    text = whole_text()
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) + 0.5) / float(2**52)
    sized = docs.select(
        F.struct(*(carry or ["*"])).alias("doc"),
        "source",
        F.size(split_words(text)).cast("long").alias("size"),
        (-F.log(draw) / (letter_share(text) if quality is None else quality)).alias("key"),
        F.xxhash64("text").alias("content"),
    )
    # Stored, so that the three steps below measure each text once.
    sized = stored(sized, "sized-documents")
    targets = stored(source_targets(sized.select("source", "size", "key")), "source-targets")
    keyed = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("slice", slice_of_key())
        .drop("of_source", "cuts")
    )
    return _take(keyed)


def _take(keyed: DataFrame) -> DataFrame:
    slim = keyed.select("source", "slice", "size")
    earlier = Window.partitionBy("of_source").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slim.groupBy(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"))
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .drop("words")
    )
    starts = stored(starts, "slice-starts")
    inside = Window.partitionBy("source", "slice").orderBy("key", "content").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") == 0, F.lit(0)).otherwise(F.floor(F.col("target") / F.col("source_size")))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    # The document at the border is taken when more than half of it fits.
    chosen = F.col("start") + F.col("ahead") + F.col("size") / 2 < rest
    return (
        keyed.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("passes", passes.cast("long"))
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            (F.col("size") * (F.col("passes") + F.when(chosen, 1).otherwise(0))).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a document taken twice is there twice.

    Rows are chosen by their keys, so no copy of the texts is stored on the way. Equal rows share a key and
    what the mix takes of them all.
    """
    keyed = docs.withColumn("__row", row_key(*docs.columns))
    passes = F.when(F.col("taken") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("long")
    chosen = mix_sources(keyed, seed, carry=["__row"]).groupBy("doc.__row").agg(F.sum(passes).alias("passes"), F.count("*").alias("copies"))
    copy = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    times = F.floor(F.col("passes") / F.col("copies")) + F.when(copy <= F.col("passes") % F.col("copies"), 1).otherwise(0)
    taken = keyed.join(stored(chosen.where("passes > 0"), "chosen-rows"), "__row").withColumn("times", times.cast("int"))
    return taken.where("times > 0").select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("times"))).alias("__pass")).drop("__pass")
