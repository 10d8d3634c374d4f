"""Judge page addresses by written rules and by rules mined from addresses they already decide.

A written rule names a host with its subdomains and the start of a path; the longest that fits
decides. The addresses decided this way are the labelled examples: FP-growth finds combinations
of host and path words that mostly go with one verdict, and those of enough support and
confidence judge the other addresses. They are matched through an index that holds each rule
under its rarest word. Where several mined rules fit, the one of highest confidence decides,
then support, then the shorter, then allowing. An address that no rule fits is allowed.

NULL addresses and those without '://' have an empty host and path, and are allowed. Equal addresses are
one example each, so copies do not make a rule. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import lower_ascii, row_key, stored

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9
RULES = "items array<string>, verdict string, confidence double, support double, rarest string"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and paths that begin as the rule's does."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


WRITTEN_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def url_host() -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path() -> Column:
    return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_verdict(rules: tuple[UrlRule, ...]) -> Column:
    """rule and verdict of the longest written rule that fits host and path; NULL where none does."""
    decided = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda one: (len(one.text), one.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        decided = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(decided)
    return decided


def url_words() -> Column:
    """The different words of host and path; host words are marked, and the host's end counts as one too."""
    host = F.transform(F.split(F.col("host"), r"[^0-9a-z\x{80}-\x{10FFFF}]+"), lambda word: F.concat(F.lit("host:"), word))
    path = F.transform(F.split(lower_ascii(F.col("path")), r"[^0-9a-z\x{80}-\x{10FFFF}]+"), lambda word: F.concat(F.lit("path:"), word))
    return F.array_distinct(F.filter(F.concat(host, path), lambda word: ~word.isin("host:", "path:")))


def merged_words(examples: DataFrame) -> DataFrame:
    """(word, item): words found in exactly the same examples share one item.

    Without this, one long address that many others repeat would give a combination for each subset of its words.
    """
    places = examples.select(F.explode("words").alias("word"), F.xxhash64("words").cast("decimal(38,0)").alias("place"))
    held = places.groupBy("word").agg(F.count("*").alias("n"), F.sum("place").alias("places"))
    same = held.groupBy("n", "places").agg(F.min("word").alias("item"))
    return held.join(same, ["n", "places"]).select("word", "item", "n")


def mine_rules(examples: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(items, verdict, confidence, support, rarest item) of the word combinations that go with a verdict.

    ``examples`` has distinct ``words`` arrays and their ``verdict``.
    """
    rows = examples.select(F.explode("words").alias("word"), row_key("words", "verdict").alias("key"), "verdict")
    least = F.lit(min_support) * examples.count()
    items = merged_words(examples).where(F.col("n") >= least)
    baskets = rows.join(items, "word").groupBy("key", "verdict").agg(F.collect_set("item").alias("items"))
    baskets = stored(baskets.select(F.array_append("items", F.concat(F.lit("verdict:"), "verdict")).alias("items")), "baskets")
    if baskets.isEmpty():
        return examples.sparkSession.createDataFrame([], RULES)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
    verdict = F.substring(F.col("consequent")[0], 9, 99)
    rules = rules.select(F.col("antecedent").alias("items"), verdict.alias("verdict"), "confidence", "support")
    rarest = rules.select("items", "verdict", F.explode("items").alias("item")).join(items.where("word = item"), "item")
    rarest = rarest.groupBy("items", "verdict").agg(F.min_by("item", F.struct("n", "item")).alias("rarest"))
    rules = stored(rules.join(rarest, ["items", "verdict"]), "url-rules")
    # A rule that always comes with a better one never decides.
    best = best_rules(rules.select(F.struct("items", "verdict").alias("key"), F.col("items").alias("words")), rules)
    useful = best.where((F.col("rule.items") == F.col("key.items")) & (F.col("rule.verdict") == F.col("key.verdict")))
    return rules.join(useful.select("key.items", "key.verdict"), ["items", "verdict"])


def best_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(key, rule): the rule that decides each set of words, for the sets that contain a rule's."""
    order = F.struct("confidence", "support", (-F.size("items")).alias("brevity"), (F.col("verdict") == ALLOW).alias("allows"), "items", "verdict")
    index = rules.select(F.col("rarest").alias("word"), order.alias("rule"))
    hits = sets.select("key", "words", F.explode("words").alias("word")).join(index, "word")
    whole = hits.where(F.size(F.array_except("rule.items", "words")) == 0)
    return whole.groupBy("key").agg(F.max("rule").alias("rule"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = WRITTEN_RULES) -> DataFrame:
    """page_id, host, path, rule (the written one that decided, else NULL) and verdict of every page."""
    rows = pages.select("page_id", "url").withColumns({"host": url_host(), "path": url_path()})
    rows = rows.withColumn("written", written_verdict(rules)).withColumn("words", url_words())
    rows = stored(rows.select(row_key("page_id", "url").alias("key"), "page_id", "host", "path", "written", "words"), "split-urls")
    examples = rows.where("written IS NOT NULL AND size(words) > 0").select("words", "written.verdict").distinct()
    examples = stored(examples, "url-examples")
    mined = stored(mine_rules(examples), "useful-url-rules")
    verdicts = best_rules(rows.where("written IS NULL").select("key", "words"), mined).select("key", F.col("rule.verdict").alias("mined"))
    return rows.join(verdicts, "key", "left").select(
        "page_id",
        "host",
        "path",
        F.col("written.rule").alias("rule"),
        F.coalesce("written.verdict", "mined", F.lit(ALLOW)).alias("verdict"),
    )
