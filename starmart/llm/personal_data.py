"""Find personal data and secrets by fixed formats and by contexts learned from what the formats find.

Emails, IP addresses, card numbers and phone numbers found by format are seeds, and so
are identifiers assigned to the name of a secret, like a token or a password. The two words
before a seed form a lexical pattern. Patterns and the identifier-like tokens that follow
them form a graph; scores pass from instances to patterns and back for a few rounds.
Patterns that end with a high score mark further identifiers that no format covers.

NULL text is empty and has no spans. Positions count code points, the end is exclusive.
Equal rows get equal results. Very long texts are read whole, in time that grows with their
length. Of words before an identifier that are longer than PATTERN_CHARS together, the last
PATTERN_CHARS characters are the pattern.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import let, row_key, stored, total, whole_text

FORMAT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAT_KINDS, "secret")
SECRET = KINDS.index("secret")
# Possessive repeats match the same text as greedy ones here, without backtracking or deep recursion.
# A local part that has no @ behind it fails from each of its characters, so only its first is tried.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# One long word with a digit, or a short one and the groups behind it, joined by single spaces or brackets.
# Groups have a digit or, like the bank in an account number, a few capitals before one; addresses are no groups.
IDENTIFIER = (
    r"(?<![0-9A-Za-z])(?:(?=[A-Za-z]*+[0-9])[0-9A-Za-z._@-]{6,}+"
    r"|\(?(?=[A-Za-z]{0,4}+[0-9])[0-9A-Za-z-]{1,5}+(?![0-9A-Za-z._@-])"
    r"(?:(?:\)\x20?|\x20?\(|\x20)(?=[A-Za-z]*+[0-9]|[A-Z]{1,4}+\x20[0-9])[0-9A-Za-z-]++(?![._@][0-9A-Za-z]))++)"
)
MIN_IDENTIFIER = 6
# What stands before the value of a secret. It is at most ASSIGNMENT_CHARS long.
ASSIGNMENT = (
    r"(?i)(?:token|secret|password|passwd|pwd|passphrase|(?:api|access|private|secret)[_ -]?key)"
    r"[\"']?\s{0,4}(?::|:?=)>?\s{0,4}[\"']?$"
)
ASSIGNMENT_CHARS = 30
PATTERN_CHARS = 1000
# Read backwards: the quote or bracket before the identifier, then two words.
WORDS_BEFORE = rf"^(?s)(?:\S?\s*+\S++\s++\S++|.{{{PATTERN_CHARS}}})"
SPANS = "array<struct<start:int,kind:int,end:int,value:string,context:string>>"
CHUNK = 256
ROUNDS = 3


def luhn(digits: Column) -> Column:
    def value(digit: Column, i: Column) -> Column:
        number = digit.cast("int")
        return F.when(i % 2 == 0, number).otherwise(F.when(number > 4, 2 * number - 9).otherwise(2 * number))

    return total(F.transform(F.split(F.reverse(digits), ""), value)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(short, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def running(items: Column, start: Column, after: Callable[[Column, Column], Column], spans: Callable[[Column, Column], Column]) -> Column:
    """The spans that each item gives, from a state that the items before it have changed.

    Arrays are copied when they grow, so spans are gathered in chunks: the time grows with the number of items.
    """
    none = F.array().cast(SPANS)

    def add(done: Column, item: Column) -> Column:
        found = F.concat(done["spans"], spans(done["state"], item)).cast(SPANS)
        return F.struct(after(done["state"], item).alias("state"), found.alias("spans"))

    def all_chunks(items: Column) -> Column:
        def add_chunk(done: Column, first: Column) -> Column:
            def joined(chunk: Column) -> Column:
                chunks = F.concat(done["chunks"], F.array(chunk["spans"])).cast(f"array<{SPANS}>")
                return F.struct(chunk["state"].alias("state"), chunks.alias("chunks"))

            begin = F.struct(done["state"].alias("state"), none.alias("spans"))
            return let(F.aggregate(F.slice(items, first, CHUNK), begin, add), joined)

        empty = F.struct(start.alias("state"), F.array().cast(f"array<{SPANS}>").alias("chunks"))
        firsts = F.sequence(F.lit(1), F.size(items), F.lit(CHUNK))
        return F.aggregate(firsts, empty, add_chunk, lambda done: F.flatten(done["chunks"]))

    return let(items, lambda items: F.when(F.size(items) == 0, none).otherwise(all_chunks(items)))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Every match with its place and the words before it, from the matches and the text between them."""

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

        def after(state: Column, step: Column) -> Column:
            end = state["at"] + F.char_length(step["gap"]) + F.char_length(step["value"])
            before = last_words(F.concat(state["before"], step["gap"], step["value"]))
            return F.struct(end.alias("at"), before.alias("before"))

        def span(state: Column, step: Column) -> Column:
            start = state["at"] + F.char_length(step["gap"])

            def described(before: Column) -> Column:
                of_kind = F.lit(kind)
                if kind < 0:
                    of_kind = F.when(F.substring(before, -ASSIGNMENT_CHARS, ASSIGNMENT_CHARS).rlike(ASSIGNMENT), F.lit(SECRET)).otherwise(of_kind)
                return F.struct(
                    start.alias("start"),
                    of_kind.alias("kind"),
                    (start + F.char_length(step["value"])).alias("end"),
                    step["value"].alias("value"),
                    context(before).alias("context"),
                )

            return F.array(let(F.concat(state["before"], step["gap"]), described))

        return running(steps, F.struct(F.lit(0).alias("at"), F.lit("").alias("before")), after, span)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda x: F.when(F.size(x) == 0, F.array().cast(SPANS)).otherwise(place(x)))


def last_words(text: Column, pattern: str = r"^\s*+(?:\S++\s*+){1,3}") -> Column:
    """What a pattern that reads backwards matches at the end of a text."""
    return F.reverse(F.regexp_extract(F.reverse(F.substring(text, -PATTERN_CHARS, PATTERN_CHARS)), pattern, 0))


def context(before: Column) -> Column:
    """The last two words of a text, lower-cased, digits as 0; empty if there are fewer."""
    words = last_words(before, WORDS_BEFORE)
    return F.regexp_replace(F.lower(words), "[0-9]", "0")


def format_spans(text: Column) -> Column:
    """Valid matches of all formats, by start, then kind."""
    return F.sort_array(F.concat(*[_valid(matches(text, FORMATS[kind], n), kind) for n, kind in enumerate(FORMAT_KINDS)]))


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: is_valid(kind, span["value"]))


def apart(free: Column, base: Column) -> Column:
    """The spans of ``free`` that overlap none of ``base``: first those that no earlier one reaches, then no later one."""

    def in_base(span: Column) -> Column:
        return span["value"].isNull()

    # Spans of the base are marked by a NULL value here; at the same start they come first.
    marked = F.transform(base, lambda b: b.withField("value", F.lit(None).cast("string")).withField("kind", F.lit(-2)))
    forwards = running(
        F.sort_array(F.concat(free, marked).cast(SPANS)),
        F.lit(0),
        lambda reach, span: F.when(in_base(span), F.greatest(reach, span["end"])).otherwise(reach),
        lambda reach, span: F.when(in_base(span) | (span["start"] >= reach), F.array(span)).otherwise(F.array()).cast(SPANS),
    )
    backwards = running(
        F.reverse(forwards),
        F.lit(2**31 - 1),
        lambda reach, span: F.when(in_base(span), F.least(reach, span["start"])).otherwise(reach),
        lambda reach, span: F.when(~in_base(span) & (span["end"] <= reach), F.array(span)).otherwise(F.array()).cast(SPANS),
    )
    return F.when((F.size(free) == 0) | (F.size(base) == 0), free).otherwise(backwards)


def occurrences(docs: DataFrame) -> DataFrame:
    """Per row: key, doc_id, base (spans by format) and free (other identifiers; kind -1 unless they are secrets)."""

    def located(text: Column) -> Column:
        identifiers = F.filter(
            matches(text, IDENTIFIER, -1),
            lambda span: F.char_length(F.regexp_replace(span["value"], r"[\x20()]", "")) >= MIN_IDENTIFIER,
        )
        return let(
            format_spans(text),
            lambda base: F.struct(base.alias("base"), let(identifiers, lambda free: apart(free, base)).alias("free")),
        )

    found = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", let(whole_text(), located).alias("found"))
    return found.select("key", "doc_id", "found.base", "found.free")


def trusted_patterns(seen: DataFrame, min_seeds: int = 3, min_score: float = 0.5) -> DataFrame:
    """(context, kind) pairs whose instances are mostly known or supported by other good patterns.

    An instance of a format scores 1 for its kind, and a secret does wherever else it stands. Any other
    starts at 0 and takes the mean score of the patterns it follows; a pattern scores the mean of its
    distinct instances.
    """
    edges = seen.where("context != ''").groupBy("context", F.xxhash64("value").alias("instance")).agg(F.max("kind").alias("seed"))
    secrets = seen.where(F.col("kind") == SECRET).select(F.xxhash64("value").alias("instance"), F.col("kind").alias("known")).distinct()
    edges = edges.join(secrets, "instance", "left").withColumn("seed", F.greatest("seed", "known")).drop("known")
    kinds = edges.where("seed >= 0").groupBy("context", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
    graph = edges.join(kinds.where(F.col("seeds") >= min_seeds), "context")
    graph = stored(graph.withColumn("score", (F.col("seed") == F.col("kind")).cast("double")), "pattern-graph")
    patterns = graph.groupBy("context", "kind").agg(F.avg("score").alias("pattern_score"))
    for _ in range(ROUNDS - 1):
        support = (
            graph.select("context", "kind", "instance")
            .join(patterns, ["context", "kind"])
            .groupBy("instance", "kind")
            .agg(F.avg("pattern_score").alias("support"))
        )
        scored = graph.join(support, ["instance", "kind"])
        patterns = scored.groupBy("context", "kind").agg(F.avg(F.greatest("score", "support")).alias("pattern_score"))
    best = F.max_by("kind", F.struct("pattern_score", -F.col("kind")))
    return patterns.where(F.col("pattern_score") >= min_score).groupBy("context").agg(best.alias("new_kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base (spans by format) and spans (with secrets and what was found by context) of every row."""
    found = stored(occurrences(docs), "personal-data")
    some = found.where((F.size("base") > 0) | (F.size("free") > 0))
    seen = some.select("key", F.explode(F.concat("base", "free")).alias("span")).select("key", "span", "span.*")
    new = (
        seen.where("kind = -1")
        .join(stored(trusted_patterns(seen), "patterns"), "context")
        .select("key", F.col("span").withField("kind", F.col("new_kind")).alias("span"))
        .groupBy("key")
        .agg(F.collect_set("span").alias("new"))
    )
    secrets = F.filter("free", lambda span: span["kind"] == SECRET)
    return found.join(stored(new, "new-spans"), "key", "left").select(
        "doc_id",
        "base",
        F.sort_array(F.concat("base", secrets, F.coalesce("new", F.array()).cast(SPANS))).alias("spans"),
    )


def personal_data_report(found: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def joined(spans: str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    def count(number: int, spans: str = "base") -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == number)).cast("long")

    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{kind}") for n, kind in enumerate(FORMAT_KINDS)],
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        count(SECRET, "spans").alias("n_secret"),
    )
