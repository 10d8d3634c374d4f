"""Page addresses: written rules on odd addresses, and mined rules on addresses that they leave open."""

from starmart.llm import url_rules

SCHEMA = "page_id long, url string, host string, verdict string, words string"


def judged(spark, urls):
    pages = spark.createDataFrame([(n, url, "x", None, "") for n, url in enumerate(urls)], SCHEMA)
    rows = sorted(url_rules.judge_urls(pages).collect())
    return [tuple(row)[1:] for row in rows]


def test_the_longest_written_rule_decides(spark):
    cases = [
        ("http://a.example.NET/en/1?x=/de/#y", ("a.example.net", "/en/1", "example.net/en/", "allow")),
        ("https://example.net/fr/1", ("example.net", "/fr/1", "net/", "block")),
        ("https://myexample.com/de/1", ("myexample.com", "/de/1", None)),
        ("https://www.example.com/de/", ("www.example.com", "/de/", "example.com/de/", "block")),
        ("x://wiki.ORG/fr/A://b", ("wiki.org", "/fr/A://b", "org/fr/", "allow")),
        ("http://example.net", ("example.net", "", None)),
        ("http://example.net?/en/", ("example.net", "", None)),
        ("example.net/en/", ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ]
    for found, (url, wanted) in zip(judged(spark, [url for url, _ in cases]), cases):
        assert found[: len(wanted)] == wanted, url


def test_addresses_without_a_rule_follow_the_words_they_share_with_decided_ones(spark):
    decided = [f"http://h{n}.example.net/{'en' if n % 2 else 'shop'}/{n}" for n in range(200)]
    found = judged(spark, decided + ["http://other.edu/en/5", "http://other.edu/shop/5", "http://other.edu/new/5"] + decided[:1] * 50)
    assert [row[2:] for row in found[200:203]] == [(None, "allow"), (None, "block"), (None, "allow")]
    assert len(found) == 253


def test_one_long_address_in_many_copies_is_mined_quickly(spark):
    long = "http://example.com/de/" + "/".join(f"part{n}" for n in range(300))
    found = judged(spark, [f"{long}/{n}" for n in range(60)] + ["http://example.com/fr/x", "http://other.edu/"])
    assert [row[2:] for row in found[-2:]] == [(None, "block"), (None, "allow")]


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x", "", "", "")] * 3 + [(None, None, None, None, None)] * 2, SCHEMA)
    assert url_rules.judge_urls(pages).count() == 5
    assert url_rules.judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []
