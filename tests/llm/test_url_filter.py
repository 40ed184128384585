"""Check the Bloom cascade against exact membership, and verdicts against a linear rule scan. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from plaudit.llm import queries, queries_sql, url_filter
from plaudit.llm.bloom_cascade import BloomCascade
from plaudit.plans.limits import MAX_BROADCAST_BYTES, MAX_INLINE_ENTRIES
from plaudit.sources.tables import create_local_df
from tests.support.tables import assert_same_rows, run_sql, to_tuples

RULES = [
    *queries.URL_RULES,
    ("a.b", "/c/d", "allow"),
    ("x.a.b", "/c", "block"),
    ("B", "", "allow"),
    ("b", "", "block"),
]
INVALID_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("com", "/", None),
    ("com", "/", "maybe"),
]
DOMAINS = ["spam.example.com", "x.spam.example.com", "example.org"]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://a.net?x=/",
        "HTTP://WWW.Example.NET/en/A#/de/",
    ),
    *(
        "http://planet/",
        "http://example.net/EN/",
        "x?u=http://a.net/b://c",
        "http://É.net/\n",
        "http://a..net/",
    ),
    *(
        "http://user@spam.example.com.:80/",
        "http://notspam.example.com/",
        "http://" + "a." * 50_000 + "org/fr/",
    ),
]


def reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )
    path_matches = [
        (suffix.lower(), prefix, verdict)
        for suffix, prefix, verdict in RULES
        if path.startswith(prefix)
    ]
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in path_matches
        if f".{host}".endswith(f".{suffix}")
    ]
    bare_host = host.split("@")[-1].split(":")[0].removesuffix(".")
    domain = max(
        (name for name in DOMAINS if f".{bare_host}".endswith(f".{name}")),
        key=len,
        default=None,
    )
    *_, verdict, rule = max(
        matching_rules, default=("block" if domain else "allow", None)
    )
    return host, path, rule, verdict, domain


def run_url_filter(
    spark, pages, rules=(*RULES, *RULES[:1], *INVALID_RULES), domains=(*DOMAINS, None)
):
    pages = create_local_df(spark, pages, "page_id bigint, url string")
    return url_filter.evaluate_urls(
        pages.withColumns(
            {name: lit(1) for name in ("host", "path", "keys", "hits", "verdict")}
        ),
        create_local_df(spark, rules, "host string, path string, verdict string"),
        create_local_df(spark, zip(domains), "domain string"),
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    keys_df = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(
        keys_df.filter("id % 20 = 0"), keys_df.filter("id < 50000"), max_bytes=8_000
    )
    key = col("key")
    known_keys_df = keys_df.filter("id < 50000 OR id % 20 = 0")
    assert (
        len(cascade.levels) > 2
        and known_keys_df.filter(cascade.levels[0].might_contain(key)).count() > 3_100
    )
    assert_same_rows(
        known_keys_df.filter(cascade.contains(key)).select("id"),
        zip(range(0, 60_000, 20)),
    )


@pytest.mark.parametrize(
    "options",
    [{}, {MAX_BROADCAST_BYTES.key: 4, MAX_INLINE_ENTRIES.key: 0}],
    ids=["cascade", "too large"],
)
def test_longest_matching_rule_determines_verdict(spark, set_options, options):
    set_options(options)
    rng = random.Random(1)
    hosts = [
        "net",
        "example.net",
        "example.com",
        "spam.example.com",
        "example.org",
        "a.b",
        "b",
    ]
    paths = ["", "/", "/en", "/en/", "/de/1", "/fr/?q", "/c", "/c/d/e"]
    random_urls = (
        rng.choice(["", "x.", "y"]) + rng.choice(hosts) + rng.choice(paths)
        for _ in range(600)
    )
    pages = [
        *enumerate([*EDGE_CASE_URLS, *(f"https://{url}" for url in random_urls)]),
        (None, "a://b"),
        (None, "a://b"),
    ]
    assert_same_rows(
        run_url_filter(spark, pages),
        [(page_id, *reference_verdict(url)) for page_id, url in pages],
    )


def test_empty_inputs(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert to_tuples(run_url_filter(spark, [(1, "http://a.net/")], [], [])) == [
        (1, "a.net", "/", None, "allow", None)
    ]


def test_sample_pages_match_sql_without_joins_shuffles_or_udfs(
    spark, larger_data_dir, capsys
):
    verdicts_df = queries.bloom_url_filter(spark, larger_data_dir)
    verdicts_df.explain()
    assert not re.search("Join|Exchange|Python|Arrow|html", capsys.readouterr().out)
    assert_same_rows(
        verdicts_df, to_tuples(run_sql(larger_data_dir, queries_sql.URL_VERDICTS))
    )
