"""Allow or block pages by URL, evaluating the filter lists during the scan to avoid a join.

A URL can match only a few entries: those consisting of a suffix of its host and a prefix of its path.
These candidate keys, across all pages, form the universe of a Bloom filter cascade that encodes the lists.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    from_json,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from plaudit.llm.bloom_cascade import BloomCascade, CascadeTooLarge
from plaudit.plans.limits import MAX_BROADCAST_BYTES
from plaudit.plans.lineage import checkpoint
from plaudit.plans.lookup import ArrayLookup

# A lookup key is tag + host + path. All tags must have the same length.
_ALLOW = "allow"
_BLOCK = "block"
_DOMAIN = "avoid"
_TAG_LENGTH = len(_ALLOW)


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and blocked_domain for each (page_id, url) row.

    A rule (host, path, verdict) matches its host and all subdomains when its path, which is empty or
    starts with a slash, is a prefix of the page's path. The longest rule takes precedence, with ties
    broken by the longer host and then in favour of ``block``. If no rule matches, a page is blocked when
    its host is a ``domain`` in ``blocked_domains`` or a subdomain of one, ignoring any user name, port or
    trailing dot. Otherwise it is allowed.

    A null or malformed URL has an empty host and path and is allowed. Duplicate pages each produce a
    row. Entries without a host and rules with a verdict other than allow or block are ignored.
    """
    entries = checkpoint(_entries(rules, blocked_domains))
    entry_keys = entries.select(concat("tag", "host", "path").alias("key"))
    urls = pages.select(
        "page_id", host(col("url")).alias("host"), path(col("url")).alias("path")
    )
    urls_with_hits = _with_hits(
        urls.withColumn("keys", _candidate_keys(entries)), entry_keys
    )

    rule = _longest(F.filter("hits", lambda key: ~key.startswith(_DOMAIN)))
    domain = _longest(F.filter("hits", lambda key: key.startswith(_DOMAIN)))
    verdict = coalesce(
        left(rule, lit(_TAG_LENGTH)), when(domain.isNull(), _ALLOW).otherwise(_BLOCK)
    )
    decision_cols = (
        _strip_tag(rule).alias("rule"),
        verdict.alias("verdict"),
        _strip_tag(domain).alias("blocked_domain"),
    )
    return urls_with_hits.select("page_id", "host", "path", *decision_cols)


def _entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    valid_rules = rules.filter(col("verdict").isin(_ALLOW, _BLOCK))
    entries = valid_rules.select("verdict", "host", coalesce("path", lit("")))
    entries = entries.union(
        blocked_domains.select(lit(_DOMAIN), "domain", lit(""))
    ).toDF("tag", "host", "path")
    return (
        entries.filter(col("host") != "")
        .withColumn("host", _lower_ascii(col("host")))
        .distinct()
    )


def _candidate_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup keys, one per distinct entry shape (tag, host label count, path length)."""
    n_labels = regexp_count("host", lit(r"\.")) + 1
    shape = struct(
        "tag", n_labels.alias("n_labels"), length("path").alias("path_length")
    )
    shapes_json = entries.agg(to_json(collect_set(shape))).first()[0]
    bare_host = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")

    def build_key(shape: Column) -> Column:
        hostname = when(shape["tag"] == _DOMAIN, bare_host).otherwise(col("host"))
        host_suffix = call_function(
            "substring_index", hostname, lit("."), -shape["n_labels"]
        )
        return concat(shape["tag"], host_suffix, left("path", shape["path_length"]))

    return transform(
        from_json(
            lit(shapes_json),
            "array<struct<tag: string, n_labels: int, path_length: int>>",
        ),
        build_key,
    )


def _with_hits(urls: DataFrame, entry_keys: DataFrame) -> DataFrame:
    """Add ``hits``, the ``keys`` found in ``entry_keys``. Fall back to a join if the cascade is too large to broadcast."""
    universe = urls.select(explode_outer("keys").alias("key"))
    try:
        cascade = BloomCascade.build(
            entry_keys, universe, MAX_BROADCAST_BYTES.of(entry_keys.sparkSession)
        )
    except CascadeTooLarge:
        joined = ArrayLookup(
            entry_keys.select("key", col("key").alias("value"))
        ).look_up(urls, col("keys"), "hits")
        return joined.withColumn("hits", array_compact("hits"))
    return urls.withColumn("hits", F.filter("keys", lambda key: cascade.contains(key)))


def _longest(keys: Column) -> Column:
    def sort_key(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        )

    return array_max(transform(keys, sort_key))["key"]


def _strip_tag(key: Column) -> Column:
    return substr(key, lit(_TAG_LENGTH + 1))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
