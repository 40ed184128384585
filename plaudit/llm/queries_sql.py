"""What DuckDB can state of the corpus queries' results. The tests compare the two."""

from plaudit.llm.queries import BLOCKED_DOMAINS, URL_RULES

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = rf"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
domains AS (SELECT unnest({list(BLOCKED_DOMAINS)}) AS domain),
addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(string_split(host, '@')[-1], '\.?(:[0-9]*)?$', '') AS bare_host
    FROM pages
),
fitting AS (
    SELECT page_id, host, path,
        arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
        arg_max(verdict, length(rule_host || rule_path)) AS ruled,
        arg_max(domain, length(domain)) AS blocked_domain
    FROM addresses
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    LEFT JOIN domains ON ends_with('.' || bare_host, '.' || domain)
    GROUP BY ALL
)
SELECT page_id, host, path, rule,
    coalesce(ruled, CASE WHEN blocked_domain IS NULL THEN 'allow' ELSE 'block' END) AS verdict, blocked_domain
FROM fitting
"""

BASE_QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM numbered WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY doc_id),
lines AS (
    SELECT *, list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS filled
    FROM texts
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(filled) - len(list_distinct(filled)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lines LEFT JOIN covered USING (doc_id)
"""
