"""DuckDB SQL equivalents of the character-level cleaning queries."""

_WHITESPACE_CHARS = r"\t-\r\x85\p{Z}"

SENTENCE_COUNT_AND_LENGTH = rf"""
SELECT review_id,
       (len(regexp_extract_all(trimmed, '[.!?][''"’”»)\]]*[{_WHITESPACE_CHARS}]')) + (trimmed <> '')::INT)::INT
           AS number_of_sentences,
       length(review)::INT AS review_length
FROM (SELECT *, regexp_replace(review, '[{_WHITESPACE_CHARS}]+$', '') AS trimmed FROM reviews)
"""

# DuckDB regexes don't support lookahead, so hosts that don't start with "www" are matched with explicit alternatives.
_DOMAIN_LABEL_TAIL = "(?:[a-z0-9-]*[a-z0-9])"
_URL_PATTERN = (
    rf"(?i)(?:(?:https?://)?www\.[a-z0-9]{_DOMAIN_LABEL_TAIL}?"
    rf"|https?://(?:w{{0,2}}[a-vx-z0-9]{_DOMAIN_LABEL_TAIL}?|w{{1,2}}(?:-{_DOMAIN_LABEL_TAIL})?))\.[^{_WHITESPACE_CHARS}]{{2,}}"
)
WITHOUT_URLS = f"SELECT review_id, regexp_replace(review, '{_URL_PATTERN}', '', 'g') AS cleaned FROM reviews"

WITHOUT_REPEATS = r"""
WITH characters AS (
    SELECT review_id, unnest(string_split(review, '')) AS c, generate_subscripts(string_split(review, ''), 1) AS place
    FROM reviews
), runs AS (
    SELECT review_id, c, min(place) AS place, count(*) AS n
    FROM (SELECT *, place - row_number() OVER (PARTITION BY review_id, c ORDER BY place) AS run FROM characters)
    GROUP BY review_id, c, run
)
SELECT review_id, string_agg(
    repeat(c, CASE WHEN n >= 3 AND regexp_matches(c, '[\p{L}\p{N}_]') THEN 1 ELSE n END), '' ORDER BY place) AS cleaned
FROM reviews LEFT JOIN runs USING (review_id)
GROUP BY review_id
"""

STRIPPED = f"SELECT review_id, regexp_replace(review, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS cleaned FROM reviews"

WITHOUT_DIGITS = r"SELECT review_id, regexp_replace(review, '\p{Nd}', '', 'g') AS cleaned FROM reviews"

TRANSLITERATED = r"""
WITH pieces AS (
    SELECT review_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS place
    FROM (SELECT review_id, regexp_extract_all(review, '[\x00-\x7F]+|[^\x00-\x7F]|^$') AS cut FROM reviews)
), spelled AS (
    SELECT review_id, place, CASE WHEN unicode(piece) < 128 THEN piece ELSE coalesce(plain, '') END AS piece
    FROM pieces LEFT JOIN replacements ON written = piece AND kind = 'character'
)
SELECT review_id, string_agg(piece, '' ORDER BY place) AS cleaned
FROM reviews LEFT JOIN spelled USING (review_id)
GROUP BY review_id
"""

EXPANDED_CONTRACTIONS = """
WITH pieces AS (
    SELECT review_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS place
    FROM (
        SELECT review_id, regexp_extract_all(review, '[A-Za-z]+(?:[''’][A-Za-z]+)*|[^A-Za-z]+|^$') AS cut
        FROM reviews)
), expanded AS (
    SELECT review_id, place,
           CASE WHEN plain IS NULL THEN piece
                WHEN piece = upper(piece) THEN upper(plain)
                WHEN piece[1] = upper(piece[1]) THEN upper(plain[1]) || plain[2:]
                ELSE plain END AS piece
    FROM pieces LEFT JOIN replacements ON written = lower(replace(piece, '’', '''')) AND kind = 'contraction'
)
SELECT review_id, string_agg(piece, '' ORDER BY place) AS cleaned
FROM reviews LEFT JOIN expanded USING (review_id)
GROUP BY review_id
"""
