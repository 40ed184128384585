"""DuckDB reference SQL for the token-level cleaning queries."""

_TOKENS_CTE = """
tokens AS (
    SELECT review_id, unnest(words) AS token, (generate_subscripts(words, 1) - 1)::INT AS token_no
    FROM (SELECT review_id, regexp_extract_all(review, '[A-Za-z]+') AS words FROM reviews)
)"""
_IS_STOP_WORD = (
    "lower(token) IN (SELECT word FROM stop_words WHERE word NOT IN ('no', 'not'))"
)


def _build_per_review_query(ctes: str, count_alias: str | None = None) -> str:
    """Build SQL that aggregates the final CTE, ``outcome(review_id, token_no, token, counted)``, per review."""
    count_expr = f", CASE WHEN review IS NOT NULL THEN count(*) FILTER (counted)::INT END AS {count_alias}"
    return f"""
WITH RECURSIVE {_TOKENS_CTE}, {ctes}
SELECT review_id,
       CASE WHEN review IS NOT NULL THEN coalesce(string_agg(token, ' ' ORDER BY token_no), '') END AS tokens
       {count_expr if count_alias else ""}
FROM reviews LEFT JOIN outcome USING (review_id)
GROUP BY review_id, review
"""


WORDS = _build_per_review_query(
    "outcome AS (SELECT *, true AS counted FROM tokens)", "n_tokens"
)

LOWER_CASE_WORDS = _build_per_review_query(
    "outcome AS (SELECT review_id, token_no, lower(token) AS token FROM tokens)"
)

WITHOUT_SHORT_WORDS = _build_per_review_query(
    "outcome AS (SELECT * FROM tokens WHERE length(token) > 1)"
)

WITHOUT_STOP_WORDS = _build_per_review_query(
    f"""outcome AS (
    SELECT review_id, token_no, counted, CASE WHEN NOT counted THEN token END AS token
    FROM (SELECT *, {_IS_STOP_WORD} AS counted FROM tokens)
)""",
    "n_removed",
)

_MATCHES_CTES = """
longest AS (
    SELECT review_id, token_no, max(len(name)) AS n, arg_max(entity, len(name)) AS entity,
           row_number() OVER (PARTITION BY review_id ORDER BY token_no) AS turn
    FROM tokens
    JOIN (SELECT entity, string_split(entity, ' ') AS name FROM gazetteer) ON token = name[1]
    JOIN (SELECT review_id, regexp_extract_all(review, '[A-Za-z]+') AS words FROM reviews) USING (review_id)
    WHERE words[token_no + 1 : token_no + len(name)] = name
    GROUP BY review_id, token_no
), walk AS (
    SELECT review_id, turn, token_no, entity, true AS taken, token_no + n AS free_from FROM longest WHERE turn = 1
    UNION ALL
    SELECT l.review_id, l.turn, l.token_no, l.entity, l.token_no >= free_from,
           CASE WHEN l.token_no >= free_from THEN l.token_no + n ELSE free_from END
    FROM walk JOIN longest l ON l.review_id = walk.review_id AND l.turn = walk.turn + 1
), matches AS (SELECT review_id, token_no, entity FROM walk WHERE taken)"""

GAZETTEER_MENTIONS = (
    f"WITH RECURSIVE {_TOKENS_CTE}, {_MATCHES_CTES} SELECT * FROM matches"
)

WITHOUT_ENTITIES = _build_per_review_query(
    f"""{_MATCHES_CTES}, outcome AS (
    SELECT t.review_id, token_no, name IS NOT NULL AS counted, CASE WHEN name IS NULL THEN token END AS token
    FROM tokens t
    LEFT JOIN (SELECT DISTINCT review_id, unnest(string_split(entity, ' ')) AS name FROM matches) m
        ON m.review_id = t.review_id AND name = token
)""",
    "n_removed",
)

CAPITALIZED_RUNS = f"""
WITH {_TOKENS_CTE}, kept AS (
    SELECT review_id, token, row_number() OVER (PARTITION BY review_id ORDER BY token_no) - 1 AS place
    FROM tokens WHERE NOT {_IS_STOP_WORD}
), capitals AS (
    SELECT *, place - row_number() OVER (PARTITION BY review_id ORDER BY place) AS run
    FROM kept WHERE token[1] BETWEEN 'A' AND 'Z'
)
SELECT review_id, min(place)::INT AS token_no, string_agg(token, ' ' ORDER BY place) AS entity
FROM capitals GROUP BY review_id, run HAVING count(*) > 1
"""

ENTITY_SENTIMENT = """
SELECT entity, count(*) AS n_mentions, count(DISTINCT review_id) AS n_reviews,
       count(DISTINCT review_id) FILTER (sentiment = 1) AS n_positive,
       count(DISTINCT review_id) FILTER (sentiment = 0) AS n_negative,
       n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM (SELECT review_id, sentiment, unnest(ne) AS entity FROM prepared_reviews)
WHERE entity IS NOT NULL
GROUP BY entity
"""

# One edit changes at most two bits of a word's letter bitmask, which cheaply prunes most candidate pairs.
_LETTER_BITMASK = "list_aggregate(list_transform(string_split(word, ''), lambda c: 1 << (ascii(c) - 97)), 'bit_or')"
_CORRECTIONS_CTES = f"""
unknown_words AS (
    SELECT word, count(*) AS n_occurrences, {_LETTER_BITMASK} AS letters
    FROM (SELECT lower(token) AS word FROM tokens) ANTI JOIN lexicon USING (word)
    GROUP BY word
), known_words AS (
    SELECT word AS correction, freq, {_LETTER_BITMASK} AS letters, length(word) + unnest(range(-2, 3)) AS reach
    FROM lexicon WHERE regexp_full_match(word, '[a-z]+')
), near AS (
    SELECT word, correction, freq,
           CASE WHEN bit_count(xor(u.letters, k.letters)) <= 4 THEN damerau_levenshtein(word, correction)::INT END
               AS distance
    FROM unknown_words u JOIN known_words k ON length(word) = reach
), corrections AS (
    SELECT word, correction, distance FROM near WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, freq DESC, correction) = 1
)"""

SPELLING_CORRECTIONS = f"""
WITH {_TOKENS_CTE}, {_CORRECTIONS_CTES}
SELECT word, n_occurrences, correction, distance FROM unknown_words LEFT JOIN corrections USING (word)
"""

CORRECTED_WORDS = _build_per_review_query(
    f"""{_CORRECTIONS_CTES}, outcome AS (
    SELECT review_id, token_no, coalesce(correction, token) AS token, correction IS NOT NULL AS counted
    FROM tokens LEFT JOIN corrections ON word = lower(token)
)""",
    "n_corrected",
)

LEMMAS = _build_per_review_query(
    """
endings(ending, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
           ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
), irregular AS (
    SELECT unnest(irregular_forms) AS word, lemma AS form FROM noun_lemmas
), forms AS (
    SELECT DISTINCT lower(token) AS word, lower(token) AS form, 0 AS n_changes FROM tokens
    UNION ALL
    SELECT word, left(form, length(form) - length(ending)) || singular, n_changes + 1
    FROM forms JOIN endings ON ends_with(form, ending)
    WHERE word NOT IN (SELECT word FROM irregular WHERE word IS NOT NULL)
), lemmas AS (
    SELECT word, lemma
    FROM (SELECT * FROM forms UNION ALL SELECT word, form, 1 FROM irregular) JOIN noun_lemmas ON lemma = form
    QUALIFY row_number() OVER (
        PARTITION BY word ORDER BY greatest(n_changes, 1), length(lemma), lemma <> word, lemma) = 1
), outcome AS (
    SELECT review_id, token_no, coalesce(lemma, lower(token)) AS token, lemma <> word AS counted
    FROM tokens LEFT JOIN lemmas ON word = lower(token)
)""",
    "n_changed",
)
