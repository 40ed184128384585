"""Lemmatise nouns by joining candidate forms against a table of lemmas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    map_entries,
    regexp_extract,
    reverse,
    sequence,
    struct,
    transform,
    when,
)

from plaudit.functions.arrays import constant
from plaudit.functions.tokens import lowercase_tokens
from plaudit.operators.words import apply_rewrites, add_rewrites

# Maps English plural suffixes to their singular replacements.
SUFFIX_RULES = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


class Lemmatizer:
    """Looks up lemmas in a ``(lemma, irregular_forms)`` table of nouns."""

    def __init__(self, nouns: DataFrame):
        self._nouns = nouns
        self._longest = nouns.agg(F.max(length("lemma"))).first()[0] or 0

    def lemmas(self, words: DataFrame, column: str = "word") -> DataFrame:
        """Add the ``lemma`` of ``column`` to a DataFrame of distinct rows.

        Candidates are the word itself plus, for an irregular form, the lemmas that list it. For any other
        word, suffix rules are applied repeatedly until one yields a lemma. The shortest lemma is chosen,
        with ties going to the word itself and then alphabetical order. Words with no lemma are unchanged.
        """
        word, form = col(column), col("form")
        irregular_df = self._nouns.select(
            explode("irregular_forms").alias(column), col("lemma").alias("_listed")
        )
        derived_forms = when(
            col("_listed").isNull(), self._changes_of_ending(word)
        ).otherwise(array(_build_candidate(lit(0), col("_listed"))))
        candidates_df = words.join(irregular_df, column, "left").select(
            *words.columns,
            inline(concat(array(_build_candidate(lit(0), word)), derived_forms)),
        )
        lemmas_df = self._nouns.select(
            col("lemma").alias("form"), lit(True).alias("_is_lemma")
        )
        sort_key = struct(
            "depth", length(form).alias("length"), (form != word).alias("differs"), form
        )
        best_match_df = (
            candidates_df.join(lemmas_df, "form", "left")
            .groupBy(*words.columns)
            .agg(F.min(when(col("_is_lemma"), sort_key)).alias("best"))
        )
        return best_match_df.select(
            *words.columns, coalesce("best.form", word).alias("lemma")
        )

    def lemmatize(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Lowercase the array column ``tokens_col``, lemmatise its nouns and add ``n_changed``."""
        df = add_rewrites(df, tokens_col, self.lemmas, "lemma")
        lemmatized = apply_rewrites(lowercase_tokens(col(tokens_col)), col("rewrites"))
        n_changed = array_size(array_compact("rewrites"))
        return df.withColumns({tokens_col: lemmatized, "n_changed": n_changed}).drop(
            "rewrites"
        )

    def _changes_of_ending(self, word: Column) -> Column:
        """Return the forms reachable by repeatedly applying suffix rules, with ``depth`` increasing on each step.

        Only the 's' and 'ses' rules produce a form that can match another rule, and both just truncate the word.
        Repeating them therefore strips trailing 's' and 'se', and the depth is the number of characters stripped.
        """
        max_depth = length(regexp_extract(reverse(word), r"\As(?:e?s)*+", 0))
        excess_length = length(word) - self._longest - max(map(len, SUFFIX_RULES))
        depths = sequence(least(greatest(excess_length, lit(0)), max_depth), max_depth)
        rules = map_entries(constant(SUFFIX_RULES, "map<string,string>"))

        def build_candidates_at(depth: Column) -> Column:
            stem = left(word, length(word) - depth)

            def apply_rule(rule: Column) -> Column:
                root = left(stem, length(stem) - length(rule["key"]))
                return _build_candidate(depth, concat(root, rule["value"]))

            return transform(
                F.filter(rules, lambda rule: stem.endswith(rule["key"])), apply_rule
            )

        return flatten(transform(depths, build_candidates_at))


def _build_candidate(depth: Column, form: Column) -> Column:
    return struct(depth.alias("depth"), form.alias("form"))
