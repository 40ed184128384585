"""Remove boilerplate lines using log-parser-style template mining.

Lines are routed through a fixed-depth parse tree, as in Drain (He et al., 2017): first by token count,
then by their leading tokens. Numbers and addresses are masked beforehand. Within a leaf, the remaining
tokens are grouped into a few fields, and lines that differ in only some fields match a template with
wildcards in those positions. Drain merges a leaf's lines one at a time, so its templates depend on input order.
Here all templates are counted by aggregation, so no leaf is collected and the result is order-independent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_get,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plaudit.functions.arrays import bind_once
from plaudit.llm.batches import Columns, map_texts
from plaudit.llm.tables import (
    KEY,
    KEY_SCHEMA,
    join_on_row_key,
    with_row_key,
    row_key,
    sanitized_text,
)
from plaudit.llm.words import (
    Words,
    lengths_to_offsets,
    owners,
    places,
    mix64,
    segment_sums,
)
from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable

# Tokens treated as variables in any position: those containing a digit, email addresses and URLs.
_MASKED_TOKEN_PATTERN = r"[0-9@]|://|^www\."
_LINES_SCHEMA = f"{KEY_SCHEMA}, text_hash bigint, line_no int, leaf bigint, line bigint, fields array<bigint>"


@dataclass(frozen=True)
class TemplateSettings:
    """A template is boilerplate if at least ``min_documents`` distinct texts contain a matching line.

    The first ``depth`` tokens select the leaf. Each remaining token is a field; in longer lines, the remaining
    tokens are split evenly into ``max_fields`` fields. Wildcards are limited to ``max_wildcards`` fields and to
    less than half of the line. At least ``min_constant`` tokens must be constant, which prevents short prose
    sentences from matching.
    """

    min_documents: int = 5
    depth: int = 2
    max_fields: int = 8
    max_wildcards: int = 3
    min_constant: int = 4

    def n_wildcards(self, n_fields: int) -> int:
        n_parts = self.depth + n_fields
        return max(
            0,
            min(
                self.max_wildcards,
                n_fields,
                (n_parts - 1) // 2,
                n_parts - self.min_constant,
            ),
        )


def drop_template_lines(
    documents: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that match a frequent template from ``text``, and count them in ``n_lines_dropped``.

    Identical texts, such as duplicate rows, count as one document and are cleaned the same way; removing them is
    left to document deduplication. Repeated matches within one text count once. With ``keep_first``, a template's
    lines are kept in the text with the smallest doc_id. All rows and columns are returned, and only ``text`` and
    ``n_lines_dropped`` are overwritten. Lines are split on line feeds. Blank lines and null or empty texts are
    left unchanged.
    """
    texts = documents.select(
        *row_key(), xxhash64("text").alias("text_hash"), sanitized_text()
    )
    lines = store(
        map_texts(texts, partial(_parse_lines, settings=settings), _LINES_SCHEMA),
        "lines",
    )
    lines_to_drop = _find_boilerplate_lines(lines, settings).join(lines)
    if keep_first:
        lines_to_drop = lines_to_drop.filter(col("text_hash") != col("first.text_hash"))
    joined = join_on_row_key(
        with_row_key(documents),
        lines_to_drop.groupBy(KEY).agg(collect_set("line_no").alias("dropped")),
        "left",
    )

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), array_size(text_lines) - 1), "dropped"
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(text_lines, line_no)),
            "\n",
        )

    text = col("document.text")
    text = when(isnull("dropped"), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
    cleaned = col("document").withField("text", text)
    cleaned = cleaned.withField(
        "n_lines_dropped", coalesce(array_size("dropped"), lit(0))
    )
    return joined.select(cleaned.alias("document")).select("document.*")


def _find_boilerplate_lines(
    lines: DataFrame, settings: TemplateSettings
) -> LookupTable:
    """Return each distinct line that matches a frequent template, with the first text containing such a template.

    A template can only be frequent if its leaf and all of its constant fields are. Counting those first
    prunes nearly all prose before any templates are enumerated.
    """

    def find_frequent_keys(df: DataFrame, key: str, count_expr: Column) -> LookupTable:
        flagged = df.groupBy(key).agg(
            (count_expr >= settings.min_documents).alias(f"{key}_recurs")
        )
        return LookupTable.store(flagged.filter(f"{key}_recurs"), key)

    lines = find_frequent_keys(lines, "leaf", count("*")).join(lines)
    lines = find_frequent_keys(lines, "line", count_distinct("text_hash")).join(
        lines, "left"
    )
    distinct_lines = lines.groupBy("leaf", "line", "fields", "line_recurs").agg(
        collect_set(when(isnull("line_recurs"), col("text_hash"))).alias("few_texts"),
        F.min(struct("row_id", "text_hash")).alias("first"),
    )
    distinct_lines = store(distinct_lines, "distinct-lines")

    capped_doc_count = (
        when(col("line_recurs"), settings.min_documents)
        .otherwise(array_size("few_texts"))
        .alias("uses")
    )
    line_fields = distinct_lines.select(
        "line", capped_doc_count, posexplode("fields").alias("place", "field")
    )
    frequent_fields = find_frequent_keys(line_fields, "field", F.sum("uses")).join(
        line_fields
    )
    frequent_fields = frequent_fields.groupBy("line").agg(
        expr("bit_or(shiftleft(1, place))").alias("constants")
    )
    candidates = distinct_lines.join(frequent_fields, "line", "left").fillna(
        0, "constants"
    )
    matches = candidates.select(
        "line", "line_recurs", "few_texts", "first", explode(_template_hashes(settings))
    )
    matches = store(matches.withColumnRenamed("col", "template"), "fits")

    support = when(bool_or("line_recurs"), settings.min_documents).otherwise(
        count_distinct("text_hash")
    )
    templates = matches.withColumn("text_hash", explode_outer("few_texts")).groupBy(
        "template"
    )
    templates = templates.agg(support.alias("support"), F.min("first").alias("first"))
    templates = LookupTable.store(
        templates.filter(col("support") >= settings.min_documents), "template"
    )
    boilerplate_lines = (
        templates.join(matches.select("line", "template"))
        .groupBy("line")
        .agg(F.min("first").alias("first"))
    )
    return LookupTable.store(boilerplate_lines, "line")


def _template_hashes(settings: TemplateSettings) -> Column:
    """Return the hashes of a line's most general templates whose constant fields are all in the ``constants`` bitmask."""
    masks_by_field_count = [
        [
            sum(1 << pos for pos in positions)
            for positions in combinations(range(n), n - settings.n_wildcards(n))
        ]
        for n in range(settings.max_fields + 1)
    ]
    line_masks = get(
        from_json(lit(str(masks_by_field_count)), "array<array<int>>"),
        array_size("fields"),
    )
    valid_masks = F.filter(
        line_masks, lambda mask: mask.bitwiseAND(col("constants")) == mask
    )

    def hash_template(mask: Column) -> Column:
        return xxhash64(
            "leaf", F.filter("fields", lambda _, pos: bit_get(mask, pos) == 1)
        )

    return transform(valid_masks, hash_template)


def _parse_lines(chunk: pa.RecordBatch, settings: TemplateSettings) -> Columns:
    """Compute each line's leaf, field and full-line hashes. A line with only maskable tokens is left unmasked."""
    line_lists = pc.split_pattern(chunk["text"], "\n")
    words = Words.of(line_lists.flatten())
    is_masked = pc.match_substring_regex(
        words.distinct, _MASKED_TOKEN_PATTERN
    ).to_numpy(zero_copy_only=False)
    token_hashes = words.distinct_hashes()[words.codes]
    token_hashes[
        is_masked[words.codes] & np.repeat(words.total(~is_masked) > 0, words.counts)
    ] = 0
    prefix_sums = np.insert(
        np.cumsum(mix64(token_hashes + places(words.counts).view(np.uint64))), 0, 0
    )

    nonblank_lines = np.flatnonzero(words.counts)
    line_starts = words.offsets[nonblank_lines]
    n_tokens = words.counts[nonblank_lines]
    n_suffix_tokens = (n_tokens - settings.depth).clip(0)
    suffix_starts = line_starts + n_tokens - n_suffix_tokens
    leaf_hashes = mix64(
        prefix_sums[suffix_starts] - prefix_sums[line_starts] + n_tokens.view(np.uint64)
    )

    n_fields = n_suffix_tokens.clip(max=settings.max_fields)
    line_idx = owners(n_fields)
    field_pos = places(n_fields)
    field_starts, field_ends = (
        suffix_starts[line_idx]
        + boundary * n_suffix_tokens[line_idx] // n_fields[line_idx]
        for boundary in (field_pos, field_pos + 1)
    )
    field_hashes = mix64(
        prefix_sums[field_ends] - prefix_sums[field_starts] + leaf_hashes[line_idx]
    )

    lines_per_text = line_lists.value_lengths().to_numpy()
    text_idx = owners(lines_per_text)[nonblank_lines]
    return {
        **{name: chunk[name].take(text_idx) for name in (*KEY, "text_hash")},
        "line_no": places(lines_per_text)[nonblank_lines],
        "leaf": leaf_hashes.view(np.int64),
        "line": (
            leaf_hashes + segment_sums(field_hashes, lengths_to_offsets(n_fields))
        ).view(np.int64),
        "fields": pa.ListArray.from_arrays(
            lengths_to_offsets(n_fields).astype(np.int32), field_hashes.view(np.int64)
        ),
    }
