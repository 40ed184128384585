"""Check that output is unchanged when intermediate results are too large to broadcast and use a shuffle join."""

from plaudit.llm import jaccard_join, line_templates, suffix_dedup
from tests.llm.corpus import documents
from tests.llm.test_jaccard_join import make_mixed_rows, reference_clusters
from tests.llm.test_line_templates import reference_remove_boilerplate
from tests.llm.test_suffix_dedup import reference_remove_duplicate_spans
from tests.support.tables import assert_same_rows


def test_jaccard_join(spark, large_data_plans):
    assert_same_rows(
        jaccard_join.similarity_classes(documents(spark, make_mixed_rows())),
        reference_clusters(make_mixed_rows()),
    )


def test_line_dedup(spark, large_data_plans):
    cleaned_df = line_templates.drop_template_lines(documents(spark, make_mixed_rows()))
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines_dropped"),
        reference_remove_boilerplate(make_mixed_rows()),
    )


def test_suffix_dedup(spark, large_data_plans):
    assert_same_rows(
        suffix_dedup.remove_repeats(documents(spark, make_mixed_rows())),
        reference_remove_duplicate_spans(make_mixed_rows(), 200),
    )
