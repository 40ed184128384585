"""Test scoring with large-vocabulary models."""

from plaudit.ml.model import LinearModel
from plaudit.ml.settings import Hyperparams
from plaudit.ml.trainer import Validator
from plaudit.ml.vectorizers import TfidfVectorizer
from plaudit.plans.limits import MAX_BROADCAST_BYTES
from plaudit.plans.lookup import LookupTable
from plaudit.sources.tables import create_local_df
from tests.support.tables import assert_same_rows


def test_non_broadcast_model_tokenizes_each_review_once(spark, set_options):
    set_options({MAX_BROADCAST_BYTES.key: 60})
    n_tokenized = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_tokenized.add(len(batch))
            yield batch

    class CountingTfidf(TfidfVectorizer):
        def with_counts(self, docs):
            return super().with_counts(docs.mapInArrow(count_rows, docs.schema))

    terms = create_local_df(
        spark,
        [("good", 1.0, 2.0), ("bad", 1.0, -3.0)],
        "feature string, idf double, weight double",
    )
    model = LinearModel(LookupTable.store(terms, "feature"), 0.5, CountingTfidf())
    docs = create_local_df(
        spark,
        [(1, "good"), (2, "bad unheard"), (3, None)],
        "review_id bigint, review string",
    )
    assert_same_rows(
        model.score(docs).select("review_id", "margin"), [(1, 2.5), (2, -2.5), (3, 0.5)]
    )
    assert not model.terms.is_broadcast and n_tokenized.value == 3


def test_saved_model_size_estimate_excludes_cv_folds(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "id AS review_id",
        "concat('word', id % 7) AS review",
        "int(id % 2) AS sentiment",
    )
    (result,) = Validator.k_fold(df, refit=True).validate([Hyperparams.naive_bayes()])
    result.model.save(str(tmp_path))
    terms = LinearModel.load(spark, str(tmp_path)).terms
    assert 1 <= terms.n_bytes / LookupTable.store(terms.rows, "feature").n_bytes < 2
