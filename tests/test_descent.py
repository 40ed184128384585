"""Test logistic regression across multiple blocks and shards against the dense NumPy reference."""

import pytest

from plaudit.ml.blocks import cache_blocks
from plaudit.ml.settings import Hyperparams
from plaudit.ml.trainer import Validator
from plaudit.ml.training_set import TrainingSet
from plaudit.plans.limits import MAX_BLOCK_ENTRIES
from plaudit.plans.ordering import add_row_index
from plaudit.queries.shared import read_training_rows
from tests.support import plain_models as plain
from tests.support.tables import write_tables
from tests.support.traffic import make_large_vocab_reviews
from tests.test_classifiers import assert_minimises_the_objective


@pytest.fixture
def folder(tmp_path, set_options):
    set_options({MAX_BLOCK_ENTRIES.key: 30_000})
    return write_tables(tmp_path, prepared_reviews=make_large_vocab_reviews(200, 2))


def test_blocks_partition_all_rows_and_keep_rare_terms_local(spark, folder):
    training_set = TrainingSet(read_training_rows(spark, folder))
    blocks_rdd, n_shared = cache_blocks(
        training_set.docs, add_row_index(training_set.vocabulary.rows, "index"), True
    )
    blocks = blocks_rdd.values().collect()
    tiles = [tile for block in blocks for tile in block.tiles]
    shared_terms = {term for block in blocks for term in block.terms}
    assert (
        len(blocks) > 1
        and len(shared_terms) == n_shared < training_set.vocabulary.n_rows / 2
    )
    assert sum(len(tile.sign) for tile in tiles) == len(
        plain.load_docs(folder, "train")
    )
    local_terms = [term for tile in tiles for term in tile.own_terms]
    assert sorted([*shared_terms, *local_terms]) == list(
        range(training_set.vocabulary.n_rows)
    )


def test_folds_and_hyperparams_converge_in_shared_passes(spark, folder):
    param_grid = [Hyperparams.log_reg("l1", 4), Hyperparams.log_reg("l2", 10)]
    train_docs = plain.load_docs(folder, "train")
    validator = Validator.k_fold(
        read_training_rows(spark, folder), n_folds=3, refit=True
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "shared-passes")
    try:
        results = validator.validate(param_grid)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("shared-passes")) < 100
    for params, result in zip(param_grid, results):
        assert_minimises_the_objective(result.model.coefficients(), folder, params)
        assert result.mean_auc == pytest.approx(
            plain.mean_auc(train_docs, params, n_folds=3), abs=0.002
        )
