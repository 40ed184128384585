"""Classifier metrics computed from ``label``, ``score`` and ``prediction`` columns, grouped by ``group_cols``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from plaudit.functions.arrays import constant
from plaudit.functions.labels import is_valid_class
from plaudit.plans.lineage import checkpoint
from plaudit.plans.ordering import (
    SLICE_COLUMN,
    OrderedGroups,
    assign_range_slices,
    row_index_in_partition,
    cumulative_frame,
    unbounded_frame,
    add_row_index,
)

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def is_in_confusion_matrix() -> Column:
    """Return whether both ``label`` and ``prediction`` are valid classes."""
    return is_valid_class(col("label")) & is_valid_class(col("prediction"))


def accuracy() -> Column:
    """Compute accuracy from a row of confusion counts; null if all counts are zero."""
    return try_divide(col("tn") + col("tp"), confusion_total())


def confusion_total() -> Column:
    return sum(col(cell) for cell in CONFUSION_CELLS)


def confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group with the ``tn``, ``fp``, ``fn`` and ``tp`` counts."""
    counts = (
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            cell
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return predictions.groupBy(*group_cols).agg(*counts)


def confusion_matrix(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return four rows per group, with each cell's count ``n`` and its ``rate`` normalised by true label."""

    def build_cell(cell: str) -> Column:
        label, prediction = CONFUSION_CELLS[cell]
        n_with_label = sum(
            col(other)
            for other, (other_label, _) in CONFUSION_CELLS.items()
            if other_label == label
        )
        return struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(cell).alias("n"),
            try_divide(cell, n_with_label).alias("rate"),
        )

    return confusion_counts(predictions, group_cols).select(
        *group_cols, inline(array(*map(build_cell, CONFUSION_CELLS)))
    )


def roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group; ``auc`` is null if a class is missing.

    Each negative is duplicated, with one copy sorted before the positives of the same score and one after,
    so that ties get half credit. A single shuffle then range-partitions the rows into slices, splitting ties
    if necessary. Concordant pairs are counted from the positives' rank sum within a slice, and from the slice
    totals across slices. ``predictions`` should include an id column so that large ties can be salted to avoid skew.
    """
    is_positive = col("side") == 1
    n_positive = count_if(col("side") == 1)
    tie_breaker = explode(
        when(col("label") == 1, lit([1])).otherwise(lit([0, 2]))
    ).alias("side")
    sort_cols = *group_cols, "score", "side"
    salted = _filter_valid_scores(predictions).select(
        *group_cols,
        (col("score") + 0.0).alias("score"),
        F.hash("*").alias("salt"),
        tie_breaker,
    )
    sorted_df = assign_range_slices(salted, *sort_cols, "salt").sortWithinPartitions(
        *sort_cols
    )
    rank_sum = F.sum(when(is_positive, col("rank")).otherwise(0)) - n_positive * F.min(
        "rank"
    )
    per_slice = (
        sorted_df.withColumn("rank", row_index_in_partition())
        .groupBy(SLICE_COLUMN, *group_cols)
        .agg(
            n_positive.alias("n_positive"),
            count_if(~is_positive).alias("n_negative"),
            (rank_sum - n_positive * (n_positive - 1) / 2).alias("wins"),
        )
    )
    totals = _merge_score_bands(per_slice, group_cols, SLICE_COLUMN)
    return totals.select(
        *group_cols,
        "n_positive",
        expr("n_negative div 2 AS n_negative"),
        _auc_from_pair_counts().alias("auc"),
    )


def roc_curve(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve per group as ``point_no``, ``threshold``, ``fpr`` and ``tpr``.

    Point 0 is the origin. Intermediate points between two equal steps are collinear and are dropped.
    """
    step = struct("n_negative", "n_positive")
    keep_point = isnull("previous") | ~step.eqNullSafe(col("next"))
    points = (
        OrderedGroups.of(
            _count_by_score(_filter_valid_scores(predictions), group_cols, lit(1)),
            group_cols,
            [desc("score")],
        )
        .with_neighbours(step, -col("score"))
        .with_running_sums(
            {
                "fp": col("n_negative"),
                "tp": col("n_positive"),
                "point_no": keep_point.cast("bigint"),
            }
        )
        .rows.filter(keep_point)
    )

    def build_point(
        point_no: Column, threshold: Column, fp: Column, tp: Column
    ) -> Column:
        rates = try_divide(fp, "fp_total").alias("fpr"), try_divide(
            tp, "tp_total"
        ).alias("tpr")
        return struct(point_no.alias("point_no"), threshold.alias("threshold"), *rates)

    origin = build_point(lit(0), lit(None), lit(0), lit(0))
    current_point = build_point(col("point_no"), col("score"), col("fp"), col("tp"))
    with_origin = when(col("point_no") == 1, array(origin, current_point)).otherwise(
        array(current_point)
    )
    return points.select(*group_cols, inline(with_origin))


def approx_roc_auc(
    predictions: DataFrame, group_cols: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Compute ``n_rows`` and an approximate ``auc`` per group in one pass, to within about 1.2/``n_quantiles``."""
    score_counts = _count_by_quantile(predictions, group_cols, n_quantiles).withColumn(
        "wins", _tied_pair_credit()
    )
    n_rows = expr(f"(n_negative + n_positive) div {n_quantiles}")
    return _merge_score_bands(score_counts, group_cols, "score").select(
        *group_cols, n_rows.alias("n_rows"), _auc_from_pair_counts().alias("auc")
    )


def approx_roc_curve(
    predictions: DataFrame, group_cols: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Estimate ``tpr`` at each ``fpr_pct`` from 0 to 100 in one pass, for every group that has both classes."""
    window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    totals = {
        name: F.sum(f"n_{name}").over(unbounded_frame(window))
        for name in ("negative", "positive")
    }
    running_totals = {
        "fp": F.sum("n_negative").over(cumulative_frame(window)),
        "tp": F.sum("n_positive").over(cumulative_frame(window)),
    }
    steps = _count_by_quantile(predictions, group_cols, n_quantiles).withColumns(
        {**totals, **running_totals}
    )
    steps = steps.filter((col("n_negative") > 0) & (col("positive") > 0))

    # Each step that increases the FPR covers the percentages in the half-open interval [start, end).
    pct = col("fpr_pct")
    total_negatives = col("negative")
    fp_start = col("fp") - col("n_negative")
    is_in_step = (fp_start * 100 <= pct * total_negatives) & (
        (pct * total_negatives < col("fp") * 100) | (col("fp") == total_negatives)
    )
    remaining_fraction = (col("fp") * 100 - pct * total_negatives) / (
        col("n_negative") * 100
    )
    tpr = when(pct == 100, 1.0).otherwise(
        (col("tp") - remaining_fraction * col("n_positive")) / col("positive")
    )
    grid = steps.withColumn("fpr_pct", explode(sequence(lit(0), lit(100))))
    return grid.filter(is_in_step).select(*group_cols, pct, tpr.alias("tpr"))


def build_leaderboard(predictions: DataFrame, model_col: str) -> DataFrame:
    """Return each model's train AUC, test AUC and test accuracy, with its rank by test AUC as ``place``."""

    def value_for_split(split: str, value: Column) -> Column:
        return F.max(when(col("split") == split, value))

    group_cols = [model_col, "split"]
    per_split = confusion_counts(predictions, group_cols).join(
        roc_auc(predictions, group_cols), group_cols, "left"
    )
    per_model = per_split.groupBy(model_col).agg(
        value_for_split("train", col("auc")).alias("train_auc"),
        value_for_split("test", col("auc")).alias("test_auc"),
        zeroifnull(value_for_split("test", confusion_total())).alias("n_test"),
        value_for_split("test", accuracy()).alias("test_accuracy"),
    )
    sorted_df = checkpoint(
        per_model.orderBy(F.round("test_auc", 9).desc_nulls_last(), model_col)
    )
    return add_row_index(sorted_df, "place").withColumn(
        "place", (col("place") + 1).cast("int")
    )


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        is_valid_class(col("label")) & (F.abs("score") < float("inf"))
    )


def _count_by_score(
    df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    return df.groupBy(*group_cols, "score").agg(
        F.sum((1 - col("label")) * weight).alias("n_negative"),
        F.sum(col("label") * weight).alias("n_positive"),
    )


def _count_by_quantile(
    predictions: DataFrame, group_cols: Sequence[str], n_quantiles: int
) -> DataFrame:
    """Approximate each class's scores with evenly spaced quantiles, weighted by the class size.

    Unlike equal-width bins, quantiles adapt to any score distribution and preserve ties.
    """
    probabilities = constant(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "array<double>"
    )
    class_quantiles = (
        _filter_valid_scores(predictions)
        .groupBy(*group_cols, "label")
        .agg(
            count(lit(1)).alias("n_rows"),
            percentile_approx("score", probabilities, 10 * n_quantiles).alias(
                "quantiles"
            ),
        )
    )
    return _count_by_score(
        class_quantiles.withColumn("score", explode("quantiles")),
        group_cols,
        col("n_rows"),
    )


def _tied_pair_credit() -> Column:
    return col("n_positive") / 2 * col("n_negative")


def _merge_score_bands(
    bands: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum score bands per group, adding the concordant pairs between each band's positives and lower bands' negatives."""
    cumulative_window = cumulative_frame(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
    negatives_below = F.sum("n_negative").over(cumulative_window) - col("n_negative")
    concordant_pairs = col("wins") + col("n_positive").cast("double") * negatives_below
    sums = (
        F.sum(column).alias(column) for column in ("n_positive", "n_negative", "wins")
    )
    return bands.withColumn("wins", concordant_pairs).groupBy(*group_cols).agg(*sums)


def _auc_from_pair_counts() -> Column:
    return try_divide("wins", col("n_positive").cast("double") * col("n_negative"))
