"""Parse multiline CSV files into raw records in parallel, with one task per input split.

Quoted fields can contain line breaks, so whether a line break ends a record depends on all preceding quotes.
Each line is therefore reduced to a state transition: whether it ends inside quotes, for each start state
(outside or inside quotes). The transitions are composed with a prefix scan, first within each split for both
possible start states, and then across the splits of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable
from plaudit.plans.ordering import cumulative_frame
from plaudit.sources.deliveries import ends_inside_quotes


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into ``file``, ``record_no`` (0 for the header) and the raw ``record`` text.

    Lines end in LF or CRLF. Empty lines outside quotes are skipped, and an unclosed quote extends to end of file.
    """
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        struct(
            col("_metadata.file_path").alias("file"), "_metadata.file_block_start"
        ).alias("split"),
        monotonically_increasing_id().alias("line_no"),
        line,
        array(
            ends_inside_quotes(line), ends_inside_quotes(concat(lit('"'), line))
        ).alias("is_open"),
    )

    def is_record_end(state: int | Column) -> Column:
        return ~col("is_open")[state] & ~line.isin("", "\r")

    split_window = cumulative_frame(Window.partitionBy("split").orderBy("line_no"))
    record_counts = array(
        *(count_if(is_record_end(state)).over(split_window) for state in (0, 1))
    )
    lines_df = store(
        _propagate_quote_state(lines_df, split_window).withColumn(
            "n_ended", record_counts
        ),
        "csv-lines",
    )

    start_state = col("starts_open")
    joined_df = LookupTable.store(_compute_split_start_states(lines_df), "split").join(
        lines_df
    )
    joined_df = joined_df.filter(
        col("is_open")[start_state] | is_record_end(start_state)
    )
    record_no = (
        col("n_before")
        + col("n_ended")[start_state]
        - is_record_end(start_state).cast("int")
    )
    stripped_line = when(
        is_record_end(start_state) & line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    sorted_lines = sort_array(
        collect_list(
            struct("split.file_block_start", "line_no", stripped_line.alias("text"))
        )
    )
    lines_by_record = joined_df.groupBy("split.file", record_no.alias("record_no"))
    return lines_by_record.agg(array_join(sorted_lines["text"], "\n").alias("record"))


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute the start state and record offset of each ``split``.

    ``starts_open`` is 1 if the split starts inside quotes. ``n_before`` counts the records that end in earlier
    splits of the same file.
    """
    file_window = Window.partitionBy("split.file").orderBy("split.file_block_start")
    last_lines_df = lines_df.groupBy("split").agg(
        max_by(struct("is_open", "n_ended"), "line_no").alias("last")
    )
    splits_df = _propagate_quote_state(
        last_lines_df.select("split", "last.*"), cumulative_frame(file_window)
    )
    splits_df = splits_df.withColumn(
        "starts_open", lag(col("is_open")[0].cast("int"), 1, 0).over(file_window)
    )
    n_records = col("n_ended")[col("starts_open")]
    return splits_df.select(
        "split",
        "starts_open",
        (F.sum(n_records).over(cumulative_frame(file_window)) - n_records).alias(
            "n_before"
        ),
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``is_open`` transition with the composed transition of all rows up to and including it.

    A transition either resets the quote state to a constant, preserves it or inverts it.
    """
    from_outside = col("is_open")[0]
    from_inside = col("is_open")[1]
    df = df.withColumn(
        "is_flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside != col("is_flipped")), True
    ).over(window)
    end_states = (
        coalesce(last_reset, lit(start_state)) != col("is_flipped")
        for start_state in (False, True)
    )
    return df.withColumn("is_open", array(*end_states)).drop("is_flipped")
