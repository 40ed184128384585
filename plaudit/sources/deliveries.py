"""Parse delivered review files from a table with one complete CSV file (RFC 4180) per ``csv_text`` value.

Spark's CSV reader silently repairs broken quoting. Deliveries must report it, so records are
split and validated with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count_if,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from plaudit.functions.arrays import bind_once
from plaudit.functions.labels import class_label
from plaudit.plans.parallelism import repartition_if_small

# Expected columns of a delivered file, in order. Both are strings.
COLUMNS = ("review", "sentiment")

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
# Matches any field, even a malformed one. Quoting can only begin at the start of a field and continues until closed.
_ANY_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_ANY_RECORD_PATTERN = (
    rf"(?:\A\ufeff)?+({_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_ANY_FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"
_VALID_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
_SCHEMA_RECORD_PATTERN = (
    r"\A" + ",".join(f"({_VALID_FIELD_PATTERN})" for _ in COLUMNS) + r"\z"
)


def parse_records(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV record after the header, preserving the file's other columns.

    ``record_no`` starts at 1 and ``record`` is the raw text. Well-formed records have ``review``
    and ``sentiment`` (null for empty fields); malformed records have a ``problem``.
    """
    passthrough_cols = [column for column in files_df.columns if column != "csv_text"]
    exploded_records = posexplode(_records(col("csv_text"))).alias(
        "record_no", "record"
    )
    return validate_records(
        repartition_if_small(files_df, "file_id").select(
            *passthrough_cols, exploded_records
        )
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Drop header rows (``record_no`` 0) and parse each ``record`` into the expected columns or a ``problem``."""
    record = col("record")
    problem = (
        when(record.rlike(_SCHEMA_RECORD_PATTERN), None)
        .when(record.rlike(_VALID_RECORD_PATTERN), "wrong number of fields")
        .otherwise("broken quoting")
    )
    fields = {column: _extract_field(record, column) for column in COLUMNS}
    return records_df.filter(col("record_no") > 0).withColumns(
        {**fields, "problem": problem}
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether a partial record ends inside a quoted field."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def filter_well_formed(records_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records_df.filter(col("problem").isNull()).drop(
        "record_no", "record", "problem"
    )


def malformed(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with the columns needed to locate and fix them."""
    return records_df.filter(col("problem").isNotNull()).select(
        "file_id", "record_no", "record", "problem"
    )


def profile_files(files_df: DataFrame) -> DataFrame:
    """Count header fields, valid records, malformed records and records of each class per ``file_id``."""
    record = col("record")
    is_header = col("record_no") == 0
    is_valid = ~is_header & record.rlike(_SCHEMA_RECORD_PATTERN)
    n_fields = regexp_count(concat(lit(","), record), lit(f",{_ANY_FIELD_PATTERN}"))
    return (
        repartition_if_small(files_df, "file_id")
        .select(
            "file_id",
            posexplode_outer(_records(col("csv_text"))).alias("record_no", "record"),
        )
        .withColumns(
            {
                "usable": is_valid,
                "sentiment": when(~is_header, _extract_field(record, "sentiment")),
            }
        )
        .groupBy("file_id")
        .agg(
            F.max(when(is_header, n_fields).otherwise(0)).alias("n_cols"),
            count_if("usable").alias("n_rows"),
            count_if(~is_header & ~col("usable")).alias("n_malformed"),
            count_if(class_label(col("sentiment")) == 1).alias("n_positive"),
            count_if(class_label(col("sentiment")) == 0).alias("n_negative"),
        )
    )


def _records(csv_text: Column) -> Column:
    return array_remove(regexp_extract_all(csv_text, lit(_ANY_RECORD_PATTERN), 1), "")


def _extract_field(record: Column, column: str) -> Column:
    def unquote(raw_field: Column) -> Column:
        inner = raw_field.substr(lit(2), length(raw_field) - 2)
        return (
            when(raw_field.isin("", '""'), None)
            .when(raw_field.startswith('"'), replace(inner, lit('""'), lit('"')))
            .otherwise(raw_field)
        )

    return bind_once(
        regexp_extract(record, _SCHEMA_RECORD_PATTERN, COLUMNS.index(column) + 1),
        unquote,
    )
