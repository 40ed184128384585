"""Sentiment labels: 1 is positive and 0 is negative."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

CLASS_ALIASES = {0: ("negative", "0"), 1: ("positive", "1")}
CLASSES = tuple(CLASS_ALIASES)

_PLAIN_INTEGER = r"\A(?:0|-?[1-9][0-9]*)\z"


def encode_label(sentiment: Column) -> Column:
    """Encode 'positive' as 1, 'negative' as 0 and a canonical integer string as its value; otherwise return null."""
    return (
        when(sentiment == "positive", 1)
        .when(sentiment == "negative", 0)
        .when(sentiment.rlike(_PLAIN_INTEGER), sentiment.try_cast("int"))
    )


def is_valid_class(label: Column) -> Column:
    """Check whether an encoded label is one of the two classes used for training."""
    return label.isin(*CLASSES)


def class_label(sentiment: Column) -> Column:
    """Map a raw sentiment to its class label, or null if it matches neither class."""
    return coalesce(
        *(
            when(sentiment.isin(*aliases), label)
            for label, aliases in CLASS_ALIASES.items()
        )
    )
