"""TF-IDF and hashing vectorizers for ``review``. A feature's value is count * idf / row norm."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline_outer,
    lit,
    log,
    sqrt,
    try_divide,
    unwrap_udt,
    when,
)

from plaudit.functions.tokens import terms, token_counts, tokenize_whitespace

N_BUCKETS = 1 << 18


class Vectorizer(ABC):
    name: str
    feature_type: str
    normalises: bool
    unseen_idf: float

    @abstractmethod
    def with_counts(self, docs: DataFrame) -> DataFrame:
        """Replace ``review`` with ``counts``, an array of (feature, count) structs."""

    def count(self, docs: DataFrame) -> DataFrame:
        """Explode ``review`` into one row per ``feature`` with its count ``n``; both are null if it has no features."""
        return explode_counts(self.with_counts(docs))

    @abstractmethod
    def idf(self, doc_freq: Column, n_docs: Column) -> Column:
        """Return the IDF weight of a feature that occurs in ``doc_freq`` of ``n_docs`` training rows."""

    @abstractmethod
    def n_features(self, n_seen: int) -> int:
        """Return the size of the feature space, given the number of distinct features seen in training."""

    def scale(self, value: Column) -> Column:
        """Return an aggregate expression for the factor that normalises a row's count * idf values."""
        if not self.normalises:
            return lit(1.0)
        return coalesce(try_divide(lit(1.0), sqrt(F.sum(value * value))), lit(0.0))


class TfidfVectorizer(Vectorizer):
    """L2-normalised TF-IDF with smoothed inverse document frequency. Out-of-vocabulary terms are ignored."""

    name = "tfidf"
    feature_type = "string"
    normalises = True
    unseen_idf = 0.0

    def with_counts(self, docs: DataFrame) -> DataFrame:
        return docs.withColumn("counts", token_counts(terms(col("review")))).drop(
            "review"
        )

    def idf(self, doc_freq: Column, n_docs: Column) -> Column:
        return when(doc_freq > 0, log((1 + n_docs) / (1 + doc_freq)) + 1).otherwise(
            self.unseen_idf
        )

    def n_features(self, n_seen: int) -> int:
        return n_seen


class HashingVectorizer(Vectorizer):
    """Raw counts of whitespace-delimited tokens, hashed into 262,144 buckets with MurmurHash3."""

    name = "hashed"
    feature_type = "int"
    normalises = False
    unseen_idf = 1.0

    def with_counts(self, docs: DataFrame) -> DataFrame:
        hashing_tf = HashingTF(
            numFeatures=N_BUCKETS, inputCol="review", outputCol="counts"
        )
        hashed_df = hashing_tf.transform(
            docs.withColumn("review", tokenize_whitespace(col("review")))
        )
        unwrapped_df = hashed_df.withColumn("counts", unwrap_udt("counts"))
        counts = arrays_zip(
            "counts.indices", col("counts.values").cast("array<int>").alias("n")
        )
        return unwrapped_df.withColumn("counts", counts).drop("review")

    def idf(self, doc_freq: Column, n_docs: Column) -> Column:
        return lit(self.unseen_idf)

    def n_features(self, n_seen: int) -> int:
        return N_BUCKETS


def explode_counts(docs: DataFrame) -> DataFrame:
    """Explode ``counts`` into one row per ``feature`` with its count ``n``; both are null if it has no features."""
    return docs.select(
        *docs.drop("counts").columns, inline_outer("counts").alias("feature", "n")
    )


TFIDF = TfidfVectorizer()
HASHED = HashingVectorizer()
VECTORIZERS = {vectorizer.name: vectorizer for vectorizer in (TFIDF, HASHED)}
