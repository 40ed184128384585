"""Classifier hyperparameters and their search space."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

NAIVE_BAYES = "naive_bayes"
LOG_REG = "log_reg"
FAMILIES = (NAIVE_BAYES, LOG_REG)
PENALTIES = ("l1", "l2")
HYPERPARAMS_SCHEMA = "family string, alpha double, penalty string, c double"


@dataclass(frozen=True)
class Hyperparams:
    """Naive Bayes with smoothing ``alpha``, or logistic regression with inverse regularisation strength ``c``."""

    family: str
    alpha: float | None = None
    penalty: str | None = None
    c: float | None = None

    def __post_init__(self) -> None:
        if self.family == NAIVE_BAYES:
            is_valid = self.alpha is not None and self.alpha >= 0
        else:
            is_valid = (
                self.family == LOG_REG
                and self.penalty in PENALTIES
                and self.c is not None
                and self.c > 0
            )
        if not is_valid:
            raise ValueError(f"No classifier can be fitted with {self}.")

    @classmethod
    def naive_bayes(cls, alpha: float = 1.0) -> Hyperparams:
        return cls(NAIVE_BAYES, alpha=alpha)

    @classmethod
    def log_reg(cls, penalty: str = "l2", c: float = 1.0) -> Hyperparams:
        return cls(LOG_REG, penalty=penalty, c=c)


@dataclass(frozen=True)
class SearchSpace:
    """The model families and penalties to search, and the range of each numeric hyperparameter."""

    families: tuple[str, ...] = FAMILIES
    penalties: tuple[str, ...] = PENALTIES
    alpha: tuple[float, float] = (0.0, 1.0)
    c: tuple[float, float] = (0.0001, 10.0)

    def draw(self, rng: random.Random) -> Hyperparams:
        """Sample a model family and then its hyperparameters, each uniformly."""
        if rng.choice(self.families) == NAIVE_BAYES:
            return Hyperparams.naive_bayes(rng.uniform(*self.alpha))
        return Hyperparams.log_reg(rng.choice(self.penalties), rng.uniform(*self.c))

    def contains_row(self) -> Column:
        """Return a predicate for whether a row's ``family``, ``alpha``, ``penalty`` and ``c`` lie in this space."""
        family = col("family")
        matches_naive_bayes = (family == NAIVE_BAYES) & col("alpha").between(
            *self.alpha
        )
        matches_log_reg = (
            (family == LOG_REG)
            & col("penalty").isin(*self.penalties)
            & col("c").between(*self.c)
        )
        return family.isin(*self.families) & (matches_naive_bayes | matches_log_reg)
