"""Dense NumPy reference implementations of the features, classifiers and AUC, used to verify the Spark versions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from plaudit.ml.settings import NAIVE_BAYES, Hyperparams
from tests.support.plain_text import ReferencePreprocessor
from tests.support.tables import read_rows

N_BUCKETS = 262_144


class Doc(NamedTuple):
    review_id: int
    split: str
    review: str | None
    sentiment: int | None


def load_docs(folder: str, split: str, labelled: bool = True) -> list[Doc]:
    docs = (Doc(*row[:4]) for row in read_rows(folder, "prepared_reviews"))
    return [
        doc
        for doc in docs
        if doc.split == split and (doc.sentiment in (0, 1) or not labelled)
    ]


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the 32-bit x86 MurmurHash3."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 % 2**32, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def count_hashed_tokens(text: str | None) -> Counter:
    tokens = re.split("[ \t\n\v\f\r]", (text or "").lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return Counter(murmur3(token.encode()) % N_BUCKETS for token in tokens)


def term_counts(text: str | None) -> Counter:
    return Counter(re.findall(r"\w\w+", (text or "").lower()))


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(margin)))


def auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    if len(set(labels)) < 2:
        return None
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) / 2 + 0.5)
    )


class Vectorizer:
    def __init__(self, docs: Sequence[Doc], hashed: bool):
        self.count = count_hashed_tokens if hashed else term_counts
        self.hashed = hashed
        doc_freq = Counter(
            feature for doc in docs for feature in self.count(doc.review)
        )
        self.columns = {feature: column for column, feature in enumerate(doc_freq)}
        self.idf = np.log((1 + len(docs)) / (1 + np.array([*doc_freq.values()]))) + 1

    def matrix(self, docs: Sequence[Doc]) -> np.ndarray:
        """Build the feature matrix: one column per fitted feature, plus a final out-of-vocabulary column."""
        counts = np.zeros((len(docs), len(self.columns) + 1))
        for row, doc in enumerate(docs):
            for feature, n in self.count(doc.review).items():
                counts[row, self.columns.get(feature, -1)] += n
        if self.hashed:
            return counts
        tfidf = counts * np.append(self.idf, 0)
        return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)


@dataclass
class ReferenceModel:
    features: Vectorizer
    weights: np.ndarray
    intercept: float

    def margins(self, docs: Sequence[Doc]) -> np.ndarray:
        return self.features.matrix(docs) @ self.weights + self.intercept

    def auc(self, docs: Sequence[Doc]) -> float | None:
        return auc([doc.sentiment for doc in docs], self.margins(docs).round(9))

    def confusion(self, docs: Sequence[Doc]) -> list[int]:
        counts = Counter(zip((doc.sentiment for doc in docs), self.margins(docs) > 0))
        return [counts[label, prediction] for label in (0, 1) for prediction in (0, 1)]

    def objective(self, docs: Sequence[Doc], params: Hyperparams) -> float:
        signs = np.array([2 * doc.sentiment - 1 for doc in docs])
        penalty = (
            np.abs(self.weights).sum()
            if params.penalty == "l1"
            else self.weights @ self.weights / 2
        )
        return penalty + params.c * np.logaddexp(0, -signs * self.margins(docs)).sum()


def fit(
    docs: Sequence[Doc], params: Hyperparams, hashed: bool = False
) -> ReferenceModel:
    vectorizer = Vectorizer(docs, hashed)
    x = vectorizer.matrix(docs)
    y = np.array([doc.sentiment for doc in docs])
    if params.family != NAIVE_BAYES:
        return ReferenceModel(
            vectorizer,
            *(_fit_lasso if params.penalty == "l1" else _fit_ridge)(x, y, params.c),
        )
    alpha = max(params.alpha, 1e-10)
    n_features = N_BUCKETS if hashed else len(vectorizer.columns)
    neg_log_prob, pos_log_prob = (
        np.log((x[y == c].sum(0) + alpha) / (x[y == c].sum() + alpha * n_features))
        for c in (0, 1)
    )
    return ReferenceModel(
        vectorizer, pos_log_prob - neg_log_prob, np.log(y.sum() / (1 - y).sum())
    )


def _fit_ridge(x: np.ndarray, y: np.ndarray, c: float) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with damped Newton steps in the row space of ``x``."""
    u, singular_values, vt = np.linalg.svd(x, full_matrices=False)
    design = np.column_stack([u * singular_values, np.ones(len(y))])
    penalty_mask = np.append(np.ones(len(singular_values)), 0)
    coef = np.zeros(len(penalty_mask))
    for _ in range(60):
        p = sigmoid(design @ coef)
        hessian = np.diag(penalty_mask) + c * (design.T * (p * (1 - p))) @ design
        coef -= (
            np.linalg.solve(hessian, penalty_mask * coef + c * design.T @ (p - y)) / 2
        )
    return vt.T @ coef[:-1], coef[-1]


def _fit_lasso(x: np.ndarray, y: np.ndarray, c: float) -> tuple[np.ndarray, float]:
    """Fit L1-regularised logistic regression with accelerated proximal gradient descent.

    Only columns whose gradient can exceed the penalty are optimised.
    """
    active = c * x.sum(0) >= 1
    design = np.column_stack([x[:, active], np.ones(len(y))])
    step_size = 4 / (c * np.linalg.norm(design, 2) ** 2)
    thresholds = step_size * np.append(np.ones(active.sum()), 0)
    coef = lookahead = np.zeros(len(thresholds))
    for step in range(3000):
        candidate = lookahead - step_size * c * (
            design.T @ (sigmoid(design @ lookahead) - y)
        )
        next_coef = np.sign(candidate) * np.maximum(np.abs(candidate) - thresholds, 0)
        coef, lookahead = next_coef, next_coef + step / (step + 3) * (next_coef - coef)
    weights = np.zeros(x.shape[1])
    weights[active] = coef[:-1]
    return weights, coef[-1]


def folds(docs: Sequence[Doc], n_folds: int = 5) -> list[set[int]]:
    """Return the held-out review IDs for each stratified fold."""
    ids_by_class = (
        sorted(doc.review_id for doc in docs if doc.sentiment == c) for c in (0, 1)
    )
    return [
        {*negative, *positive}
        for negative, positive in zip(
            *(np.array_split(ids, n_folds) for ids in ids_by_class)
        )
    ]


def compute_holdout_aucs(
    docs: Sequence[Doc],
    params: Hyperparams,
    holdouts: Sequence[set[int]],
    hashed: bool = False,
) -> list:
    def evaluate_holdout(holdout_ids: set[int]) -> float | None:
        model = fit(
            [doc for doc in docs if doc.review_id not in holdout_ids], params, hashed
        )
        return model.auc([doc for doc in docs if doc.review_id in holdout_ids])

    return [evaluate_holdout(holdout_ids) for holdout_ids in holdouts]


def mean_auc(docs: Sequence[Doc], params: Hyperparams, n_folds: int = 5) -> float:
    return float(np.mean(compute_holdout_aucs(docs, params, folds(docs, n_folds))))


def score_with_latest_model(folder: str) -> dict[int, tuple[float, int]]:
    """Return the score and prediction for each raw review, using the latest model stored in ``folder``."""
    model_terms = read_rows(folder, "model_terms")
    preprocessor = ReferencePreprocessor.load(folder)
    latest_model_id = max(row[0] for row in model_terms)
    model = {
        feature: (idf, weight)
        for model_id, feature, idf, weight in model_terms
        if model_id == latest_model_id
    }

    def score_review(text: str) -> tuple[float, int]:
        counts = term_counts(preprocessor.prepare(text)[0])
        tfidf = {
            term: n * model[term][0] for term, n in counts.items() if term in model
        }
        dot_product = sum(value * model[term][1] for term, value in tfidf.items())
        margin = (
            dot_product / (np.linalg.norm([*tfidf.values()]) or 1)
            + model.get("(intercept)", (0, 0))[1]
        )
        return float(sigmoid(margin)), int(round(margin, 9) > 0)

    return {
        row[0]: score_review(row[1])
        for row in read_rows(folder, "reviews")
        if row[1] is not None
    }
