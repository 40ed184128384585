"""A string-kernel support vector machine (SVM) that detects insults in sentences.

A sentence is as offensive as its most toxic word, so this is a multiple-instance SVM (Andrews et al.,
2002). A toxic sentence is represented by one witness word (its positive instance) and a clean sentence by
all of its words. Witnesses and hard negatives are reselected after each fit. When a label covers a longer
text, it is propagated to the sentences that contain the highest-scoring words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from plaudit.llm.string_kernel import KernelSum, NystromMap, EncodedStrings
from plaudit.llm.words import Words, lengths_to_offsets, owners, places

# Longer words are split into windows of this length with 50% overlap and take the maximum window score.
_WINDOW_SIZE = 20
_PASSAGE_WORDS = 256
_N_PEAKS = 3
_MARKER_LENGTHS = (4, 5, 6)
_CONFIDENCE_Z = 2.5
_NEAR_BEST_RATIO = 0.85
# Labels are noisy, so this lowest-scoring fraction of the toxic texts is not required to provide a witness.
_LOW_CONFIDENCE_SHARE = 0.1


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters.

    ``cost`` trades off training errors against the margin. Each of the ``n_fits`` iterations adds up to
    ``n_hard_words`` hard negatives.
    """

    decay: float = 0.6
    n_landmarks: int = 512
    cost: float = 10.0
    n_fits: int = 4
    n_hard_words: int = 1_500


@dataclass(frozen=True)
class InsultModel:
    """An SVM with a logistic calibration that maps a passage's top word margins to a probability."""

    margin: KernelSum | None
    decay: float
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.StringArray, is_toxic: np.ndarray, settings: SvmSettings
    ) -> InsultModel:
        """Fit on labelled sentences or longer texts. If either class has no words, the model predicts the base rate."""
        sentence_lists = pc.split_pattern_regex(texts, r"[.!?]\s|\n")
        sentences = _normalize_words(sentence_lists.flatten())
        words = Words(
            sentences.distinct,
            sentences.codes,
            sentences.offsets[sentence_lists.offsets.to_numpy()],
        )
        margin_fn = None
        if words.counts[is_toxic].any() and words.counts[~is_toxic].any():
            margin_fn = _fit_kernel_svm(sentences, words, is_toxic, settings)
        features = cls(margin_fn, settings.decay, np.empty(0))._peaks(words)[0]
        return cls(margin_fn, settings.decay, _fit_logistic_curve(features, is_toxic))

    def score(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
        """Return each text's toxicity probability (zero if it has no words) and its highest-scoring word."""
        words = _normalize_words(texts)
        features, top_word_codes = self._peaks(words)
        scores = np.where(words.counts > 0, _sigmoid(features @ self.calibration), 0.0)
        return scores, words.distinct.take(
            pa.array(top_word_codes, mask=top_word_codes < 0)
        )

    def _peaks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's calibration features and the code of its highest-scoring word.

        The features are an intercept term followed by the top margins of the highest-scoring passage.
        """
        features = np.tile([1.0, *[-1.0] * _N_PEAKS], (len(words.counts), 1))
        top_word_codes = np.full(len(words.counts), -1)
        if self.margin is not None:
            margins = _WindowedWords(words.distinct, self.decay).margins(self.margin)[
                0
            ][words.codes]
            for text_idx in np.flatnonzero(words.counts):
                text_margins = margins[
                    words.offsets[text_idx] : words.offsets[text_idx + 1]
                ]
                features[text_idx, 1:] = _top_passage_margins(text_margins.clip(-1, 1))
                top_word_codes[text_idx] = words.codes[
                    words.offsets[text_idx] + text_margins.argmax()
                ]
        return features, top_word_codes


def _top_passage_margins(margins: np.ndarray) -> np.ndarray:
    """Return the top margins of the highest-scoring passage.

    Passages overlap by 50%. Scoring a single passage keeps surrounding clean text from diluting abuse.
    """
    stride = _PASSAGE_WORDS // 2
    half_passages = np.full((len(margins) // stride + 2, stride), -1, margins.dtype)
    half_passages.ravel()[: len(margins)] = margins
    top_per_half = np.sort(half_passages)[:, -_N_PEAKS:]
    top_per_passage = np.sort(np.hstack([top_per_half[:-1], top_per_half[1:]]))[
        :, -_N_PEAKS:
    ]
    return top_per_passage[top_per_passage.sum(axis=1).argmax()]


class _WindowedWords:
    def __init__(self, words: pa.StringArray, decay: float):
        stride = _WINDOW_SIZE // 2
        n_extra_windows = (pc.utf8_length(words).to_numpy() - stride - 1).clip(
            0
        ) // stride
        extra_windows = [
            word[start : start + _WINDOW_SIZE]
            for word in words.filter(n_extra_windows > 0).to_pylist()
            for start in range(stride, len(word) - stride, stride)
        ]
        self.windows = pa.concat_arrays(
            [
                pc.utf8_slice_codeunits(words, 0, _WINDOW_SIZE),
                pa.array(extra_windows, pa.string()),
            ]
        )
        self._word = np.concatenate([np.arange(len(words)), owners(n_extra_windows)])
        self._n_words = len(words)
        self._strings = EncodedStrings(self.windows, decay)

    def margins(self, margin_fn: KernelSum) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's maximum margin over its windows and the index of that window."""
        window_margins = margin_fn(self._strings)
        margins = window_margins[: self._n_words].copy()
        top_window_idx = np.arange(self._n_words)
        np.maximum.at(
            margins, self._word[self._n_words :], window_margins[self._n_words :]
        )
        max_indices = np.flatnonzero(window_margins == margins[self._word])
        top_window_idx[self._word[max_indices]] = max_indices
        return margins, top_window_idx


def _normalize_words(texts: pa.StringArray) -> Words:
    """Tokenize, lowercase and strip punctuation.

    In a run of three or more spaced-out letters, the first letter is replaced by the word that the run spells.
    """
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    is_nonempty = (lengths > 0)[words.codes]
    codes = words.codes[is_nonempty]
    text_idx = owners(words.counts)[is_nonempty]

    is_letter = (lengths == 1)[codes]
    continues_run = is_letter[:-1] & is_letter[1:] & (text_idx[:-1] == text_idx[1:])
    runs = np.flatnonzero(np.diff(continues_run, prepend=False, append=False)).reshape(
        -1, 2
    )
    run_starts, run_ends = runs[runs[:, 1] - runs[:, 0] >= 2].T
    n_letters = run_ends - run_starts + 1
    letters = normalized.take(
        codes[np.repeat(run_starts, n_letters) + places(n_letters)]
    )
    joined_words = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(n_letters).astype(np.int32), letters
        ),
        "",
    )
    codes[run_starts] = len(normalized) + np.arange(len(run_starts))

    encoded = pa.concat_arrays([normalized, joined_words]).dictionary_encode()
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    return Words(encoded.dictionary, encoded.indices.to_numpy()[codes], offsets)


def _fit_kernel_svm(
    sentences: Words, texts: Words, is_toxic: np.ndarray, settings: SvmSettings
) -> KernelSum:
    n_words = len(texts.distinct)
    text_idx = owners(texts.counts)
    text_word_pairs = pd.unique(text_idx.astype(np.int64) * n_words + texts.codes)
    clean_doc_freq, toxic_doc_freq = (
        np.bincount(
            text_word_pairs[is_toxic[text_word_pairs // n_words] == label] % n_words,
            minlength=n_words,
        )
        for label in (False, True)
    )
    candidates = _WindowedWords(texts.distinct, settings.decay)
    rng = np.random.default_rng(0)

    word_scores, window_idx = _association_scores(
        candidates.windows[:n_words], toxic_doc_freq, clean_doc_freq
    ), np.arange(n_words)
    thresholds = _NEAR_BEST_RATIO * _best_evidence(word_scores, texts, is_toxic)
    negatives = _top_k_indices(
        clean_doc_freq * rng.random(n_words), clean_doc_freq > 0, settings.n_hard_words
    )
    for _ in range(settings.n_fits):
        token_scores = word_scores[texts.codes]
        is_witness = (
            is_toxic[text_idx]
            & (token_scores >= thresholds)
            & (token_scores == _segment_maxima(token_scores, sentences))
        )
        witness_counts = np.minimum(
            np.bincount(texts.codes[is_witness], minlength=n_words), toxic_doc_freq
        )
        positives = _top_k_indices(
            witness_counts, witness_counts > 0, settings.n_hard_words
        )
        hard_negatives = _top_k_indices(
            word_scores, clean_doc_freq > 0, settings.n_hard_words
        )
        negatives = pd.unique(np.concatenate([hard_negatives, negatives]))

        insult_words, clean_words = (
            candidates.windows.take(window_idx[indices])
            for indices in (positives, negatives)
        )
        sample_weights = np.sqrt(witness_counts[positives]), np.sqrt(
            clean_doc_freq[negatives]
        )
        margin_fn = _fit_on_words(
            insult_words, clean_words, *sample_weights, settings, rng
        )
        word_scores, window_idx = candidates.margins(margin_fn)
        thresholds = np.minimum(0, _best_evidence(word_scores, texts, is_toxic))
    return margin_fn


def _best_evidence(
    word_scores: np.ndarray, texts: Words, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the maximum score in each token's text, floored at the low-confidence quantile of the toxic texts."""
    max_scores = _segment_maxima(word_scores[texts.codes], texts)
    toxic_max_scores = max_scores[texts.offsets[:-1][is_toxic & (texts.counts > 0)]]
    return max_scores.clip(
        np.quantile(toxic_max_scores, _LOW_CONFIDENCE_SHARE, method="lower")
    )


def _fit_on_words(
    insult_words: pa.StringArray,
    clean_words: pa.StringArray,
    insult_weights: np.ndarray,
    clean_weights: np.ndarray,
    settings: SvmSettings,
    rng: np.random.Generator,
) -> KernelSum:
    """Fit the SVM on words sorted by importance, augmenting each insult with a copy that has a character inserted.

    The empty string is added as a negative example. It represents words that are not similar to any landmark,
    such as words in other scripts.
    """
    landmark_words = insult_words[: settings.n_landmarks // 2]
    clean_positions = np.linspace(
        0, 1, settings.n_landmarks - len(landmark_words)
    ) ** 2 * (len(clean_words) - 1)
    landmark_words = pa.concat_arrays(
        [landmark_words, clean_words.take(np.unique(clean_positions.astype(int)))]
    )
    feature_map = NystromMap(EncodedStrings(landmark_words, settings.decay))

    def obfuscate(word: str) -> str:
        pos = rng.integers(1, max(2, len(word)))
        return f"{word[:pos]}_{word[pos:]}"

    examples = pa.concat_arrays(
        [
            insult_words,
            pa.array(map(obfuscate, insult_words.to_pylist())),
            clean_words,
            pa.array([""]),
        ]
    )
    labels = np.repeat([1, -1], [2 * len(insult_words), len(clean_words) + 1])
    costs = settings.cost * np.concatenate(
        [insult_weights, insult_weights / 8, clean_weights, [len(clean_words)]]
    )
    coefficients = _fit_svm(
        feature_map.features(EncodedStrings(examples, settings.decay)), labels, costs
    )
    return feature_map.kernel_sum(coefficients[1:], float(coefficients[0]))


def _association_scores(
    words: pa.StringArray, toxic_doc_freq: np.ndarray, clean_doc_freq: np.ndarray
) -> np.ndarray:
    """Score words for the initial witness selection.

    A word's score is the highest Wilson lower bound on the toxic rate among its character n-grams.
    """
    lengths = pc.utf8_length(words).to_numpy() + 2
    code_points = np.frombuffer(
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} ".encode("utf-32-le"),
        np.uint32,
    )
    scores = np.zeros(len(words))
    for ngram_length in _MARKER_LENGTHS:
        n_ngrams = (lengths - ngram_length + 1).clip(0)
        word_idx = owners(n_ngrams)
        starts = lengths_to_offsets(lengths)[word_idx] + places(n_ngrams)
        hashes = np.zeros(len(word_idx), np.uint64)
        for pos in range(ngram_length):
            hashes = hashes * np.uint64(0x100000001B3) + code_points[pos:][starts]
        ngram_ids = pd.factorize(hashes)[0]
        n_toxic, n_clean = (
            np.bincount(ngram_ids, doc_freq[word_idx])
            for doc_freq in (toxic_doc_freq, clean_doc_freq)
        )
        total = (n_toxic + n_clean).clip(1)
        z = _CONFIDENCE_Z
        lower_bound = (
            n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * n_clean / total + z**2 / 4)
        ) / (total + z**2)
        np.maximum.at(scores, word_idx, lower_bound[ngram_ids])
    return scores


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the bias and weights of a squared-hinge SVM, using primal Newton steps (Keerthi and DeCoste, 2005)."""
    signed_features = (
        np.column_stack([np.ones(len(labels)), features]) * labels[:, None]
    )
    penalty = np.r_[0.01, np.ones(features.shape[1])]

    def objective(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2 + costs @ (1 - signed_features @ weights).clip(0) ** 2
        )

    weights = np.zeros(len(penalty))
    while True:
        is_support = signed_features @ weights < 1
        scaled = signed_features[is_support] * np.sqrt(costs[is_support, None])
        step = (
            np.linalg.solve(
                np.diag(penalty) + scaled.T @ scaled,
                np.sqrt(costs[is_support]) @ scaled,
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(12)), key=objective
        )
        if objective(new_weights) >= (1 - 1e-6) * objective(weights):
            return new_weights
        weights = new_weights


def _fit_logistic_curve(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on several margins. A small L2 penalty keeps the weights finite on separable classes."""
    weights = np.zeros(features.shape[1])
    penalty = 0.3 * np.eye(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - is_toxic) + penalty @ weights
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + penalty, gradient
        )
        weights -= step / max(1, np.abs(step).sum())
        if np.abs(step).max() < 1e-8:
            return weights


def _top_k_indices(values: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    eligible = np.flatnonzero(is_eligible)
    return eligible[np.argsort(-values[eligible], kind="stable")[:k]]


def _segment_maxima(values: np.ndarray, segments: Words) -> np.ndarray:
    """Return the maximum value in each token's segment."""
    is_nonempty = segments.counts > 0
    return np.repeat(
        np.maximum.reduceat(values, segments.offsets[:-1][is_nonempty]),
        segments.counts[is_nonempty],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
