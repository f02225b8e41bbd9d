"""A chain of logistic regression models, each using the probabilities from earlier models as extra features.

Read et al., "Classifier Chains for Multi-label Classification" (2009). Later models are trained on out-of-fold
probabilities from earlier ones, so their weights reflect how reliable those predictions are on unseen texts.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

# A term is selected for a category if its count there is more than this many standard deviations above chance.
MIN_EVIDENCE = 4.5

# Each weight has a Gaussian prior; these are the standard deviations for the non-term weights.
_STYLE_FEATURE_SCALE = 2.0
_INTERCEPT_SCALE = 10.0

# Small training sets get several dropout copies; otherwise chance would decide which terms appear in isolation.
_AUGMENTED_TEXTS = 20_000
_MAX_COPIES = 16

_NEWTON_STEPS = 25
_GRADIENT_STEPS = 30


@dataclass(frozen=True)
class Features:
    """Sparse term features and dense numeric features for a set of texts.

    Text ``rows[i]`` contains term ``terms[i]``, one of ``term_count`` terms. ``measures`` has one row per text.
    """

    rows: np.ndarray
    terms: np.ndarray
    term_count: int
    measures: np.ndarray

    def where(self, row_mask: np.ndarray) -> "Features":
        entry_mask = row_mask[self.rows]
        new_row_indices = np.cumsum(row_mask) - 1
        return Features(
            new_row_indices[self.rows[entry_mask]],
            self.terms[entry_mask],
            self.term_count,
            self.measures[row_mask],
        )

    def with_measure(self, values: np.ndarray) -> "Features":
        return replace(self, measures=np.column_stack([self.measures, values]))

    def with_thinned_copies(self, num_copies: int) -> "Features":
        """Append ``num_copies`` copies of every text, each with 50% term dropout."""
        copy_indices, entry_indices = np.nonzero(
            np.random.default_rng(0).random((num_copies, len(self.rows))) < 0.5
        )
        rows = np.append(
            self.rows,
            self.rows[entry_indices] + (copy_indices + 1) * len(self.measures),
        )
        measures = np.tile(self.measures, (num_copies + 1, 1))
        return Features(
            rows,
            np.append(self.terms, self.terms[entry_indices]),
            self.term_count,
            measures,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logits ``X @ weights``. Weights are ordered as terms, dense features, then the intercept."""
        term_scores = np.bincount(self.rows, weights[self.terms], len(self.measures))
        return term_scores + self.measures @ weights[self.term_count : -1] + weights[-1]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ values``, the transpose of ``scores``, giving one feature-weighted sum per weight."""
        term_totals = np.bincount(self.terms, values[self.rows], self.term_count)
        return np.concatenate([term_totals, values @ self.measures, [values.sum()]])


def fit_chain(
    features: Features, labels: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Fit one model per column of ``labels`` (0, 1 or NaN for unlabelled) and return their weights in order."""
    chain = []
    for label in labels.T:
        has_label = ~np.isnan(label)
        chain.append(_fit_logistic(features.where(has_label), label[has_label]))
        if len(chain) < labels.shape[1]:
            features = features.with_measure(
                predict_out_of_fold(features, label, folds)
            )
    return chain


def predict_out_of_fold(
    features: Features, label: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each text's probability using a model trained on the other folds."""
    probabilities = np.zeros(len(label))
    for fold in np.unique(folds):
        holdout_mask = folds == fold
        train_mask = ~holdout_mask & ~np.isnan(label)
        weights = _fit_logistic(features.where(train_mask), label[train_mask])
        probabilities[holdout_mask] = _sigmoid(
            features.where(holdout_mask).scores(weights)
        )
    return probabilities


def predict_chain(chain: list[np.ndarray], features: Features) -> np.ndarray:
    """Return predicted probabilities with one row per text and one column per model."""
    for weights in chain:
        features = features.with_measure(_sigmoid(features.scores(weights)))
    return features.measures[:, -len(chain) :]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(features: Features, label: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression using the truncated Newton method.

    If only one class is present, the model predicts it with probability 1.
    """
    num_weights = features.term_count + features.measures.shape[1] + 1
    if not label.any() or label.all():
        return np.append(np.zeros(num_weights - 1), np.inf if label.any() else -np.inf)
    non_term_scales = [_STYLE_FEATURE_SCALE] * features.measures.shape[1] + [
        _INTERCEPT_SCALE
    ]
    scale = np.append(_compute_term_scales(features, label), non_term_scales)
    # Predictive terms tend to co-occur. Dropout keeps each one predictive when it appears alone.
    num_copies = int(np.clip(_AUGMENTED_TEXTS // len(label), 1, _MAX_COPIES))
    sample_weight = np.repeat([1, *[1 / num_copies] * num_copies], len(label))
    features, label = features.with_thinned_copies(num_copies), np.tile(
        label, num_copies + 1
    )

    def loss(coef: np.ndarray) -> float:
        logits = features.scores(coef * scale)
        return (
            sample_weight @ (np.logaddexp(0, logits) - logits * label) + coef @ coef / 2
        )

    coef = np.zeros(num_weights)
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(features.scores(coef * scale))
        gradient = features.totals(sample_weight * (fitted - label)) * scale + coef
        if np.abs(gradient).max() < 1e-2:
            break

        def apply_hessian(
            direction: np.ndarray,
            variance: np.ndarray = sample_weight * fitted * (1 - fitted),
        ) -> np.ndarray:
            return (
                features.totals(variance * features.scores(direction * scale)) * scale
                + direction
            )

        step = _solve_conjugate_gradient(apply_hessian, gradient)
        current_loss = loss(coef)
        while loss(coef - step) > current_loss:
            step /= 2
        coef -= step
    return coef * scale


def _compute_term_scales(features: Features, label: np.ndarray) -> np.ndarray:
    """Compute per-term log-count ratios, so predictive terms are penalised less (Wang and Manning, 2012)."""
    pos_rate = label.mean()
    pos_counts, neg_counts = (
        features.totals(indicator)[: features.term_count]
        for indicator in (label, 1 - label)
    )
    doc_freq = pos_counts + neg_counts
    is_significant = pos_counts - doc_freq * pos_rate > MIN_EVIDENCE * np.sqrt(
        doc_freq * pos_rate * (1 - pos_rate)
    )
    return np.where(
        is_significant,
        np.log((pos_counts / pos_rate + 2) / (neg_counts / (1 - pos_rate) + 2)),
        0,
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite matrix."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 1e-3 * (rhs @ rhs):
            break
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
