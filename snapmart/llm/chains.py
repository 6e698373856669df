"""Classifier chains of sparse logistic regression models.

See Read et al., "Classifier Chains for Multi-label Classification" (2011). Each link predicts one
category from a text's terms and the probabilities predicted by earlier links. Training uses
out-of-fold probabilities to avoid target leakage, which would make a link rely on them more
than their accuracy on unseen texts justifies.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 0.02
_MAX_NEWTON_STEPS = 40
_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])

    def masked(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with entries outside the selected rows and columns set to zero."""
        mask = row_mask[self.row] & column_mask[self.column]
        return SparseRows(
            self.row[mask], self.column[mask], self.value[mask], self.shape
        )


class LinkClassifier(NamedTuple):
    """One category's weights for the terms and the context (intercept and earlier probabilities)."""

    term_weights: np.ndarray
    context_weights: np.ndarray

    def predict(self, terms: SparseRows, context: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row."""
        return _sigmoid(terms.times(self.term_weights) + context @ self.context_weights)


def predict_chain(links: Sequence[LinkClassifier], terms: SparseRows) -> np.ndarray:
    """Return predicted probabilities, with one column per link."""
    context = np.ones((terms.shape[0], 1))
    for link in links:
        context = np.column_stack((context, link.predict(terms, context)))
    return context[:, 1:]


def fit_chain(
    terms: SparseRows, labels: np.ndarray, folds: np.ndarray, term_masks: np.ndarray
) -> tuple[list[LinkClassifier], np.ndarray]:
    """Fit a link for each column of ``labels``; return them and the out-of-fold probabilities.

    ``term_masks[category, fold]`` selects the terms a model may use when that fold is held out.
    The last fold is empty, so its model is trained on all examples and becomes the final one.
    """
    links, context = [], np.ones((len(labels), 1))
    for label, masks_by_fold in zip(labels.T, term_masks):
        oof_probabilities = np.zeros(len(labels))
        for fold, term_mask in enumerate(masks_by_fold):
            train_mask = folds != fold
            link = _fit_link(
                terms.masked(train_mask, term_mask), context, label, train_mask
            )
            oof_probabilities[~train_mask] = link.predict(terms, context)[~train_mask]
        links.append(link)
        context = np.column_stack((context, oof_probabilities))
    return links, context[:, 1:]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_link(
    terms: SparseRows, context: np.ndarray, label: np.ndarray, train_mask: np.ndarray
) -> LinkClassifier:
    """Fit ridge logistic regression with Newton's method on terms scaled by their log-count ratio.

    The scaling (Wang and Manning, 2012) allows large weights for rare but discriminative terms.
    """
    num_terms = terms.shape[1]
    prior = (label[train_mask].sum() + 1) / (train_mask.sum() + 2)
    positives = np.bincount(terms.column, label[terms.row], num_terms)
    negatives = np.bincount(terms.column, ~label[terms.row], num_terms)
    log_count_ratio = np.log((positives / prior + 1) / (negatives / (1 - prior) + 1))
    scaled = terms._replace(value=terms.value * log_count_ratio[terms.column])

    def matvec(weights: np.ndarray) -> np.ndarray:
        return scaled.times(weights[:num_terms]) + context @ weights[num_terms:]

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        return np.append(
            scaled.transposed().times(row_values), (row_values * train_mask) @ context
        )

    def compute_loss(weights: np.ndarray) -> float:
        losses = np.logaddexp(0, np.where(label, -1, 1) * matvec(weights))
        return losses @ train_mask + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(num_terms + context.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _sigmoid(matvec(weights))
        gradient = rmatvec(probabilities - label) + _L2_PENALTY * weights
        if np.abs(gradient).max() < _TOLERANCE:
            break
        variance = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: rmatvec(variance * matvec(v)) + _L2_PENALTY * v, gradient
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return LinkClassifier(weights[:num_terms] * log_count_ratio, weights[num_terms:])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(len(rhs)):
        residual_sq_norm = residual @ residual
        product = matvec(direction)
        step_size = residual_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * rhs @ rhs:
            break
        direction = residual + residual @ residual / residual_sq_norm * direction
    return solution
