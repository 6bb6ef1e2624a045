"""Train linear classifiers. A model is an array of weights followed by the intercept."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class TrainingData(NamedTuple):
    """Local or distributed feature rows. ``totals(model, label)`` returns the summed loss followed by its gradient."""

    size: int
    width: int
    totals: Callable[[np.ndarray, int], np.ndarray]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def log_odds(model: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the model's margin for each feature row."""
    return features @ model[:-1] + model[-1]


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float = 1.0, steps: int = 25
) -> np.ndarray:
    """Fit logistic regression to targets in [0, 1] using Newton's method. Empty input yields all-zero weights."""
    design_matrix = np.column_stack(
        [features.astype(np.float64), np.ones(len(features))]
    )
    penalty = np.append(np.full(features.shape[1], ridge), ridge / 100)
    model = np.zeros(design_matrix.shape[1])

    def compute_loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalty @ weights**2 / 2
        )

    for _ in range(steps):
        probabilities = sigmoid(design_matrix @ model)
        weighted_matrix = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        newton_step = np.linalg.solve(
            weighted_matrix.T @ weighted_matrix + np.diag(penalty),
            design_matrix.T @ (probabilities - targets) + penalty * model,
        )
        if np.abs(newton_step).max() < 1e-3:
            break
        model = min(
            (model - step_size * newton_step for step_size in (1, 0.5, 0.1)),
            key=compute_loss,
        )
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to one or more margin columns. Label smoothing prevents overconfidence on small samples."""
    positive_count = labels.sum()
    targets = np.where(
        labels == 1,
        (positive_count + 1) / (positive_count + 2),
        1 / (len(labels) - positive_count + 2),
    )
    return fit_logistic(margins, targets, ridge=0.1)


def fit_positive_unlabelled(
    positive: TrainingData | np.ndarray,
    unlabelled: TrainingData | np.ndarray,
    prior: float,
    ridge: float = 0.01,
    steps: int = 300,
) -> np.ndarray:
    """Minimize the non-negative positive-unlabelled logistic risk with Adam, keeping all weights non-negative.

    ``prior`` is the fraction of positives in the unlabelled data, so the negative-class risk is the unlabelled risk
    minus ``prior`` times the positive risk, both evaluated with negative labels. Overfitting to the positives drives
    this estimate below zero, which triggers a gradient ascent step on it. See Kiryo, Niu, du Plessis and Sugiyama,
    "Positive-unlabeled learning with non-negative risk estimator" (2017).
    """
    positive, unlabelled = (
        data if isinstance(data, TrainingData) else _dense_training_data(data)
        for data in (positive, unlabelled)
    )
    model = np.append(np.zeros(positive.width), np.log(prior / (1 - prior)))
    if not positive.size or not unlabelled.size:
        return model

    def compute_risk_and_grad(
        data: TrainingData, label: int
    ) -> tuple[float, np.ndarray]:
        means = data.totals(model, label) / data.size
        return means[0], means[1:]

    first_moment = np.zeros_like(model)
    second_moment = np.zeros_like(model)
    for step in range(1, steps + 1):
        (unlabelled_risk, unlabelled_grad), (pos_as_neg_risk, pos_as_neg_grad) = (
            compute_risk_and_grad(unlabelled, 0),
            compute_risk_and_grad(positive, 0),
        )
        negative_risk_grad = unlabelled_grad - prior * pos_as_neg_grad
        grad = (
            prior * compute_risk_and_grad(positive, 1)[1] + negative_risk_grad
            if unlabelled_risk >= prior * pos_as_neg_risk
            else -negative_risk_grad
        )
        grad[:-1] += ridge / positive.size * model[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        model -= 0.1 * (1 - step / steps) * direction
        model[:-1] = np.maximum(model[:-1], 0)
    return model


def _dense_training_data(features: np.ndarray) -> TrainingData:
    def compute_loss_and_grad(model: np.ndarray, label: int) -> np.ndarray:
        margins = log_odds(model, features)
        errors = sigmoid(margins) - label
        return np.concatenate(
            [
                [np.sum(np.logaddexp(0, margins) - label * margins)],
                errors @ features,
                [errors.sum()],
            ]
        )

    return TrainingData(*features.shape, compute_loss_and_grad)
