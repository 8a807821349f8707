"""Train a linear classifier with positive-unlabelled (PU) learning, without negative examples.

The class prior (the fraction of positives in the unlabelled data) is estimated first (Garg et al.,
"Mixture Proportion Estimation and PU Learning", 2021). The negative-class risk is then the loss on
the unlabelled examples minus the prior times the loss on the positives. This estimator is unbiased,
and clipping it at zero prevents overfitting to the positives (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).
"""

from collections.abc import Callable

import numpy as np

TRAINING_STEPS = 400
LEARNING_RATE = 0.05

# Failure probability of the upper confidence bound used to estimate the prior.
_ERROR_RATE = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled examples.

    In a score range that contains only positives, the ratio of unlabelled to positive density
    equals the prior. This searches for such a range among the top scores of a positive-versus-
    unlabelled classifier. Scores are out-of-fold predictions from a two-fold split.
    """
    pos_scores = np.empty(len(positives))
    unl_scores = np.empty(len(unlabelled))
    for fold in (0, 1):
        weights = _fit_logistic_regression(
            positives[1 - fold :: 2], unlabelled[1 - fold :: 2]
        )
        pos_scores[fold::2], unl_scores[fold::2] = (
            positives[fold::2] @ weights,
            unlabelled[fold::2] @ weights,
        )
    pos_tail, unl_tail = (
        1 - np.searchsorted(np.sort(scores), pos_scores) / len(scores)
        for scores in (pos_scores, unl_scores)
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _ERROR_RATE) / (2 * len(scores)))
        for scores in (pos_scores, unl_scores)
    )
    best_idx = np.argmin((unl_tail + error_bound) / pos_tail)
    return float(min(1, unl_tail[best_idx] / pos_tail[best_idx]))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the sigmoid loss.

    The risk is prior * (1 - pos_mean) + max(0, unl_mean - prior * pos_mean), in terms of the mean
    positive and unlabelled scores. It is not convex, so the optimiser is warm-started from logistic
    regression. Starting from zero would converge to always predicting the majority class.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_mean, pos_grad = _compute_mean_score_and_gradient(positives, weights)
        unl_mean, unl_grad = _compute_mean_score_and_gradient(unlabelled, weights)
        neg_risk_grad = (
            unl_grad - prior * pos_grad if unl_mean > prior * pos_mean else 0
        )
        return neg_risk_grad - prior * pos_grad

    initial_weights = _fit_logistic_regression(positives, unlabelled)
    return _run_gradient_descent(
        compute_gradient, initial_weights, penalty=0.02 / np.sqrt(len(positives))
    )


def _compute_mean_score_and_gradient(
    examples: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score (the loss if the examples were labelled negative) and its gradient."""
    scores = sigmoid(examples @ weights)
    return scores.mean(), scores * (1 - scores) @ examples / len(examples)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression with balanced class weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unl_grad = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return unl_grad - sigmoid(-(positives @ weights)) @ positives / len(positives)

    initial_weights = np.zeros(positives.shape[1], positives.dtype)
    return _run_gradient_descent(
        compute_gradient, initial_weights, penalty=0.5 / np.sqrt(len(positives))
    )


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Run normalised gradient descent with momentum, linear step decay and an L2 penalty."""
    velocity = np.zeros_like(weights)
    for step in range(TRAINING_STEPS):
        velocity = 0.9 * velocity + gradient_fn(weights) + float(penalty) * weights
        step_size = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        weights = weights - step_size * velocity / (np.linalg.norm(velocity) + 1e-12)
    return weights
