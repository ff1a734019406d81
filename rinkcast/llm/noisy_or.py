"""Noisy-OR multiple-instance logistic regression, trained on bag-level labels.

An instance is positive with probability sigmoid(bias + sum of its feature weights). A bag is
positive if at least one of its instances is (Viola et al. 2005).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters. The penalties are added to the log loss summed over all bags."""

    l1_penalty: float = 0.3
    l2_penalty: float = 0.01
    n_steps: int = 400
    step_size: float = 0.2


class Bags(NamedTuple):
    """Sparse training data. Each bag has a label in [0, 1] and `n_plain` featureless instances.

    `owners` maps each remaining instance to its bag. `instances` and `cues` are parallel arrays of
    instance and feature indices, with one entry per active feature of an instance.
    """

    labels: np.ndarray
    n_plain: np.ndarray
    owners: np.ndarray
    instances: np.ndarray
    cues: np.ndarray


def hazard(logits: np.ndarray) -> np.ndarray:
    """Return -log P(negative) per instance. A bag's hazard is the sum over its instances."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to positive-class probabilities."""
    return -np.expm1(-hazards)


def loss_gradient(bags: Bags, parameters: np.ndarray) -> np.ndarray:
    """Return the gradient of the summed log loss with respect to the weights, then the bias."""
    weights, bias = parameters[:-1], parameters[-1]
    instance_hazards = hazard(
        bias + np.bincount(bags.instances, weights[bags.cues], len(bags.owners))
    )
    bag_hazards = bags.n_plain * hazard(bias) + np.bincount(
        bags.owners, instance_hazards, len(bags.labels)
    )
    hazard_grad = 1 - bags.labels / np.maximum(
        hazard_to_probability(bag_hazards), np.finfo(float).tiny ** 0.5
    )
    logit_grad = hazard_grad[bags.owners] * hazard_to_probability(instance_hazards)
    bias_grad = logit_grad.sum() + hazard_grad @ bags.n_plain * hazard_to_probability(
        hazard(bias)
    )
    return np.append(
        np.bincount(bags.cues, logit_grad[bags.instances], len(weights)), bias_grad
    )


def fit_noisy_or(
    bags: Bags, n_features: int, settings: FitSettings
) -> tuple[np.ndarray, float]:
    """Fit and return the feature weights and bias, using Adam with linear learning rate decay.

    Weights are constrained to be non-negative so that benign words cannot mask a positive feature.
    """
    n_instances = bags.n_plain.sum() + len(bags.owners)
    base_rate = (bags.labels.sum() + 0.01) / (n_instances + 100)
    parameters = np.append(np.zeros(n_features), np.log(base_rate))
    moment1, moment2 = np.zeros((2, n_features + 1))
    for step in range(1, settings.n_steps + 1):
        gradient = loss_gradient(bags, parameters)
        gradient[:-1] += settings.l1_penalty + settings.l2_penalty * parameters[:-1]
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= (
            settings.step_size * (1 - (step - 1) / settings.n_steps) * direction
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
