"""Flat weight vector utilities and a gradient descent optimizer for small neural networks."""

import math
from collections.abc import Mapping
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def weight_count(shapes: Shapes) -> int:
    return sum(map(math.prod, shapes.values()))


def named_views(weights: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Return named matrix views of the weight vector. Writing to a view modifies the vector."""
    parts = (
        weights[start:end]
        for start, end in pairwise(
            accumulate(map(math.prod, shapes.values()), initial=0)
        )
    )
    return SimpleNamespace(
        **{
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the paper's default decay rates."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights in place."""
        # The epsilon keeps the moment estimates of unused weights out of the subnormal range, which is slow.
        gradient = gradient + 1e-15
        self.steps += 1
        buffer = np.square(gradient)
        for moment, value, one_minus_beta in (
            (self.square, buffer, 0.001),
            (self.mean, gradient, 0.1),
        ):
            value -= moment
            value *= one_minus_beta
            moment += value
        step_size = self.rate * math.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        update = np.multiply(self.mean, step_size, out=gradient)
        denominator = np.sqrt(self.square, out=buffer)
        denominator += 1e-8
        update /= denominator
        self.weights -= update
