"""Shared utilities for the trained classifiers."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates named parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.parameters = parameters
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self.steps = 0

    def step(self, gradients: dict[str, np.ndarray], lr: float) -> None:
        self.steps += 1
        lr *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            self.parameters[name] -= (
                lr * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
