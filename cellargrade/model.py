"""Coefficients of a fitted classifier, and the default training hyperparameters."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

# Default iteration limit and L2 regularization strength.
MAX_ITER = 20
REG_PARAM = 0.05

# Subtracted from the lowest intercept for classes with no training rows: a probability near 1e-22.
ABSENT_CLASS_GAP = 50.0


@dataclass(frozen=True)
class Model:
    """Multinomial logistic regression in which class ``k`` represents grade ``k``.

    A class's margin is its intercept plus the dot product of its weights and the feature values.
    Weights follow the order of ``features`` and apply to unscaled values.
    """

    features: Sequence[str]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]
    model_id: int | None = None

    def __post_init__(self):
        object.__setattr__(self, "features", tuple(self.features))
        object.__setattr__(self, "intercepts", tuple(map(float, self.intercepts)))
        object.__setattr__(
            self, "weights", tuple(tuple(map(float, w)) for w in self.weights)
        )
        if not self.intercepts or len(self.weights) != self.n_classes:
            raise ValueError(
                "A model needs one intercept and one weight list per class"
            )
        if any(len(weights) != len(self.features) for weights in self.weights):
            raise ValueError("Every weight list needs one weight per feature")
        if not all(
            math.isfinite(x) for row in (self.intercepts, *self.weights) for x in row
        ):
            raise ValueError("A model's intercepts and weights must be finite")

    @classmethod
    def of_classes(
        cls, features, classes, intercepts, weights, n_classes=None
    ) -> "Model":
        """Build a model fitted on ``classes`` only. Other classes get negligible probability."""
        class_params = dict(zip(classes, zip(intercepts, weights)))
        absent_params = (min(intercepts) - ABSENT_CLASS_GAP, [0.0] * len(features))
        params = [
            class_params.get(k, absent_params)
            for k in range(n_classes or max(classes) + 1)
        ]
        return cls(features, *zip(*params))

    @property
    def n_classes(self) -> int:
        return len(self.intercepts)

    def for_classes(
        self, classes: Sequence[int]
    ) -> tuple[list[float], list[Sequence[float]]]:
        """Return the intercepts and weights for ``classes``, with zeros for unknown classes."""
        class_params = dict(enumerate(zip(self.intercepts, self.weights)))
        params = [
            class_params.get(k, (0.0, [0.0] * len(self.features))) for k in classes
        ]
        return [intercept for intercept, _ in params], [
            weights for _, weights in params
        ]

    def in_order(self, features: Sequence[str]) -> "Model":
        """Return a copy of the model with its weights reordered by name to match ``features``."""
        if sorted(features) != sorted(self.features):
            raise ValueError(
                f"The model has features {self.features}, not {tuple(features)}"
            )
        indices = [self.features.index(feature) for feature in features]
        weights = [[row[index] for index in indices] for row in self.weights]
        return replace(self, features=features, weights=weights)
