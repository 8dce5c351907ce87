"""Per-block statistics and the update rule for fitting with Newton's method.

With a dozen features, the full Hessian of the loss is only a few thousand sums. Using it, a fit
converges in about six passes over the data, and because all statistics are additive, many models
can share a pass. See ``fitting`` for the objective.
"""

from dataclasses import dataclass, replace

import numpy as np

from cellargrade.frames import register_pickle_by_value

register_pickle_by_value(__name__)

# Samples per matrix product, small enough for intermediate arrays to fit in the CPU cache.
CHUNK_SIZE = 2048

# A fit stops when the next step's predicted decrease in the objective is below its tolerance.
TOLERANCE = 1e-7
FULL_PRECISION_TOLERANCE = 1e-20

# Smaller changes in the objective are indistinguishable from floating-point summation error.
_ROUNDOFF_TOLERANCE = 1e-13

# Scaled by the gradient norm, this limits intercept steps to about 30 and vanishes at convergence.
INTERCEPT_DAMPING = 0.03


@dataclass(frozen=True)
class Moments:
    """Per-feature mean, sum of squared deviations, min and max, plus per-class row counts."""

    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray, n_classes: int) -> "Moments":
        values, labels = block[:-1], block[-1].astype(int)
        mean = values.mean(axis=1)
        sum_of_squares = np.square(values - mean[:, None]).sum(axis=1)
        counts = np.bincount(labels, minlength=n_classes)
        return cls(mean, sum_of_squares, values.min(axis=1), values.max(axis=1), counts)

    @classmethod
    def from_vector(cls, vector: np.ndarray, n_features: int) -> "Moments":
        return cls(*np.split(vector, n_features * np.arange(1, 5)))

    def to_vector(self) -> np.ndarray:
        return np.concatenate(
            [self.mean, self.squares, self.low, self.high, self.class_counts]
        )

    def __add__(self, other: "Moments") -> "Moments":
        delta = other.mean - self.mean
        other_weight = other.n_rows / (self.n_rows + other.n_rows)
        return Moments(
            self.mean + delta * other_weight,
            self.squares + other.squares + delta**2 * self.n_rows * other_weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.class_counts + other.class_counts,
        )

    @property
    def n_rows(self) -> int:
        return int(self.class_counts.sum())

    @property
    def classes(self) -> list[int]:
        return np.flatnonzero(self.class_counts).tolist()

    @property
    def std_dev(self) -> np.ndarray:
        """Sample standard deviations, exactly 0 for a constant feature."""
        sample_std = np.sqrt(self.squares / max(self.n_rows - 1, 1))
        return np.where(self.low < self.high, sample_std, 0.0)


@dataclass(frozen=True)
class TrialParameters:
    """Candidate parameters: weights on standardised features and an intercept for each class."""

    classes: list[int]
    mean: np.ndarray
    scale: np.ndarray
    point: np.ndarray

    def sums(self, block: np.ndarray) -> np.ndarray:
        """Return log loss, gradient and Hessian terms as one vector, additive across blocks."""
        offsets = range(0, block.shape[1], CHUNK_SIZE)
        return sum(
            self._chunk_sums(block[:, start : start + CHUNK_SIZE]) for start in offsets
        )

    def _chunk_sums(self, chunk: np.ndarray) -> np.ndarray:
        inputs = np.ones(chunk.shape)
        inputs[:-1] = (chunk[:-1] - self.mean[:, None]) * self.scale[:, None]
        label_indices = np.searchsorted(self.classes, chunk[-1]), np.arange(
            chunk.shape[1]
        )

        margins = self.point @ inputs
        margins -= margins.max(axis=0)
        exp_margins = np.exp(margins)
        sum_exp = exp_margins.sum(axis=0)
        loss = np.log(sum_exp).sum() - margins[label_indices].sum()

        probabilities = exp_margins / sum_exp
        hessian_terms = _pair_products(probabilities) @ _pair_products(inputs).T
        probabilities[label_indices] -= 1
        return np.concatenate(
            [[loss], (probabilities @ inputs.T).ravel(), hessian_terms.ravel()]
        )


def _pair_products(matrix: np.ndarray) -> np.ndarray:
    """Multiply rows i and j elementwise for every i <= j, in ``np.triu_indices`` order."""
    size = len(matrix)
    products = np.empty((size * (size + 1) // 2, matrix.shape[1]))
    offset = 0
    for i in range(size):
        np.multiply(matrix[i], matrix[i:], out=products[offset : offset + size - i])
        offset += size - i
    return products


def _pair_indices(size: int) -> np.ndarray:
    """Return a symmetric matrix mapping (i, j) to its row in the ``_pair_products`` output."""
    indices = np.zeros((size, size), dtype=int)
    indices[np.triu_indices(size)] = np.arange(size * (size + 1) // 2)
    return np.maximum(indices, indices.T)


def _hessian(hessian_terms: np.ndarray, n_classes: int, n_inputs: int) -> np.ndarray:
    """Assemble the Hessian of the loss from the sums of ``p[k] * p[l] * x[i] * x[j]``."""
    pair_sums = hessian_terms.reshape(-1, n_inputs * (n_inputs + 1) // 2)
    blocks = -pair_sums[_pair_indices(n_classes)][:, :, _pair_indices(n_inputs)]
    # Probabilities sum to 1, so each diagonal block is the negated sum of the others in its row.
    diagonal = np.arange(n_classes)
    blocks[diagonal, diagonal] = 0
    blocks[diagonal, diagonal] = -blocks.sum(axis=1)
    return blocks.transpose(0, 2, 1, 3).reshape(n_classes * n_inputs, -1)


class Search:
    """Newton's method optimiser for one model, over the classes present in its training data.

    Evaluate ``trial`` on the training rows and pass the sums to ``advance``, until ``done``. If a
    step increases the objective, as outliers can cause, a backtracking line search shortens it.
    """

    def __init__(
        self, moments: Moments, reg_param, max_iter, tolerance=TOLERANCE, start=None
    ):
        """``start`` is an optional (intercepts, weights) warm start for the classes present."""
        self.moments = moments
        self.classes = moments.classes
        self.max_iter = max_iter
        self.tolerance = tolerance
        self.objective = np.inf
        self.iterations = 0
        self.done = False
        self._slope = np.inf

        std_dev = moments.std_dev
        self._scale = np.divide(
            1, std_dev, out=np.zeros_like(std_dev), where=std_dev > 0
        )
        self._penalty = np.tile(
            [reg_param] * len(std_dev) + [0.0], (len(self.classes), 1)
        )

        # Without a warm start, begin with the intercept-only model that predicts the class priors.
        priors = moments.class_counts[self.classes] / moments.n_rows
        self._blind = np.zeros(self._penalty.shape)
        self._entropy = -priors @ np.log(priors)
        self._blind[:, -1] = np.log(priors)
        self._point = self._blind
        if start is not None:
            intercepts, weights = map(np.array, start)
            point = np.column_stack(
                [weights * std_dev, intercepts + weights @ moments.mean]
            )
            # Softmax is shift-invariant, so centre across classes to minimise the penalty.
            self._point = point - point.mean(axis=0)
        self.trial = TrialParameters(
            self.classes, moments.mean, self._scale, self._point
        )

    def advance(self, sums: np.ndarray) -> None:
        point = self.trial.point
        loss, gradient, hessian_terms = np.split(
            sums / self.moments.n_rows, [1, 1 + point.size]
        )
        objective = float(loss[0] + (self._penalty * point**2).sum() / 2)
        if not np.isfinite(sums).all():
            raise ArithmeticError(
                "Feature values are too large for the objective to be computed"
            )

        if objective <= self.objective * (1 + _ROUNDOFF_TOLERANCE):
            self._point, self.objective, prev_slope = point, objective, self._slope
            self._aim(
                gradient.reshape(point.shape) + self._penalty * point, hessian_terms
            )
            converged = (
                self._slope / 2 < self.tolerance
                or prev_slope <= self._slope < _ROUNDOFF_TOLERANCE
            )
            self.done = converged or self.iterations == self.max_iter
            self.iterations += not self.done
        else:
            # Backtrack, choosing the step length by quadratic interpolation.
            factor = np.clip(
                self._slope / 2 / (objective - self.objective + self._slope), 0.1, 0.5
            )
            self._step, self._slope = self._step * factor, self._slope * factor
            self.done = self._slope < FULL_PRECISION_TOLERANCE
        self.trial = replace(self.trial, point=self._point - self._step)

    def _aim(self, gradient: np.ndarray, hessian_terms: np.ndarray) -> None:
        """Compute the next step. Its slope is about twice the predicted objective decrease."""
        # The mean gradient across classes is only floating-point error, so remove it.
        gradient = (gradient - gradient.mean(axis=0)).ravel()
        if self.objective > 2 * self._entropy:
            # A start this poor saturates the probabilities, making the Hessian unreliable.
            step = (self._point - self._blind).ravel()
        else:
            # Regularisation bounds the weight steps. Intercepts are unregularised, so damp them.
            diagonal = self._penalty + 1e-12
            diagonal[:, -1] += INTERCEPT_DAMPING * np.linalg.norm(gradient)
            hessian = _hessian(hessian_terms, *diagonal.shape) + np.diag(
                diagonal.ravel()
            )
            step = np.linalg.solve(hessian, gradient)
        self._step, self._slope = step.reshape(self._point.shape), gradient @ step

    @property
    def weights(self) -> np.ndarray:
        """The best weights so far on the original feature scale, one row per ``classes`` entry."""
        return np.where(self._scale > 0, self._point[:, :-1] * self._scale, 0.0)

    @property
    def intercepts(self) -> np.ndarray:
        return self._point[:, -1] - self.weights @ self.moments.mean
