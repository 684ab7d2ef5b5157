"""L2-regularised logistic regression by Newton's method.

With a few dozen features the Hessian is small, and Newton reaches the optimum in under ten passes where a
quasi-Newton solver takes about a hundred.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import ClassVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from letterlake.learning.arrays import Arrays, sum_over_blocks
from letterlake.learning.preparation import FeatureLayout
from letterlake.learning.training_data import TrainingData

MAX_PASSES = 100

# Convergence is quadratic, so after a step this small the error is about its square.
STEP_TOLERANCE = 1e-4

# All fits of a subset work on this many rows before the next, so that their scratch arrays stay in the CPU cache.
BLOCK_ROWS = 1_000

# Where the other fits have this many rows in all, the passes they save by starting from the optimum of the largest fit
# outweigh those it makes alone.
WARM_START_ROWS = 10_000_000


@dataclass(frozen=True)
class LogisticParams:
    """Minimises `c` times the summed log loss plus half the sum of squared coefficients."""

    c: float = 1.0
    balanced: bool = False
    max_fit_rows: ClassVar[None] = None


@dataclass(frozen=True)
class LinearScorer:
    """A fitted logistic regression over prepared features."""

    coefficients: np.ndarray
    intercept: float
    log_odds: ClassVar[bool] = True

    def score(self, matrix: np.ndarray) -> np.ndarray:
        # Feature by feature, so that equal rows get exactly equal scores; a BLAS product does not promise that.
        return sum(map(np.multiply, matrix.T, self.coefficients), start=self.intercept)

    def score_column(self, layout: FeatureLayout) -> Column:
        """The log-odds as plain column arithmetic; a category costs one array lookup."""
        weights = iter(self.coefficients.tolist())
        terms = [
            f"{float(self.intercept)!r}D",
            *[f"{next(weights)!r}D * {scale.sql()}" for scale in layout.scales],
        ]
        for column, names in layout.indicators.items():
            by_slot = ", ".join(
                f"{weight!r}D" for weight in [0.0, *islice(weights, len(names))]
            )
            terms.append(f"array({by_slot})[{layout.slot_sql(column)} + 1]")
        return F.expr(" + ".join(terms))


class _NewtonSolver:
    """The state of one fit. The last parameter is the intercept, which is not penalised."""

    def __init__(self, subset: int, loss_weights: np.ndarray, feature_count: int):
        self.subset = subset
        self.loss_weights = loss_weights
        self.parameters = np.zeros(feature_count + 1)
        self.step = np.full(feature_count + 1, math.inf)
        self.objective = math.inf

    @property
    def converged(self) -> bool:
        return np.abs(self.step).max() < STEP_TOLERANCE

    def terms(self, design: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The loss of these rows, followed by its gradient and Hessian. A row is a column of `design` and ends in 1."""
        weight = self.loss_weights[labels]
        log_odds = self.parameters @ design
        loss_if_negative = np.logaddexp(0.0, log_odds)
        probability = np.exp(log_odds - loss_if_negative)
        loss = weight @ (loss_if_negative - labels * log_odds)
        gradient = design @ (weight * (probability - labels))
        weighted = design * np.sqrt(weight * probability * (1 - probability))
        return np.concatenate([[loss], gradient, (weighted @ weighted.T).ravel()])

    def advance(self, totals: np.ndarray) -> None:
        derivatives = totals[1:].reshape(-1, len(self.parameters))
        loss = totals[0]
        gradient = derivatives[0]
        hessian = derivatives[1:]
        penalised = np.append(np.ones(len(gradient) - 1), 0.0)
        objective = loss + penalised @ self.parameters**2 / 2
        if objective > self.objective * (1 + 1e-12):
            # The last step overshot: go half of it back.
            self.step = self.step / 2
            self.parameters = self.parameters - self.step
            return
        self.objective = objective
        self.step = -np.linalg.solve(
            hessian + np.diag(penalised), gradient + penalised * self.parameters
        )
        self.parameters = self.parameters + self.step


def _newton_terms(
    searches: Sequence[_NewtonSolver], layouts: Sequence[FeatureLayout], batch: Arrays
) -> Iterator[np.ndarray]:
    for subset, group in groupby(searches, attrgetter("subset")):
        rows = np.flatnonzero(batch["fitted"][:, subset])
        own = list(group)
        matrix = layouts[subset].matrix(batch, rows)
        labels = batch["label"][rows]
        totals = [0.0] * len(own)
        cuts = range(BLOCK_ROWS, len(rows), BLOCK_ROWS)
        for part, outcomes in zip(
            np.split(matrix, cuts), np.split(labels, cuts), strict=True
        ):
            design = np.vstack([part.T, np.ones(len(part))])
            for number, search in enumerate(own):
                totals[number] += search.terms(design, outcomes)
        yield from totals


def _run_until_converged(data: TrainingData, searches: Sequence[_NewtonSolver]) -> None:
    for _ in range(MAX_PASSES):
        running = [search for search in searches if not search.converged]
        if not running:
            return
        for search, totals in zip(
            running,
            sum_over_blocks(data.rows, partial(_newton_terms, running, data.layouts)),
            strict=True,
        ):
            search.advance(totals)
    raise RuntimeError(f"logistic regression did not converge in {MAX_PASSES} passes")


def _warm_start_from_largest(
    data: TrainingData, searches: Sequence[_NewtonSolver]
) -> None:
    """Each objective has a single optimum, so the start changes only how many passes it takes to get there."""
    rows = [data.row_count(search.subset) for search in searches]
    if sum(rows) - max(rows, default=0) < WARM_START_ROWS:
        return
    largest = searches[np.argmax(rows)]
    _run_until_converged(data, [largest])
    *coefficients, intercept = largest.parameters
    known = dict(zip(data.layouts[largest.subset].names, coefficients, strict=True))
    for search in searches:
        if search is not largest:
            names = data.layouts[search.subset].names
            search.parameters = np.array(
                [*[known.get(name, 0.0) for name in names], intercept]
            )


def fit_logistic(
    data: TrainingData, requests: Sequence[tuple[int, LogisticParams]]
) -> list[LinearScorer]:
    """Fit each (subset, rule) to its optimum; all fits share their passes."""
    searches = [
        _NewtonSolver(
            subset,
            rule.c * data.class_weights(subset, rule.balanced),
            len(data.layouts[subset].names),
        )
        for subset, rule in requests
    ]
    _warm_start_from_largest(data, searches)
    _run_until_converged(data, searches)
    return [
        LinearScorer(search.parameters[:-1], search.parameters[-1])
        for search in searches
    ]
