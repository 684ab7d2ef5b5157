"""Supported classifier families, their hyperparameter search spaces, and a common entry point for fitting them."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from letterlake.errors import SingleClassError
from letterlake.learning.boosting import BoostingParams, fit_boosting
from letterlake.learning.extra_trees import ExtraTreesParams, fit_extra_trees
from letterlake.learning.forest import RandomForestParams, fit_forest
from letterlake.learning.logistic import LogisticParams, fit_logistic
from letterlake.learning.training_data import Scorer, TrainingData
from letterlake.learning.trees import MAX_TREE_DEPTH, TreeParams
from letterlake.session import run_concurrently
from letterlake.settings import SEED

ModelParams = LogisticParams | TreeParams

# Shared fitters train many models in the same scans; the Spark ML fitters train one model per call.
_SHARED_FITTERS = {LogisticParams: fit_logistic, ExtraTreesParams: fit_extra_trees}
_SINGLE_FITTERS = {RandomForestParams: fit_forest, BoostingParams: fit_boosting}


@dataclass(frozen=True)
class ModelFamily:
    """A model type's default hyperparameters and the grid of values to search when tuning."""

    default: ModelParams
    grid: Mapping[str, Sequence]

    def draw(self, count: int, seed: int = SEED) -> list[ModelParams]:
        """Sample up to `count` distinct hyperparameter combinations, returned in grid order."""
        points = list(product(*self.grid.values()))
        indices = sorted(
            random.Random(seed).sample(range(len(points)), min(count, len(points)))
        )
        return [
            replace(self.default, **dict(zip(self.grid, points[i], strict=True)))
            for i in indices
        ]


MODEL_FAMILIES = {
    "logistic": ModelFamily(
        LogisticParams(),
        {"c": [0.01, 0.1, 0.5, 1.0, 5.0, 20.0], "balanced": [False, True]},
    ),
    "decision_tree": ModelFamily(
        RandomForestParams(
            trees=1,
            max_depth=6,
            min_leaf=30,
            max_fit_rows=None,
            features=1.0,
            max_bins=256,
            bootstrap=False,
        ),
        {
            "max_depth": [3, 4, 6, 8, 12],
            "min_leaf": [10, 30, 60, 100],
            "criterion": ["gini", "entropy"],
        },
    ),
    "random_forest": ModelFamily(
        RandomForestParams(),
        {
            "trees": [300, 500, 800],
            "max_depth": [8, 12, 20, MAX_TREE_DEPTH],
            "min_leaf": [1, 3, 5, 10, 20],
            "features": ["sqrt", "log2", 0.3, 0.5],
            "balanced": [False, True],
        },
    ),
    "extra_trees": ModelFamily(
        ExtraTreesParams(),
        {
            "trees": [300, 500, 800],
            "max_depth": [10, 16, MAX_TREE_DEPTH],
            "min_leaf": [1, 3, 5, 10],
            "features": ["sqrt", "log2", 0.4],
        },
    ),
    "gradient_boosting": ModelFamily(
        BoostingParams(),
        {
            "trees": [200, 400, 800],
            "learning_rate": [0.02, 0.05, 0.1],
            # Spark limits tree size by depth only; depths 4, 5 and 6 allow 16, 32 and 64 leaves.
            "max_depth": [3, 4, 5, 6, 8],
            "min_leaf": [10, 20, 50],
        },
    ),
}


def fit_all(
    data: TrainingData, requests: Sequence[tuple[int, ModelParams]]
) -> list[Scorer]:
    """Fit one model per (subset, params) concurrently. All params must be of the same type."""
    for subset, _ in requests:
        if not data.has_both_classes(subset):
            negatives, positives = data.class_counts[subset]
            raise SingleClassError(
                f"both classes are needed to fit, found {negatives} rows of 0 and {positives} of 1"
            )
    params_type = type(requests[0][1])
    if params_type in _SHARED_FITTERS:
        return _SHARED_FITTERS[params_type](data, requests)
    return run_concurrently(
        data.spark,
        [partial(_SINGLE_FITTERS[params_type], data, *request) for request in requests],
    )
