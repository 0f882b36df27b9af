"""Brute-force reference implementations of the iterative classifiers, using small dense matrices."""

from dataclasses import dataclass

import numpy as np

from postlens.queries import sql
from tests.support import run_sql, run_reference_sql


@dataclass
class DenseSplit:
    """The examples of one split in ``row_id`` order."""

    row_ids: list[int]
    labels: np.ndarray
    x: np.ndarray

    @property
    def y(self) -> np.ndarray:
        return np.where(self.labels == "real", 1.0, -1.0)

    def folds(self, n_folds: int) -> np.ndarray:
        folds = np.zeros(len(self.labels), int)
        for label in ("fake", "real"):
            indices = np.flatnonzero(self.labels == label)
            folds[indices] = np.arange(len(indices)) * n_folds // len(indices)
        return folds

    def accuracy(self, weights: np.ndarray, intercept: float) -> float:
        predictions = np.where(self.x @ weights + intercept > 0, "real", "fake")
        return (predictions == self.labels).sum() / sum(
            label is not None for label in self.labels
        )


def load(
    folder: str, recipe: str, feature_type: str = "tfidf"
) -> tuple[list[str], DenseSplit, DenseSplit]:
    """Return the sorted vocabulary and the train and test splits, with features computed in SQL rather than Spark."""
    trials_query = sql.load_statement("trial_features")
    feature_query = {
        "tfidf": f"SELECT split, row_id, term, weight FROM ({trials_query}) WHERE trial = '{recipe}'",
        "words": sql.load_statement("bag_of_words"),
        "bigrams": sql.load_statement("char_bigrams"),
    }[feature_type]
    entries = list(
        zip(*run_sql(folder, feature_query).to_pydict().values(), strict=True)
    )
    term_index = {
        term: i for i, term in enumerate(sorted({term for _, _, term, _ in entries}))
    }
    examples = sorted(
        run_reference_sql(folder, f"examples_{recipe}"),
        key=lambda example: example["row_id"],
    )

    def build_split(name: str) -> DenseSplit:
        split_examples = [example for example in examples if example["split"] == name]
        row_index = {example["row_id"]: i for i, example in enumerate(split_examples)}
        x = np.zeros((len(split_examples), len(term_index)))
        for split, row_id, term, value in entries:
            if split == name:
                x[row_index[row_id], term_index[term]] = value
        return DenseSplit(
            list(row_index),
            np.array([example["label"] for example in split_examples], object),
            x,
        )

    return list(term_index), build_split("train"), build_split("test")


def _newton_path(
    x: np.ndarray, y: np.ndarray, stages: list[tuple[float, float, float]]
) -> list[tuple]:
    """Return the exact (weights, intercept) for each (c, target, width) softplus loss, using damped Newton steps."""
    basis, reduced_x = np.linalg.qr(x.T)
    signed_x = np.column_stack([reduced_x.T, np.ones(len(y))]) * y[:, None]
    ridge = np.append(np.ones(basis.shape[1]), 1e-12)
    params, optima = np.zeros(len(ridge)), []

    def objective(theta: np.ndarray, c: float, target: float, width: float) -> float:
        return (
            ridge @ theta**2 / 2
            + c * width * np.logaddexp(0, (target - signed_x @ theta) / width).sum()
        )

    for stage in stages:
        c, target, width = stage
        for _ in range(200):
            slope = (1 + np.tanh((target - signed_x @ params) / width / 2)) / 2
            gradient = ridge * params - c * slope @ signed_x
            hessian = (
                np.diag(ridge)
                + c / width * (signed_x.T * (slope * (1 - slope))) @ signed_x
            )
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-13 * objective(params, *stage):
                break
            while objective(params - step, *stage) > objective(params, *stage):
                step /= 2
            params = params - step
        optima.append((basis @ params[:-1], params[-1]))
    return optima


def fit_logistic(train: DenseSplit, c: float) -> tuple[np.ndarray, float]:
    return _newton_path(train.x, train.y, [(c, 0, 1)])[0]


def logistic_objective(
    train: DenseSplit, weights: np.ndarray, intercept: float, c: float
) -> float:
    return (
        weights @ weights / 2
        + c * np.logaddexp(0, -train.y * (train.x @ weights + intercept)).sum()
    )


def mean_fold_accuracies(
    train: DenseSplit, n_folds: int, c_values: tuple[float, ...]
) -> np.ndarray:
    folds, accuracies = train.folds(n_folds), []
    for fold in np.unique(folds):
        holdout = folds == fold
        optima = _newton_path(
            train.x[~holdout], train.y[~holdout], [(c, 0, 1) for c in c_values]
        )
        accuracies.append(
            [
                np.mean((train.x[holdout] @ w + b > 0) == (train.y[holdout] > 0))
                for w, b in optima
            ]
        )
    return np.mean(accuracies, axis=0)


def fit_hinge(train: DenseSplit) -> tuple[np.ndarray, float]:
    """Return (weights, intercept) whose hinge objective is within 0.0001 of the minimum."""
    c = 1 / (1e-4 * len(train.y))
    return _newton_path(train.x, train.y, [(c, 1, 3.0**-k) for k in range(10)])[-1]


def hinge_objective(train: DenseSplit, weights: np.ndarray, intercept: float) -> float:
    return (
        1e-4 * weights @ weights / 2
        + np.maximum(0, 1 - train.y * (train.x @ weights + intercept)).mean()
    )
