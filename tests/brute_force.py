"""Brute-force NumPy reference implementations for checking the library's results on small datasets."""

import numpy as np
import pandas as pd


def best_boxcox_exponent(x):
    """Find the maximum-likelihood Box-Cox exponent by bisection on the log-likelihood's derivative."""
    logs = np.log(x) - np.log(x).mean()
    low, high = -60.0, 61.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        y = np.expm1(mid * logs) / mid
        slope = np.cov(y, (logs * np.exp(mid * logs) - y) / mid)[0, 1]
        low, high = (low, mid) if slope > 0 else (mid, high)
    return low


def nan_sq_distances(point, points):
    """Return each point's mean squared difference from ``point`` over jointly observed features, or inf if none."""
    squared_diffs = (points - point) ** 2
    n_shared = np.isfinite(squared_diffs).sum(axis=1)
    return np.where(
        n_shared > 0, np.nansum(squared_diffs, axis=1) / np.maximum(n_shared, 1), np.inf
    ).round(8)


def knn_impute(points, k, scales=1, columns=None):
    """Impute NaNs in all or selected columns with the mean of the k nearest donors, breaking ties by row order."""
    imputed = points.copy()
    for row, column in np.argwhere(np.isnan(points)):
        if columns is None or column in columns:
            distances = nan_sq_distances(points[row] / scales, points / scales)
            distances[np.isnan(points[:, column])] = np.inf
            donors = [
                donor
                for donor in distances.argsort(kind="stable")[:k]
                if distances[donor] < np.inf
            ]
            imputed[row, column] = (
                points[donors, column].mean()
                if donors
                else np.nanmean(points[:, column])
            )
    return imputed


def least_squares(features, target, train_mask):
    """Fit ordinary least squares with an intercept on the training rows and return predictions for all rows."""
    design = np.column_stack([np.ones(len(features)), features]).astype(float)
    return (
        design
        @ np.linalg.lstsq(design[train_mask], np.asarray(target, float)[train_mask])[0]
    )


def logistic_probabilities(features, labels, train_mask):
    """Return class probabilities from the exact minimiser of log loss plus half the squared L2 norm of the weights."""
    one_hot = pd.get_dummies(labels[train_mask])
    design = np.column_stack([features - features.mean(axis=0), np.ones(len(features))])
    x, y = design[train_mask], one_hot.to_numpy(float)
    penalty = np.append(np.ones(features.shape[1]), 1e-9)

    def log_probabilities(weights):
        scores = x @ weights.T
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    def loss(weights):
        return (penalty * weights**2).sum() / 2 - (y * log_probabilities(weights)).sum()

    weights = np.zeros((y.shape[1], x.shape[1]))
    for _ in range(100):
        p = np.exp(log_probabilities(weights))
        gradient = (p - y).T @ x + penalty * weights
        weighted_x = (p[:, :, None] * x[:, None]).reshape(len(x), -1)
        same_class = np.kron(np.eye(len(weights)), np.ones((x.shape[1],) * 2))
        hessian = (
            same_class * np.tile(weighted_x.T @ x, len(weights))
            - weighted_x.T @ weighted_x
        )
        step = np.linalg.solve(
            hessian + np.diag(np.tile(penalty, len(weights))), gradient.ravel()
        )
        if gradient.ravel() @ step < 1e-8:
            scores = design @ weights.T
            scores -= np.logaddexp.reduce(scores, axis=1, keepdims=True)
            return pd.DataFrame(np.exp(scores), features.index, one_hot.columns)
        weights = min(
            (weights - step.reshape(weights.shape) / 2**i for i in range(12)), key=loss
        )
    raise AssertionError("Newton's method didn't converge.")


def tree_predictions(features, targets, queries):
    """Fit a regression tree by exhaustive split search until its leaves are pure, and predict for ``queries``."""
    best = None
    for axis in range(features.shape[1] if np.ptp(targets) else 0):
        values = np.unique(features[:, axis])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = features[:, axis] <= threshold
            error = sum(targets[side].var() * side.sum() for side in (left, ~left))
            if best is None or error < best[0] - 1e-9:
                best = error, left, queries[:, axis] <= threshold
    predictions = np.full(len(queries), targets.mean())
    for train_mask, query_mask in (
        [(best[1], best[2]), (~best[1], ~best[2])] if best else []
    ):
        predictions[query_mask] = tree_predictions(
            features[train_mask], targets[train_mask], queries[query_mask]
        )
    return predictions


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))
