"""Distributed fixed-point solver for ``x = f(x)``, where ``x`` is too large to collect to the driver."""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.scratch import Scratch

_log = logging.getLogger(__name__)

# Number of recent steps that Anderson acceleration combines into the next iterate.
_HISTORY_SIZE = 10


class ConvergenceError(RuntimeError):
    """Raised when the solver does not reach its tolerance within the iteration limit."""


def solve_fixed_point(
    initial_df: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    error_fn: Callable[[Column], Column],
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Iteratively update the ``value`` column of ``initial_df`` until the error is at most ``tolerance``.

    ``step_fn`` returns its input rows with an added ``next_value`` column. ``error_fn`` aggregates
    the residual, ``next_value - value``.

    Uses Anderson acceleration (Anderson, 1965): each iterate is the combination of recent steps that minimises
    the residual. On race results this takes about a third as many iterations as plain fixed-point iteration. The
    vectors stay in a scratch table that each iteration replaces; only their inner products are collected.
    """
    columns, gram_matrix = initial_df.columns, np.zeros((0, 0))
    # Recent steps are stored in arrays, newest first, so every iteration reuses the same generated code.
    # They are stored as offsets from the current value, for which single precision is enough.
    history_exprs = [
        f"slice(array_prepend({name}, float(next_value - value)), 1, {_HISTORY_SIZE}) AS {name}"
        for name in ("_steps", "_residuals")
    ]
    inner_products_sql = ", ".join(
        f"sum(double(_residuals[0]) * get(_residuals, {lag}))"
        for lag in range(_HISTORY_SIZE)
    )
    agg_exprs = [
        error_fn(F.expr("double(_residuals[0])")),
        F.expr(f"array_compact(array({inner_products_sql}))"),
    ]

    state_df = initial_df.withColumns(
        dict.fromkeys(["_steps", "_residuals"], F.array().cast("array<float>"))
    )
    scratch = Scratch()
    for iteration in range(1, max_iterations + 1):
        checkpoint_df = scratch.replace(
            step_fn(state_df).selectExpr(*columns, *history_exprs)
        )
        error, latest_products = checkpoint_df.agg(*agg_exprs).first()
        _log.info("step %d has error %s", iteration, error)
        if error is None or error <= tolerance:
            return checkpoint_df.select(columns)
        gram_matrix = _update_gram_matrix(gram_matrix, latest_products)
        weights_sql = ", ".join(
            f"{weight}D" for weight in _solve_mixing_weights(gram_matrix)
        )
        terms_sql = (
            f"zip_with(_steps, array({weights_sql}), (step, weight) -> step * weight)"
        )
        state_df = checkpoint_df.withColumn(
            "_move", F.expr(f"reduce({terms_sql}, 0D, (total, term) -> total + term)")
        )
        updated_cols = {
            "value": F.expr("value + _move"),
            "_steps": F.expr("transform(_steps, step -> float(step - _move))"),
        }
        state_df = state_df.withColumns(updated_cols).drop("_move")
    raise ConvergenceError(f"the error is still {error} after {max_iterations} steps")


def _update_gram_matrix(
    gram_matrix: np.ndarray, latest_products: list[float]
) -> np.ndarray:
    """Add the latest residual's inner products to the Gram matrix, evicting the oldest if the history is full."""
    num_retained = len(latest_products) - 1
    updated_matrix = np.empty((num_retained + 1, num_retained + 1))
    updated_matrix[1:, 1:] = gram_matrix[:num_retained, :num_retained]
    updated_matrix[0, :] = updated_matrix[:, 0] = latest_products
    return updated_matrix


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosine_matrix = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosine_matrix, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
