"""Solve many small least-squares problems: Spark aggregates the normal equations and NumPy solves them in batches."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A system whose condition number after scaling exceeds this threshold is treated as singular.
MAX_CONDITION_NUMBER = 1e13


def solve_normal_equations(gram: Column, moments: Column) -> Column:
    """Solve for the coefficients of k terms for each target, returning null if there is no unique solution.

    `gram` is the flattened k * k Gram matrix (X^T X). `moments` holds the k entries of X^T y for each
    target in turn, and the result has the same layout.
    """
    return F.arrow_udf(_solve_batch, "array<double>")(gram, moments)


def solve_systems(grams: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve stacked normal equations of shapes (n, k, k) and (n, targets, k), returning NaN for singular systems."""
    with np.errstate(invalid="ignore", divide="ignore"):
        scale = np.sqrt(np.diagonal(grams, axis1=1, axis2=2))[:, None, :]
        scaled_grams = np.nan_to_num(grams / scale / scale.swapaxes(1, 2))
    eigenvalues = np.linalg.eigvalsh(scaled_grams)
    is_solvable = eigenvalues[:, 0] * MAX_CONDITION_NUMBER > eigenvalues[:, -1]
    solutions = np.full(moments.shape, np.nan)
    rhs = (moments[is_solvable] / scale[is_solvable]).swapaxes(1, 2)
    solutions[is_solvable] = (
        np.linalg.solve(scaled_grams[is_solvable], rhs).swapaxes(1, 2)
        / scale[is_solvable]
    )
    return solutions


def as_matrices(lists: pa.Array, n_columns: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a stack of matrices."""
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1, n_columns)
    )


def as_lists(matrices: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert a stack of matrices to an Arrow list array, flattening each in row-major order."""
    return pa.array(
        list(matrices.reshape(len(matrices), -1)),
        pa.list_(pa.float64()),
        mask=null_mask,
    )


def _solve_batch(grams: pa.Array, moments: pa.Array) -> pa.Array:
    n_terms = math.isqrt(len(grams[0]))
    solutions = solve_systems(
        as_matrices(grams, n_terms), as_matrices(moments, n_terms)
    )
    return as_lists(solutions, np.isnan(solutions).any(axis=(1, 2)))
