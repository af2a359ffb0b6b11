"""Compute the leading singular vector of a sparse matrix stored as ``(line, column, value)`` rows.

The Gram matrix, which has an entry for every pair of columns, is never materialized: Spark only computes matrix-vector
products with it. The Lanczos method needs few such passes even when the top two singular values are close. Its vectors
are stored as columns of a table with one row per matrix column, and only their inner products are collected.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, expr, pmod, xxhash64

from wickline.session import cached, materialize_scratch_table

_TOLERANCE = 1e-10
_MAX_PASSES = 1000
#: When the basis reaches ``_MAX_BASIS`` vectors, restart from the top ``_KEPT_AT_RESTART`` Ritz vectors.
_MAX_BASIS, _KEPT_AT_RESTART = 24, 6


def leading_singular_vector(entries_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the leading right singular vector as ``(column, weight)`` rows, and its squared singular value.

    The vector has unit norm, and its sign is chosen so that the weights have a positive sum.
    """
    with cached(
        entries_df.select("line", "column", "value")
        .repartition("line")
        .sortWithinPartitions("line")
    ) as matrix:
        # Use a non-uniform initial vector so it is not orthogonal to a factor whose market loadings have opposite signs.
        initial_weight = 1 + pmod(xxhash64("column"), 1000) / 1000
        empty_array = array().cast("array<double>")
        vectors_df = (
            matrix.select("column")
            .distinct()
            .withColumns(
                {"weight": initial_weight, "basis": empty_array, "images": empty_array}
            )
        )
        basis_gram = projected = np.empty((0, 0))
        for _ in range(_MAX_PASSES):
            vectors_df = materialize_scratch_table(
                _extend_basis(matrix, vectors_df), "lanczos"
            )
            basis_size = len(basis_gram) + 1
            dot_products = [
                f"sum(basis[{i}] * {operand})"
                for operand in ("weight", "image", 1)
                for i in range(basis_size)
            ]
            gram_row, projected_row, basis_sums = np.array(
                vectors_df.selectExpr(*dot_products).first(), float
            ).reshape(3, basis_size)
            if not gram_row[0] > 0 and basis_size == 1:
                return vectors_df.select("column", "weight"), 0.0
            if basis_size > 1:
                ritz_values, ritz_coeffs = _compute_ritz_pairs(basis_gram, projected)
                # The newest basis vector is the residual of the leading Ritz vector, so its norm measures convergence.
                if math.sqrt(gram_row[-1]) <= _TOLERANCE * ritz_values[0]:
                    leading_coeffs = ritz_coeffs[0] * math.copysign(
                        1, ritz_coeffs[0] @ basis_sums[:-1]
                    )
                    return vectors_df.select(
                        "column",
                        _linear_combination("basis", leading_coeffs).alias("weight"),
                    ), float(ritz_values[0])

            basis_gram, projected = _extend_symmetric_matrix(
                basis_gram, gram_row
            ), _extend_symmetric_matrix(projected, projected_row)
            ritz_values, ritz_coeffs = _compute_ritz_pairs(basis_gram, projected)
            updates = {
                "weight": _linear_combination("images", ritz_coeffs[0])
                - _linear_combination("basis", ritz_values[0] * ritz_coeffs[0])
            }
            if basis_size == _MAX_BASIS:
                top_coeffs = ritz_coeffs[:_KEPT_AT_RESTART]
                updates |= {
                    name: array(
                        *(_linear_combination(name, coeffs) for coeffs in top_coeffs)
                    )
                    for name in ("basis", "images")
                }
                basis_gram, projected = (
                    top_coeffs @ basis_gram @ top_coeffs.T,
                    top_coeffs @ projected @ top_coeffs.T,
                )
            vectors_df = vectors_df.withColumns(updates)
    raise ArithmeticError(
        f"No leading singular vector stood out within {_MAX_PASSES} passes."
    )


def _extend_basis(matrix: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Append ``weight`` to ``basis``, and its product with the Gram matrix (``image``) to ``images``."""
    weighted_df = matrix.join(vectors_df.select("column", "weight"), "column")
    scores_df = weighted_df.groupBy("line").agg(
        F.sum(col("value") * col("weight")).alias("score")
    )
    by_column = matrix.join(scores_df.hint("merge"), "line").groupBy("column")
    images_df = by_column.agg(F.sum(col("value") * col("score")).alias("image"))
    updates = {
        "basis": array_append("basis", col("weight")),
        "images": array_append("images", col("image")),
    }
    return vectors_df.drop("image").join(images_df, "column").withColumns(updates)


def _compute_ritz_pairs(
    basis_gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, and the basis coefficients of each unit-norm Ritz vector."""
    norms = np.sqrt(basis_gram.diagonal())
    to_orthonormal = (
        np.linalg.inv(np.linalg.cholesky(basis_gram / np.outer(norms, norms))) / norms
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        to_orthonormal @ projected @ to_orthonormal.T
    )
    return eigenvalues[::-1], eigenvectors.T[::-1] @ to_orthonormal


def _extend_symmetric_matrix(
    symmetric_matrix: np.ndarray, new_row: np.ndarray
) -> np.ndarray:
    extended = np.pad(symmetric_matrix, (0, 1))
    extended[-1] = extended[:, -1] = new_row
    return extended


def _linear_combination(array_column: str, coeffs: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"{array_column}[{i}] * {coeff!r}D"
            for i, coeff in enumerate(coeffs.tolist())
        )
    )
