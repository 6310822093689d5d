"""Truncated SVD of a sparse matrix A with any number of rows and a bounded number of columns.

Singular values are derived from the eigenvalues of the Gram matrix A^T A, using a locally optimal
block iteration (Knyazev, 2001). Each iteration is one pass in which the executors multiply a block
of vectors by A^T A. The Gram matrix is never materialized; only the product, of shape
(columns, block width), is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemart.scratch import materialize, scratch_scope
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Oversampling with extra vectors speeds up convergence when singular values are clustered.
_N_OVERSAMPLES = 59
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000
_DENSE_ROWS = 256
_PRODUCT_DDL = "position int, entries array<double>"


def _to_record_batch(positions: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    entries = pa.ListArray.from_arrays(offsets, matrix.ravel())
    return pa.record_batch(
        [pa.array(positions, pa.int32()), entries], ["position", "entries"]
    )


def _multiply_partition(
    batches: Iterator[pa.RecordBatch], block: np.ndarray
) -> Iterator[pa.RecordBatch]:
    product = np.zeros(block.shape)
    for batch in batches:
        for start in range(0, batch.num_rows, _DENSE_ROWS):
            positions, entries = batch.slice(start, _DENSE_ROWS).columns
            dense = np.zeros((len(positions), len(block)))
            row_indices = np.repeat(
                np.arange(len(positions)), positions.value_lengths().to_numpy()
            )
            dense[row_indices, positions.flatten().to_numpy()] = (
                entries.flatten().to_numpy()
            )
            product += dense.T @ (dense @ block)
    nonzero_rows = np.flatnonzero(product.any(axis=1))
    yield _to_record_batch(nonzero_rows, product[nonzero_rows])


def _sum_partial_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        partial_products = batch["entries"].flatten().to_numpy().reshape(-1, width)
        for position, partial_product in zip(
            batch["position"].to_pylist(), partial_products
        ):
            totals[position] = totals.get(position, 0) + partial_product
    if totals:
        yield _to_record_batch(np.array(list(totals)), np.stack(list(totals.values())))


def _multiply_gram_matrix(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    product_table = (
        rows.mapInArrow(partial(_multiply_partition, block=block), _PRODUCT_DDL)
        .repartition("position")
        .mapInArrow(partial(_sum_partial_products, width=block.shape[1]), _PRODUCT_DDL)
        .toArrow()
    )
    product = np.zeros(block.shape)
    entries = product_table["entries"].combine_chunks().flatten().to_numpy()
    product[product_table["position"].to_numpy()] = entries.reshape(-1, block.shape[1])
    return product


def _compute_top_eigenpairs(
    rows: DataFrame, n_columns: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    width = min(k + _N_OVERSAMPLES, n_columns)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(n_columns, width))).Q
    gram_product = _multiply_gram_matrix(rows, basis)
    for _ in range(_MAX_ITERATIONS):
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        eigenvalues = eigenvalues[::-1][:width]
        top_vectors = eigenvectors[:, ::-1][:, :width]
        residuals = gram_product @ top_vectors - basis @ top_vectors * eigenvalues
        if (
            np.linalg.norm(residuals[:, :k], axis=0).max()
            <= _CONVERGENCE_TOLERANCE * eigenvalues[0]
        ):
            return eigenvalues[:k], basis @ top_vectors[:, :k]
        # The next basis spans the current top Ritz vectors (placed first), the previous ones and the residuals.
        retained_subspace = np.linalg.qr(
            np.hstack([top_vectors, np.eye(len(top_vectors), width)])
        ).Q
        basis = basis @ retained_subspace
        gram_product = gram_product @ retained_subspace
        new_directions = np.linalg.qr(np.hstack([basis, residuals])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_directions])
        gram_product = np.hstack(
            [gram_product, _multiply_gram_matrix(rows, new_directions)]
        )
    raise ArithmeticError(
        f"The singular vectors did not converge in {_MAX_ITERATIONS} passes"
    )


@scratch_scope()
def leading_singular_vectors(
    rows: DataFrame, n_columns: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest singular values and their right singular vectors as columns.

    Returns fewer if the matrix rank is below `k`. Each input row is a sparse vector, with column
    indices in the `positions` array and the corresponding values in `entries`.
    """
    if n_columns == 0:
        return np.zeros(0), np.zeros((0, 0))
    eigenvalues, vectors = _compute_top_eigenpairs(
        materialize(rows.select("positions", "entries")), n_columns, k
    )
    above_tolerance = (
        eigenvalues > eigenvalues[0] * max(n_columns, 100) * np.finfo(float).eps
    )
    singular_values = np.sqrt(eigenvalues[above_tolerance])
    vectors = vectors[:, above_tolerance]
    # A singular vector's sign is arbitrary. Make its largest-magnitude entry positive for deterministic output.
    largest_entries = vectors[
        np.abs(vectors).argmax(axis=0), np.arange(len(singular_values))
    ]
    return singular_values, vectors * np.sign(largest_entries)
