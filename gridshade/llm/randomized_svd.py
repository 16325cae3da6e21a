"""Compute the top right singular vectors of a tall sparse matrix stored as DataFrame rows.

Implements the subspace iteration of Halko, Martinsson and Tropp ("Finding structure with
randomness", 2011). Each iteration multiplies a thin basis by the matrix and its transpose on the
executors, then sums the partial products by row stripe in a shuffle. Only basis-sized matrices
leave the executors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridshade.llm import tasks
from gridshade.llm.tasks import Batches

_OVERSAMPLING = 10
_ROWS_PER_CHUNK = 128
_STRIPE_ROWS = 64
_STRIPE_SCHEMA = "stripe long, numbers binary"


def right_singular_vectors(
    matrix_df: DataFrame,
    num_columns: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` singular values, descending, and their vectors as matrix columns.

    Args:
        matrix_df: one record per matrix row, with arrays `columns` (distinct indices) and `values`.
        num_columns: the number of columns in the matrix.
    """
    basis_size = min(rank + _OVERSAMPLING, num_columns)
    product = np.random.default_rng(seed).standard_normal((num_columns, basis_size))
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(product).Q
        product = _multiply_gram(matrix_df, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max(initial=0))[
        ::-1
    ][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _multiply_gram(matrix_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    basis_bc = matrix_df.sparkSession.sparkContext.broadcast(basis)
    partials_df = tasks.map_batches(
        matrix_df, partial(_compute_partial_product, basis_bc), _STRIPE_SCHEMA
    )
    product = np.zeros_like(basis)
    for stripe, buffer in tasks.map_groups(
        partials_df, ["stripe"], _add, _STRIPE_SCHEMA
    ).collect():
        product[stripe : stripe + _STRIPE_ROWS] = np.frombuffer(buffer).reshape(
            -1, basis.shape[1]
        )
    basis_bc.destroy()
    return product


def _compute_partial_product(basis: Broadcast, batches: Batches) -> Batches:
    product = np.zeros(basis.value.shape)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            active_cols, col_idx = np.unique(
                chunk["columns"].flatten().to_numpy(), return_inverse=True
            )
            row_idx = np.repeat(
                np.arange(len(chunk)), chunk["columns"].value_lengths().to_numpy()
            )
            dense = np.zeros((len(chunk), len(active_cols)))
            dense[row_idx, col_idx] = chunk["values"].flatten().to_numpy()
            product[active_cols] += dense.T @ (dense @ basis.value[active_cols])
    for stripe in range(0, len(product), _STRIPE_ROWS):
        values = product[stripe : stripe + _STRIPE_ROWS]
        if values.any():
            yield pa.record_batch({"stripe": [stripe], "numbers": [values.tobytes()]})


def _add(key: tuple[int], batches: Batches) -> Batches:
    total = sum(
        np.frombuffer(buffer.as_py())
        for batch in batches
        for buffer in batch["numbers"]
    )
    yield pa.record_batch({"stripe": key, "numbers": [total.tobytes()]})
