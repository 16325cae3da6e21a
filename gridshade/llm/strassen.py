"""Exact integer matrix multiplication using Strassen's algorithm (1969).

The algorithm only adds, subtracts and multiplies, so it is also valid modulo 2**64. Intermediate
sums may overflow, but every entry whose true value fits in 64 bits is still correct.
"""

import numpy as np

# Below this size, the extra additions cost more than the one multiplication in eight they save.
LEAF_SIDE = 32


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIDE
) -> np.ndarray:
    """Compute `left @ right` for int64 matrices of any shape.

    Recursion stops once any dimension is at most `leaf_side`.
    """
    (num_rows, inner_dim), num_columns = left.shape, right.shape[1]
    if min(num_rows, inner_dim, num_columns) <= leaf_side:
        return np.einsum("ik,jk->ij", left, np.ascontiguousarray(right.T))
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    product = np.zeros((2 * len(a11), 2 * b11.shape[1]), np.int64)
    c11, c12, c21, c22 = _split_quadrants(product)
    for left_operand, right_operand, add_to, subtract_from in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        subproduct = multiply(left_operand, right_operand, leaf_side)
        for quadrant in add_to:
            quadrant += subproduct
        for quadrant in subtract_from:
            quadrant -= subproduct
    return product[:num_rows, :num_columns]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    """Return four quadrant views in row-major order, of a zero-padded copy if a side is odd."""
    num_rows, num_columns = matrix.shape
    if num_rows % 2 or num_columns % 2:
        matrix = np.pad(matrix, [(0, num_rows % 2), (0, num_columns % 2)])
    mid_row = len(matrix) // 2
    mid_col = matrix.shape[1] // 2
    return [
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    ]
