"""Distributed ordinary least squares (OLS) with support for many dummy variables and collinear columns.

MLlib's linear regression gives no standard errors for collinear columns, which dummies often are, and does not
report which ones to drop. Here the few dense columns are reduced to a small triangular factor by a tall-and-skinny
QR factorisation (Demmel et al., 2012). The dummies are sparse, so Spark sums their non-zero cross-products and a
Cholesky step extends the factor with them. Only that step grows with the number of dummies.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import (
    run_concurrently,
    materialize,
    scratch_tables,
    create_small_dataframe,
)
from jobpanel.functions.statistics import two_sided_p_value
from jobpanel.schemas import BIGINT, DOUBLE, TEXT, build_schema

CONSTANT = "const"

# Maximum number of R factors collected to the driver, regardless of the number of input partitions.
_NUM_REDUCERS = 32
# A column is treated as linearly dependent when its residual norm is at most this fraction of its own norm.
TOLERANCE = 1e-10
# The same threshold for squared norms computed by subtracting cross-products, which halves the precision.
SQUARED_TOLERANCE = 1e-11
# Below this relative difference between two sums, cancellation leaves too little precision for standard errors.
_CLOSE_FIT_THRESHOLD = 1e-6
_PANEL_COLUMNS = 128
_MIN_P_VALUE = 1e-6


class Estimate(NamedTuple):
    term: str
    coefficient: float
    std_error: float | None = None
    t_value: float | None = None
    p_value: float | None = None


@dataclass(frozen=True)
class Fit:
    """Estimates for the retained terms. A perfect fit has no standard errors; a constant label has no R squared."""

    estimates: list[Estimate]
    n_obs: int
    r_squared: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        stat_fields = dict.fromkeys(Estimate._fields[1:], DOUBLE)
        schema = build_schema(term=TEXT, **stat_fields, n_obs=BIGINT, r_squared=DOUBLE)
        return create_small_dataframe(
            spark,
            [(*row, self.n_obs, self.r_squared) for row in self.estimates],
            schema,
        )


def _triangularise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce (n, values) rows to the rows of their R factor, preserving the sum of n."""
    r_factor, n_obs = [], 0
    for batch in filter(len, batches):
        block = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
        r_factor = np.linalg.qr(np.vstack([*r_factor, block]), mode="r")
        n_obs += int(batch["n"].to_numpy().sum())
    if n_obs:
        yield pa.record_batch(
            {"n": [n_obs] + [0] * (len(r_factor) - 1), "values": list(r_factor)}
        )


def _triangular_factor(design: DataFrame) -> tuple[np.ndarray | None, int]:
    """Return the R factor and row count of the matrix whose rows are ``values``."""
    matrix = design.selectExpr("1L AS n", "values")
    schema = "n BIGINT, values ARRAY<DOUBLE>"
    partial_factors = matrix.mapInArrow(_triangularise_batches, schema).withColumn(
        "reducer", F.spark_partition_id() % _NUM_REDUCERS
    )
    reduced = partial_factors.repartition("reducer").mapInArrow(
        _triangularise_batches, schema
    )
    for batch in _triangularise_batches(reduced.toArrow().to_batches()):
        return np.array(batch["values"].to_pylist()), batch["n"][0].as_py()
    return None, 0


def _cross_products(
    design: DataFrame, dummies: Sequence[str], n_cols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dummies' Gram matrix (co-occurrence counts) and the sum of ``values`` for each dummy."""
    pairs = design.withColumn("first", F.explode("active")).withColumn(
        "second", F.explode("active")
    )
    on_diagonal = F.col("first") == F.col("second")
    sums = F.array(*(F.sum(F.col("values")[index]) for index in range(n_cols)))
    entries = (
        pairs.filter("first <= second")
        .groupBy("first", "second")
        .agg(F.count("*").alias("n"), F.when(on_diagonal, sums).alias("sums"))
        .toArrow()
    )
    names = pa.array(dummies, pa.string())
    entries = entries.filter(
        pc.and_(pc.is_in(entries["first"], names), pc.is_in(entries["second"], names))
    )
    row_idx, col_idx = (
        pc.index_in(entries[side], names).to_numpy() for side in ("first", "second")
    )
    gram = np.zeros((len(dummies), len(dummies)))
    dummy_sums = np.zeros((len(dummies), n_cols))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = entries["n"].to_numpy()
    dummy_sums[row_idx[row_idx == col_idx]] = (
        pc.list_flatten(entries["sums"]).to_numpy().reshape(-1, n_cols)
    )
    return gram, dummy_sums


def cholesky_in_order(
    gram: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of columns whose pivots exceed ``thresholds``, and their upper Cholesky factor."""
    factor = np.zeros_like(gram)
    for start in range(0, len(gram), _PANEL_COLUMNS):
        panel = slice(start, start + _PANEL_COLUMNS)
        updated_panel = (
            gram[panel, start:] - factor[:start, panel].T @ factor[:start, start:]
        )
        for row, values in enumerate(updated_panel, start):
            residual = (
                values[row - start :] - factor[start:row, row] @ factor[start:row, row:]
            )
            if residual[0] > thresholds[row]:
                factor[row, row:] = residual / np.sqrt(residual[0])
    retained_idx = np.flatnonzero(factor.diagonal())
    return retained_idx, factor[np.ix_(retained_idx, retained_idx)]


def _independent_columns(matrix: np.ndarray) -> list[int]:
    """Return the indices of non-zero columns that are linearly independent of the preceding columns."""
    retained_idx = []
    basis = np.zeros((len(matrix), 0))
    for index, column in enumerate(matrix.T):
        residual = column - basis @ (basis.T @ column)
        residual -= basis @ (basis.T @ residual)
        if np.linalg.norm(residual) > TOLERANCE * np.linalg.norm(column):
            retained_idx.append(index)
            basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
    return retained_idx


def _sum_squared_residuals(
    design: DataFrame,
    dense_idx: list[int],
    dummies: list[str],
    coefficients: list[float],
) -> float:
    """Compute the residual sum of squares row by row. ``coefficients`` covers ``dense_idx``, then ``dummies``."""
    dense_coefs = coefficients[: len(dense_idx)]
    dummy_coefs = dict(zip(dummies, coefficients[len(dense_idx) :]))

    def compute_batch_rss(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            dummy_effects = [
                sum(dummy_coefs.get(name, 0.0) for name in names)
                for names in batch["active"].to_pylist()
            ]
            residuals = block[:, -1] - block[:, dense_idx] @ dense_coefs - dummy_effects
            yield pa.record_batch({"squares": [residuals @ residuals]})

    return (
        design.mapInArrow(compute_batch_rss, "squares DOUBLE")
        .agg(F.sum("squares"))
        .first()[0]
    )


def _build_estimate(
    term: str, coefficient: float, std_error: float, degrees_of_freedom: int
) -> Estimate:
    t_value = coefficient / std_error
    p_value = two_sided_p_value(t_value, degrees_of_freedom)
    return Estimate(
        term,
        coefficient,
        std_error,
        t_value,
        p_value if p_value >= _MIN_P_VALUE else 0.0,
    )


@scratch_tables()
def fit_least_squares(
    rows: DataFrame,
    label: str,
    terms: Sequence[str],
    values: Column,
    dummies: Sequence[str] = (),
    active: Column | None = None,
) -> Fit:
    """Regress ``label`` on an intercept, ``terms`` and ``dummies``, in that order.

    ``values`` is the array of a row's values for ``terms``. ``active`` lists the dummies set to 1, without
    duplicates; nulls and unknown names in it are ignored. Rows with missing values are dropped, as is any term
    that is collinear with the preceding terms.
    """
    row_vector = F.concat(
        F.expr("array(1D)"), values, F.array(F.col(label).cast("double"))
    )
    active = (
        F.array().cast("ARRAY<STRING>") if active is None else F.array_compact(active)
    )
    design = rows.select(row_vector.alias("values"), active.alias("active"))
    design = materialize(design).filter(
        F.forall("values", lambda value: value.isNotNull() & ~F.isnan(value))
    )
    (r_factor, n_obs), (gram, dummy_sums) = run_concurrently(
        rows.sparkSession,
        [
            lambda: _triangular_factor(design),
            lambda: _cross_products(design, dummies, len(terms) + 2),
        ],
    )
    if n_obs == 0:
        return Fit([], 0, None)

    dense_idx = _independent_columns(r_factor[:, :-1])
    target = r_factor[:, -1]
    q_dense, r_dense = np.linalg.qr(r_factor[:, dense_idx])
    dense_target = q_dense.T @ target
    dense_rss = np.sum((target - q_dense @ dense_target) ** 2)

    r_cross = np.linalg.solve(r_dense.T, dummy_sums[:, dense_idx].T)
    dummy_idx, r_dummy = cholesky_in_order(
        gram - r_cross.T @ r_cross, SQUARED_TOLERANCE * gram.diagonal()
    )
    zero_block = np.zeros((len(dummy_idx), len(dense_idx)))
    r_inv = np.linalg.inv(
        np.block([[r_dense, r_cross[:, dummy_idx]], [zero_block, r_dummy]])
    )
    dummy_target = (dummy_sums[:, -1] - r_cross.T @ dense_target)[dummy_idx] @ r_inv[
        len(dense_idx) :, len(dense_idx) :
    ]
    rss = dense_rss - dummy_target @ dummy_target

    names = [
        *([CONSTANT, *terms][index] for index in dense_idx),
        *(dummies[index] for index in dummy_idx),
    ]
    coefficients = (r_inv @ np.concatenate([dense_target, dummy_target])).tolist()
    if rss < _CLOSE_FIT_THRESHOLD * dense_rss:
        rss = _sum_squared_residuals(
            design, dense_idx, names[len(dense_idx) :], coefficients
        )
    noise_floor = TOLERANCE * np.linalg.norm(target)
    residual_norm = np.sqrt(rss) if rss > SQUARED_TOLERANCE * dense_rss else 0.0
    # The first row of R is the intercept component, so the remaining rows represent the mean-centred label.
    centred_norm = np.linalg.norm(target[1:])
    r_squared = (
        float(1 - (residual_norm / centred_norm) ** 2)
        if centred_norm > noise_floor
        else None
    )
    dof = n_obs - len(names)
    if dof == 0 or residual_norm <= noise_floor:
        return Fit(
            [Estimate(*pair) for pair in zip(names, coefficients)], n_obs, r_squared
        )
    std_errors = (np.linalg.norm(r_inv, axis=1) * residual_norm / np.sqrt(dof)).tolist()
    return Fit(
        [_build_estimate(*row, dof) for row in zip(names, coefficients, std_errors)],
        n_obs,
        r_squared,
    )
