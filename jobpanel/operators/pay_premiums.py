"""Offered pay premiums for a degree, seniority and full-time work, within the same region and sector.

Graduate jobs are concentrated in well-paid sectors and in the capital, so a raw comparison overstates the degree
premium. Market fixed effects remove that bias. They are never estimated explicitly: demeaning every variable within
its market gives the same coefficients (Frisch and Waugh, 1933), so the model scales to any number of markets.
"""

from collections.abc import Sequence
from math import expm1

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.execution import materialize, scratch_tables, create_small_dataframe
from jobpanel.operators.classifieds import sector_vacancies, with_vacancy_features
from jobpanel.operators.least_squares import (
    SQUARED_TOLERANCE,
    TOLERANCE,
    cholesky_in_order,
)
from jobpanel.operators.ranking import last_per_key
from jobpanel.schemas import BIGINT, DOUBLE, TEXT, build_schema

TERMS = ("bachelor_degree", "exp_management", "exp_entrylevel", "fulltime")
MARKET_KEY = ("region", "jobsector")

PREMIUM_SCHEMA = build_schema(
    term=TEXT,
    coefficient=DOUBLE,
    std_error=DOUBLE,
    premium=DOUBLE,
    raw_gap=DOUBLE,
    n_adverts=BIGINT,
    n_markets=BIGINT,
)


def paid_vacancies(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Return the market, terms and ``log_pay`` of each advert's latest vacancy observation with pay and a market."""
    vacancies = sector_vacancies(
        with_vacancy_features(snapshots.filter("compensation > 0")), index
    ).dropna(subset=MARKET_KEY)
    latest = last_per_key(vacancies, ["uniqueadid"], ["downloaddate", "postdate"])
    return latest.select(*MARKET_KEY, *TERMS, F.ln("comp").alias("log_pay"))


def _centred_cells(
    adverts: DataFrame, terms: Sequence[str], market: Sequence[str]
) -> DataFrame:
    """Aggregate adverts into one cell per market and term combination. Terms are binary, so markets have few cells.

    ``deviations`` holds the terms followed by the cell's mean log pay, each demeaned within the market.
    """
    cells = adverts.groupBy(*market, *terms).agg(
        F.count("*").alias("n"),
        F.avg("log_pay").alias("log_pay"),
        F.var_pop("log_pay").alias("variance"),
    )
    window = Window.partitionBy(*market)
    market_size = F.sum("n").over(window)
    deviations = [
        F.col(name) - F.expr(f"sum(n * {name})").over(window) / market_size
        for name in (*terms, "log_pay")
    ]
    return cells.withColumn("deviations", F.array(*deviations))


def _raw_gap(term: str) -> Column:
    def mean_log_pay(flag: int) -> Column:
        n = F.when(F.col(term) == flag, F.col("n"))
        return F.sum(n * F.col("log_pay")) / F.sum(n)

    return mean_log_pay(1) - mean_log_pay(0)


@scratch_tables()
def pay_premiums(
    adverts: DataFrame, terms: Sequence[str] = TERMS, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Regress ``log_pay`` on the binary ``terms`` with ``market`` fixed effects and return one row per term.

    ``premium`` is the coefficient as a relative change in pay, and ``raw_gap`` is the unadjusted difference in mean log
    pay. Terms collinear with the fixed effects and preceding terms are dropped. A perfect fit has no standard errors.
    """
    cells = materialize(_centred_cells(adverts, terms, market))
    n_cols = len(terms) + 1
    cross_products = (
        f"sum(n * deviations[{i}] * deviations[{j}])"
        for i in range(n_cols)
        for j in range(n_cols)
    )
    n_adverts, n_markets, gram, pay_sum_squares, raw_gaps = cells.agg(
        F.sum("n"),
        F.count_distinct(F.struct(*market)),
        F.expr(f"array({', '.join(cross_products)})"),
        F.expr("sum(n * log_pay * log_pay)"),
        F.array(*map(_raw_gap, terms)),
    ).first()
    if not n_adverts:
        return create_small_dataframe(adverts.sparkSession, [], PREMIUM_SCHEMA)

    gram = np.reshape(gram, (n_cols, n_cols))
    retained_idx, r_factor = cholesky_in_order(
        gram[:-1, :-1], SQUARED_TOLERANCE * gram.diagonal()
    )
    r_inv = np.linalg.inv(r_factor)
    coefficients = (r_inv @ r_inv.T @ gram[retained_idx, -1]).tolist()

    # Sum residuals in a separate pass, since rounding error from subtracting sums of squares would hide a perfect fit.
    fitted = sum(
        (
            F.col("deviations")[i] * coef
            for i, coef in zip(retained_idx.tolist(), coefficients)
        ),
        F.lit(0.0),
    )
    residual = F.col("deviations")[len(terms)] - fitted
    (rss,) = cells.agg(
        F.sum(F.col("n") * (F.col("variance") + residual * residual))
    ).first()
    dof, std_errors = n_adverts - n_markets - len(retained_idx), [None] * len(
        retained_idx
    )
    if dof > 0 and rss > TOLERANCE**2 * pay_sum_squares:
        std_errors = (np.linalg.norm(r_inv, axis=1) * np.sqrt(rss / dof)).tolist()
    rows = [
        (
            terms[i],
            coefficient,
            std_error,
            expm1(coefficient),
            raw_gaps[i],
            n_adverts,
            n_markets,
        )
        for i, coefficient, std_error in zip(retained_idx, coefficients, std_errors)
    ]
    return create_small_dataframe(adverts.sparkSession, rows, PREMIUM_SCHEMA)
