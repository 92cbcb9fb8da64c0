"""Tail probabilities of Student's t distribution, used to compute p-values for fitted models."""

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(128)


def _integrate_cosine_power(power: int, low: float, high: float) -> float:
    angles = low + (high - low) * (_NODES + 1) / 2
    log_cosines = np.log1p(-2 * np.sin(angles / 2) ** 2)
    return float((high - low) / 2 * (_WEIGHTS @ np.exp(power * log_cosines)))


def two_sided_p_value(t_value: float, degrees_of_freedom: int) -> float:
    """Return the two-sided p-value of ``t_value`` under Student's t distribution.

    Substituting t = sqrt(df) tan(a) turns the density into cos(a) ** (df - 1), which is smooth enough for
    Gaussian quadrature. The density is negligible beyond 16 standard deviations, so the integral is truncated there.
    """
    scale = math.sqrt(degrees_of_freedom)
    angle = math.atan(abs(t_value) / scale)
    max_angle = min(math.pi / 2 - 1e-12, 16 / scale)
    if angle >= max_angle:
        return 0.0
    power = degrees_of_freedom - 1
    return _integrate_cosine_power(power, angle, max_angle) / _integrate_cosine_power(
        power, 0.0, max_angle
    )
