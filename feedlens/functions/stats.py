"""Test statistics and p-values as Column expressions.

The distributions come from Apache Commons Math, which ships with Spark, through
``reflect``; the calls run only on the few result rows of a test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """The regularized incomplete beta function I_x(a, b)."""
    return _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    """The complementary error function."""
    return _reflect_double("org.apache.commons.math3.special.Erf", "erfc", x)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I_x(dof/2, 1/2) with x = dof / (dof + t^2)."""
    x = dof / (dof + t * t)
    return F.when(t.isNotNull() & dof.isNotNull(), regularized_beta(x, dof / 2, F.lit(0.5)))


def welch(n_a: Column, mean_a: Column, var_a: Column,
          n_b: Column, mean_b: Column, var_b: Column) -> dict[str, Column]:
    """Welch's unequal-variance t-test from per-group count, mean and sample variance.

    Returns ``t``, ``dof`` and ``p_value``; all NULL when a group has fewer than
    two values or both variances are 0.
    """
    va, vb = var_a / n_a, var_b / n_b
    defined = (n_a >= 2) & (n_b >= 2) & ((va + vb) > 0)
    t = F.when(defined, (mean_a - mean_b) / F.sqrt(va + vb))
    dof = F.when(defined, (va + vb) * (va + vb)
                 / (va * va / (n_a - 1) + vb * vb / (n_b - 1)))
    return {"t": t, "dof": dof, "p_value": student_t_two_sided_p(t, dof)}


def mann_whitney(n_a: Column, n_b: Column, rank_sum_a: Column, tie_term: Column) -> dict[str, Column]:
    """Two-sided Mann-Whitney test in its normal form with tie and continuity corrections.

    ``rank_sum_a`` sums group a's mid-ranks over the pooled values; ``tie_term`` is
    the sum of k^3 - k over tie groups of size k.  ``u``, ``z`` and ``p_value`` are
    NULL when a group is empty or the variance is 0.
    """
    n_a, n_b = n_a.cast("double"), n_b.cast("double")
    n = n_a + n_b
    u = rank_sum_a - n_a * (n_a + 1) / 2
    variance = n_a * n_b / 12 * (n + 1 - F.try_divide(tie_term, n * (n - 1)))
    defined = (n_a > 0) & (n_b > 0) & (variance > 0)
    sigma = F.sqrt(variance)
    z = (F.abs(u - n_a * n_b / 2) - 0.5) / sigma
    return {
        "u": F.when(defined, u),
        "z": F.when(defined, z),
        "p_value": F.when(defined, F.least(F.lit(1.0), erfc(z / math.sqrt(2)))),
    }
