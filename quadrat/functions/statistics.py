"""Statistical formulas as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, reflect, sqrt, try_divide


def getis_ord_score(num_cells: Column | int) -> Column:
    """Compute the Gi* z-score with binary weights (Ord and Getis, 1995) over ``num_cells`` spatial units.

    Uses ``block_sum`` and ``block_cells`` of a unit's neighborhood, and the global ``mean`` and ``deviation``.
    Returns null if the standard deviation is 0 or the neighborhood contains every unit.
    """
    n = lit(num_cells).cast("double")
    w = col("block_cells").cast("double")
    denominator = col("deviation") * sqrt(try_divide(n * w - w * w, n - 1))
    return try_divide(expr("block_sum - mean * block_cells"), denominator)


def two_sided_p(z_score: Column) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution.

    Spark has no built-in error function, so this calls the bundled Commons Math via ``reflect``, which returns text.
    """
    p_value = reflect(
        lit("org.apache.commons.math3.special.Erf"),
        lit("erfc"),
        F.abs(z_score) / math.sqrt(2),
    )
    return p_value.cast("double")


def mann_kendall_s(series: str) -> Column:
    """Compute the Mann-Kendall S: the sum of sign(later - earlier) over all pairs in array column ``series``."""
    later = f"slice({series}, i + 2, size({series}))"
    sign_sums = f"transform({series}, (earlier, i) -> aggregate({later}, 0, (s, v) -> s + int(sign(v - earlier))))"
    return expr(f"aggregate({sign_sums}, 0, (s, v) -> s + v)")


def mann_kendall_variance(series: str) -> Column:
    """Compute the tie-corrected variance of ``mann_kendall_s`` under the null hypothesis of no trend.

    Each of t tied values contributes (t - 1)(2t + 5), which sums to the standard correction term for the group.
    """
    group_sizes = f"transform({series}, a -> size(filter({series}, b -> b = a)))"
    tie_correction = (
        f"aggregate({group_sizes}, 0L, (total, t) -> total + (t - 1L) * (2 * t + 5))"
    )
    n = f"bigint(size({series}))"
    return expr(f"({n} * ({n} - 1) * (2 * {n} + 5) - {tie_correction}) / 18")
