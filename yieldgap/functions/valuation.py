"""Valuation metrics. Null inputs and division by zero return null; negative earnings are used as is."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from yieldgap.schemas import BASES

# Floating-point sums are order-dependent, so ranking and threshold checks round to this many decimals.
COMPARISON_DECIMALS = 6


def round_for_comparison(value: Column | str) -> Column:
    """Round a computed value so that floating-point error does not break ties arbitrarily."""
    return F.round(value, COMPARISON_DECIMALS)


def percent_of(numerator: Column, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, e.g. earnings over price for the earnings yield."""
    return try_divide(numerator * 100, denominator)


def equity_premium(eps: Column) -> Column:
    """Return the earnings yield of ``eps`` at ``price`` minus ``real_int_rate``, in percentage points."""
    return percent_of(eps, "price") - col("real_int_rate")


def yield_and_premium(eps: Column) -> tuple[Column, Column]:
    """Return the ``earnings_yield`` and ``equity_premium`` columns for 12-month earnings."""
    return percent_of(eps, "price").alias("earnings_yield"), equity_premium(eps).alias(
        "equity_premium"
    )


def trailing_premium() -> Column:
    """Return a stored quarter's equity premium based on trailing 12-month reported earnings."""
    return expr("try_divide(rep_eps_12m, price) * 100 - real_int_rate")


def earnings_quality() -> Column:
    """Return reported EPS as a percentage of operating EPS, truncated toward zero; null on 32-bit overflow."""
    return expr("try_cast(try_divide(rep_eps_12m, op_eps_12m) * 100 AS INT)")


def growth_factor(annual_growth: float, num_quarters: Column) -> Column:
    """Return the price multiplier from compounding ``annual_growth`` over ``num_quarters``."""
    return F.pow(lit(1 + annual_growth), num_quarters / 4)


def clip_negative(eps: Column) -> Column:
    """Clip negative earnings to zero, preserving nulls."""
    return when(eps <= 0, 0.0).otherwise(eps)


def unpivot_by_basis(**patterns: str) -> Column:
    """Unpivot each row into an operating row and a reported row, identified by the ``basis`` column.

    ``unpivot_by_basis(eps="{}_eps_12m")`` stacks ``op_eps_12m`` and ``rep_eps_12m`` into ``eps``.
    """
    rows = [
        ", ".join([f"'{basis}'", *(p.format(basis) for p in patterns.values())])
        for basis in BASES
    ]
    return expr(
        f"stack({len(BASES)}, {', '.join(rows)}) AS (basis, {', '.join(patterns)})"
    )
