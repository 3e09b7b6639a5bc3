"""Spark SQL expressions for test statistics and p-values, so any number of tests run in one job."""

# These values keep the tail probability's relative error against erfc within 1e-13 until underflow.
_TAIL_TERMS = 60
_SERIES_THRESHOLD = 8


def to_decimal(int_expr: str) -> str:
    """Cast an integer to decimal to avoid overflow or precision loss in large sums and products."""
    return f"CAST({int_expr} AS decimal(38, 0))"


def cross_difference(total_a: str, size_a: str, total_b: str, size_b: str) -> str:
    """Return ``total_a * size_b - total_b * size_a``, exactly 0 when the two means are equal."""
    return (
        f"double({to_decimal(total_a)} * {size_b} - {to_decimal(total_b)} * {size_a})"
    )


def pearson_chi2(successes_a: str, size_a: str, successes_b: str, size_b: str) -> str:
    """Return Pearson's chi-squared statistic for a 2x2 contingency table.

    No continuity correction is applied. The result is 0 if any marginal total is zero.
    """
    total_size = f"double({size_a} + {size_b})"
    total_successes = f"double({successes_a} + {successes_b})"
    difference = cross_difference(successes_a, size_a, successes_b, size_b)
    denominator = (
        f"{total_successes} * ({total_size} - {total_successes}) * {size_a} * {size_b}"
    )
    return (
        f"coalesce(try_divide({total_size} * pow({difference}, 2), {denominator}), 0D)"
    )


def chi2_tail(chi2: str) -> str:
    """Return the upper-tail chi-squared p-value (one degree of freedom), ``erfc(sqrt(chi2 / 2))``.

    Spark has no built-in error function, so this uses its power series for small arguments and
    Laplace's continued fraction for large ones (Abramowitz and Stegun, 7.1.6 and 7.1.14).
    """
    erfc_arg = f"sqrt({chi2} / 2)"
    term_indices = f"sequence({_TAIL_TERMS}, 1)"
    series = (
        f"aggregate({term_indices}, 1D, (rest, k) -> 1 + rest * {chi2} / (2 * k + 1))"
    )
    fraction = f"aggregate({term_indices}, {erfc_arg}, (rest, k) -> {erfc_arg} + k / (2 * rest))"
    density = f"exp(-{chi2} / 2) / sqrt(pi())"
    return f"""CASE WHEN {chi2} < {_SERIES_THRESHOLD} THEN 1 - 2 * {erfc_arg} * {density} * {series}
                    ELSE {density} / {fraction} END"""
