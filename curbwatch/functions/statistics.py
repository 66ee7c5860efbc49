"""Statistical significance measures for counts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_Z_95 = 1.96


def poisson_log_likelihood_ratio(observed: str, expected: str) -> Column:
    """Return the Poisson log-likelihood ratio if `observed` exceeds `expected`, otherwise 0.

    `expected` must be positive. Under the null hypothesis, the ratio reaches x with probability at most exp(-x).
    """
    ratio = f"{observed} * ln({observed} / {expected}) - {observed} + {expected}"
    return F.expr(f"if({observed} > {expected}, {ratio}, 0)")


def wilson_lower_bound(successes: str, trials: str) -> Column:
    """Return the lower bound of the 95% Wilson score interval for a rate, which ranks 40/100 above 1/1."""
    spread = f"sqrt(double({successes}) * ({trials} - {successes}) / {trials} + {_Z_95**2 / 4}D)"
    return F.expr(
        f"greatest(({successes} + {_Z_95**2 / 2}D - {_Z_95}D * {spread}) / ({trials} + {_Z_95**2}D), 0)"
    )
