"""Distribution tail probabilities evaluated inside the query plan.

Spark ships Apache Commons Math, whose special functions give exact tail
probabilities.  ``reflect`` calls them per row, so statistical results stay
DataFrame columns and nothing is computed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    guard = None
    for a in args:
        guard = a.isNotNull() if guard is None else guard & a.isNotNull()
    call = F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args])
    return F.when(guard, call.cast("double"))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    Uses the regularised incomplete beta function: I_{df/(df+t^2)}(df/2, 1/2).
    """
    x = df / (df + t * t)
    return _call(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))


def chi2_upper_tail(stat: Column, df: Column) -> Column:
    """P(X >= stat) for a chi-squared variable with ``df`` degrees of freedom."""
    return _call(_GAMMA, "regularizedGammaQ", df / F.lit(2.0), stat / F.lit(2.0))


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal variable: erfc(|z| / sqrt(2))."""
    return _call(_ERF, "erfc", F.abs(z) / F.lit(2.0**0.5))
