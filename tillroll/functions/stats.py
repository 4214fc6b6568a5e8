"""Distribution tail probabilities for test statistics.

Spark has no built-in normal, Student-t or chi-square CDF. These Arrow-batched
pandas UDFs evaluate them on already-aggregated rows (one row per experiment or
variant), so the Python work is tiny whatever the size of the input tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_sf2(z: float) -> float:
    """Two-sided tail probability P(|Z| >= |z|) of the standard normal."""
    return math.erfc(abs(z) / math.sqrt(2.0))


#: Nodes and weights of Gauss-Legendre integration on [-1, 1].
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def student_t_sf2(t: float, df: float) -> float:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``df`` >= 1 degrees.

    With t = sqrt(df) tan(angle) the density is a power of the cosine. It is
    integrated from the statistic's angle to where it has fallen by e^-45.
    """
    power = df - 1.0
    start = math.atan(abs(t) / math.sqrt(df))
    top = math.log(math.cos(start))
    stop = math.acos(math.exp(top - 45.0 / power)) if power > 0 else math.pi / 2
    angles = start + (stop - start) * (_NODES + 1) / 2
    relative = np.exp(power * (np.log(np.cos(angles)) - top))
    whole = 0.5 * math.log(math.pi) + math.lgamma(df / 2) - math.lgamma((df + 1) / 2) - math.log(2)
    return min(1.0, float((stop - start) / 2 * (_WEIGHTS @ relative)) * math.exp(power * top - whole))


def chi2_1df_sf(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def _guard(fn, *vals):
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
        return None
    return fn(*vals)


@F.pandas_udf(T.DoubleType())
def normal_p_two_sided(z: pd.Series) -> pd.Series:
    return z.map(lambda v: _guard(normal_sf2, v)).astype("float64")


@F.pandas_udf(T.DoubleType())
def chi2_1df_p(x: pd.Series) -> pd.Series:
    return x.map(lambda v: _guard(chi2_1df_sf, v)).astype("float64")


@F.pandas_udf(T.DoubleType())
def student_t_p_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([_guard(student_t_sf2, a, b) for a, b in zip(t, df)], dtype="float64")
