"""Linear regression from sums that Spark keeps per task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, terms: Sequence[str], outcome: str) -> DataFrame:
    """An ordinary least-squares fit of ``outcome`` on ``terms`` and an
    intercept: term, n, estimate and std_error, one row per term.

    The columns must be numbers without NULLs.  Estimates and errors are NULL
    where there are no more rows than terms, the intercept included, or where
    the terms depend on each other.  The rows are reduced to means and
    covariances in one pass, and only that one row is solved.
    """
    names = [*terms, outcome]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    value = [F.col(c).cast("double") for c in names]
    sums = df.agg(
        F.count("*").alias("n"),
        F.array(*(F.avg(v) for v in value)).alias("means"),
        F.array(*(F.covar_pop(value[i], value[j]) for i, j in pairs)).alias("covariances"),
    )
    k = len(terms)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for f in frames for r in f.itertuples()):
            out = pd.DataFrame({"term": ["intercept", *terms], "n": row.n, "estimate": np.nan, "std_error": np.nan})
            if row.n > k + 1:
                moments = np.empty((k + 1, k + 1))
                for (i, j), c in zip(pairs, row.covariances):
                    moments[i, j] = moments[j, i] = c
                spread = np.sqrt(np.diag(moments)[:k])
                scaled = moments[:k, :k] / np.outer(spread, spread) if (spread > 0).all() else np.zeros((k, k))
                if np.linalg.matrix_rank(scaled, tol=1e-10, hermitian=True) == k:
                    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
                    slopes = inverse @ moments[:k, k]
                    means = np.array(row.means)
                    rest = max(0.0, moments[k, k] - slopes @ moments[:k, k]) / (row.n - k - 1)
                    out["estimate"] = [means[k] - means[:k] @ slopes, *slopes]
                    out["std_error"] = np.sqrt(rest * np.array([1 + means[:k] @ inverse @ means[:k], *np.diag(inverse)]))
            yield out

    fit = sums.mapInPandas(solve, "term string, n long, estimate double, std_error double")
    return fit.withColumns({c: F.nanvl(c, F.lit(None)) for c in ("estimate", "std_error")})
