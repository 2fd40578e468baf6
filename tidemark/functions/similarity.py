"""String similarity: the matching-blocks ratio of lower-cased text.

``sim(a, b) = 2 * M / T`` where ``T`` is the total length and ``M`` the number
of characters in the matching blocks found by repeatedly taking the longest
common block and recursing on both sides. It is the ratio of Python's
``difflib.SequenceMatcher`` (with its default junk heuristic), and it is not
symmetric, so callers orient every pair before scoring it.

Only verified candidate pairs reach this function: the similarity join
(:mod:`tidemark.operators.simjoin`) generates and prunes candidates in the JVM
and scores the survivors here, one Arrow batch at a time.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sim(a: str, b: str) -> float:
    """Matching-blocks ratio of the lower-cased texts, ``a`` against ``b``."""
    return SequenceMatcher(None, a.lower(), b.lower()).ratio()


def _make_sim_udf():
    # Built inside a function so the UDF ships by value: executors need only
    # the standard library, not this package.
    def sim_series(a: pd.Series, b: pd.Series) -> pd.Series:
        from difflib import SequenceMatcher as _SM

        out = [None if (x is None or y is None) else _SM(None, x.lower(), y.lower()).ratio() for x, y in zip(a, b)]
        return pd.Series(out, dtype="float64")

    return F.pandas_udf(sim_series, T.DoubleType())


sim_udf = _make_sim_udf()
