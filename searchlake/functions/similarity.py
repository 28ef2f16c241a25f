"""Four 0-100 string similarity scores, computed in Arrow batches on the executors.

``ratio(a, b)`` is ``(400 L + n) div 2n`` with ``L`` the longest common subsequence of the
two strings (in characters) and ``n`` the sum of their lengths, i.e. ``200 L / n`` rounded
half up; 0 when either side is null or empty, and case matters.

``partial_ratio`` is the best ratio of the shorter string against every equally long window
of the longer one. Tokens drop non-ASCII characters, lower-case, and take runs of
``[a-z0-9_]``. ``token_sort_ratio`` compares the sorted tokens; ``token_set_ratio`` takes the
best of (I, A), (I, B) and (A, B), with ``I`` the sorted shared distinct tokens and ``A``, ``B``
``I`` followed by each side's sorted remaining distinct tokens.

The LCS length uses the bit-parallel recurrence of Crochemore, Iliopoulos, Pinzon and Reid
(2001) on Python integers, so it is linear in the second string for any length.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(r"[a-z0-9_]+")


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, one bit-parallel step per character of ``b``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    ones = (1 << len(a)) - 1
    v = ones
    for ch in b:
        m = masks.get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & ones
    return len(a) - v.bit_count()


def ratio(a: str | None, b: str | None) -> int:
    if not a or not b:
        return 0
    n = len(a) + len(b)
    return (400 * lcs_length(a, b) + n) // (2 * n)


def partial_ratio(a: str | None, b: str | None) -> int:
    """Best ratio of the shorter string against every equally long window of the longer."""
    if not a or not b:
        return 0
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    m = len(short)
    best = 0
    for j in range(len(long_) - m + 1):
        best = max(best, ratio(short, long_[j:j + m]))
        if best == 100:
            break
    return best


def tokens(s: str | None) -> list[str]:
    if not s:
        return []
    return _TOKEN.findall(s.encode("ascii", "ignore").decode("ascii").lower())


def token_sort_ratio(a: str | None, b: str | None) -> int:
    return ratio(" ".join(sorted(tokens(a))), " ".join(sorted(tokens(b))))


def token_set_ratio(a: str | None, b: str | None) -> int:
    """Best ratio among shared tokens and each side's shared-then-remaining tokens."""
    ta, tb = set(tokens(a)), set(tokens(b))
    shared = sorted(ta & tb)
    inter = " ".join(shared)
    side_a = " ".join(shared + sorted(ta - tb))
    side_b = " ".join(shared + sorted(tb - ta))
    return max(ratio(inter, side_a), ratio(inter, side_b), ratio(side_a, side_b))


SCORES_TYPE = T.StructType([
    T.StructField("ratio", T.IntegerType()),
    T.StructField("partial_ratio", T.IntegerType()),
    T.StructField("token_sort_ratio", T.IntegerType()),
    T.StructField("token_set_ratio", T.IntegerType()),
])


def _none(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) else x


@F.pandas_udf(SCORES_TYPE)
def _scores_udf(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b in zip(left, right):
        a, b = _none(a), _none(b)
        rows.append((ratio(a, b), partial_ratio(a, b), token_sort_ratio(a, b), token_set_ratio(a, b)))
    return pd.DataFrame(rows, columns=["ratio", "partial_ratio", "token_sort_ratio", "token_set_ratio"], dtype="int32")


@F.pandas_udf(T.IntegerType())
def _ratio_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([ratio(_none(a), _none(b)) for a, b in zip(left, right)], dtype="int32")


@F.pandas_udf(T.IntegerType())
def _best_token_set_udf(text: pd.Series, terms: pd.Series) -> pd.Series:
    out = []
    for t, ts in zip(text, terms):
        t = _none(t)
        best = 0
        if t is not None and ts is not None:
            low = t.lower()
            for term in ts:
                if term is not None:
                    best = max(best, token_set_ratio(term.lower(), low))
        out.append(best)
    return pd.Series(out, dtype="int32")


def similarity_scores(left, right) -> Column:
    """Struct of the four scores of two string columns."""
    return _scores_udf(left, right)


def similarity_ratio(left, right) -> Column:
    """The ``ratio`` of two string columns."""
    return _ratio_udf(left, right)


def best_token_set_ratio(text, terms) -> Column:
    """Highest token_set_ratio of any lower-cased term against the lower-cased text; 0 without terms."""
    return _best_token_set_udf(text, terms)
