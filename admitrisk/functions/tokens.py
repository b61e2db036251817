"""Feature tokens and token n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_token(feature_type: Column | str, feature_code: Column | str) -> Column:
    """``<type>:<code>``; a NULL code gives an empty code, e.g. ``dx:``."""
    t = F.col(feature_type) if isinstance(feature_type, str) else feature_type
    c = F.col(feature_code) if isinstance(feature_code, str) else feature_code
    return F.concat(t, F.lit(":"), F.coalesce(c, F.lit("")))


def token_ngrams(tokens: Column | str, n: int = 3) -> Column:
    """The tokens followed by, for each start where a full ``n``-gram fits, its 2- to n-grams.

    Grams are joined by '_'.  ``a b c d`` with n = 3 gives ``a b c d a_b a_b_c b_c b_c_d``;
    a sequence shorter than n gains nothing.
    """
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    starts = F.size(t) - F.lit(n - 1)
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(starts, F.lit(1))),
            lambda i: F.transform(
                F.sequence(F.lit(2), F.lit(n)),
                lambda g: F.array_join(F.slice(t, i, g), "_"),
            ),
        )
    )
    return F.when(starts >= 1, F.concat(t, grams)).otherwise(t)
