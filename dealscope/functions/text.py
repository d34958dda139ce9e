"""Text folding for matching names that differ only in form.

Unicode NFKC normalisation has no built-in Spark expression, so folding is a
vectorised pandas UDF (Arrow batches).  Callers fold distinct values after a
pre-aggregation, so Python sees each distinct text once rather than once per
row.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_series(values: pd.Series) -> pd.Series:
    """NFKC, trim, collapse white-space runs to one space, lower-case."""
    return (values.str.normalize("NFKC").str.split().str.join(" ").str.lower())


cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return fold_series(values)


# Marked non-deterministic only so that the optimizer never copies the Python
# call into pushed-down filters or both sides of a join: each row is folded once.
_fold_once = _fold.asNondeterministic()


def fold_text(text: Column | str) -> Column:
    """The folded form of a text column (null stays null)."""
    text = F.col(text) if isinstance(text, str) else text
    return _fold_once(text)
