"""Text normalisation.

``normal_form`` needs Unicode NFKC and full case folding, which Spark has no
built-in for, so it is an Arrow-batched pandas UDF; everything else stays on
built-in functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tiered.functions.measures import strip_ws


def normalize_text(value: str | None) -> str | None:
    """NFKC, case-folded, with runs of white space made one space and the ends trimmed."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


@pandas_udf(StringType())
def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore")


def normal_form(c) -> Column:
    """Column form of :func:`normalize_text`; an empty result stays the empty string."""
    return _normal_form(F.col(c) if isinstance(c, str) else c)


def tidy_code(c, case: str = "upper") -> Column:
    """Trim a code and fix its case; a value blank after trimming becomes null."""
    col = strip_ws(c)
    col = F.upper(col) if case == "upper" else F.lower(col)
    return F.when(col != "", col)
