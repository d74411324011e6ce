"""Name normal form.

Spark SQL has no Unicode normalization function, so NFC runs in a vectorized
pandas UDF; everything else is built-in.  Callers apply it to distinct names,
not to every feed row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def unicode_nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC of each string; NULL stays NULL."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def name_normal_form(col: Column | str) -> Column:
    """NFC, edge spaces trimmed, inner runs of spaces reduced to one, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.trim(unicode_nfc(c)), " +", " "))
