"""Text normalisation.

``normalise_status`` is a pure built-in expression.  ``city_key`` needs Unicode
compatibility decomposition (NFKD), which Spark SQL lacks, so it is a vectorised
pandas UDF: Arrow batches in, one small per-value helper, Arrow batches out.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.numbers import strip_blanks


def normalise_status(c: Column | str) -> Column:
    """Order status trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_blanks(c))


def fold_name(name: str | None) -> str | None:
    """NFKD decomposition, combining marks removed, lower case, outer white space trimmed."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.lower().strip()


@F.pandas_udf(StringType())
def _city_key_udf(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def city_key(c: Column | str) -> Column:
    """Spelling-insensitive key of a place name (see ``fold_name``)."""
    c = F.col(c) if isinstance(c, str) else c
    return _city_key_udf(c)
