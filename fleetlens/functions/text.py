"""Text normalisation that Spark has no built-in for.

Customer names arrive with other case, surrounding blanks and decomposed
Unicode. Spark can trim and lower-case, but not apply Unicode NFC
normalisation or full case folding, so the name key is one small Arrow-batched
pandas UDF. Callers apply it to distinct names only, never per delivery.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", s.strip(" ")).casefold())


def name_key(c: Column | str) -> Column:
    """Matching key of a name: surrounding blanks removed, NFC-normalised, case-folded.

    The batch function is built here, so it travels to the executors by value
    and needs nothing of this package installed there.
    """

    def fold(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s: str) -> str:
            return ud.normalize("NFC", ud.normalize("NFC", s.strip(" ")).casefold())

        return names.map(one, na_action="ignore")

    return pandas_udf(fold, StringType())(F.col(c) if isinstance(c, str) else c)


def name_key_py(s: str | None) -> str | None:
    """The same key in plain Python, for tests and small lookups."""
    return _fold(s)
