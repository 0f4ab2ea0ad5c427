"""Player names in the form in which spellings of one name are equal."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SUFFIX = re.compile(r" (jr|sr|ii|iii|iv)\.?$")


def plain_name(name: str | None) -> str | None:
    """``name`` without accents, capitals, padding and one final generation suffix: ' José  Vale Jr.' is 'jose vale'."""
    if name is None:
        return None
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return SUFFIX.sub("", " ".join(letters.lower().split()))


@F.pandas_udf(StringType())
def name_form(names: pd.Series) -> pd.Series:
    """``plain_name`` of a column. Spark has no function for canonical decomposition, hence Python."""
    return names.map(plain_name, na_action="ignore")
