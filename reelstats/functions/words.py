"""Words of titles and tags, compared by their text and not by how it was typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A letter or digit with the letters, digits and marks after it.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"
ACCENTS = r"[\x{300}-\x{36F}]"


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode composed form, which no built-in function gives."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Unicode decomposed form: accents stand apart from their letters."""
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def words(text: Column) -> Column:
    """The words of a text in order, in lower case and composed form; null for a null text."""
    return F.regexp_extract_all(composed(F.lower(text)), F.lit(WORD), 0)


def search_words(text: Column) -> Column:
    """Like :func:`words`, with letters freed of their accents."""
    plain = F.regexp_replace(decomposed(F.lower(text)), ACCENTS, "")
    return F.regexp_extract_all(composed(plain), F.lit(WORD), 0)
