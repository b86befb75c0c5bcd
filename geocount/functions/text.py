"""Unicode helpers that Spark has no built-in for, as Arrow-batched pandas UDFs.

They are applied to distinct texts after a count, never to every row.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark import cloudpickle

# The Python functions of this module run on executors; shipping them by
# value means executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Code pages tried, in order, when undoing UTF-8 text that was decoded with a
# single-byte code page: (Python codec, reported encoding name).
MOJIBAKE_CODE_PAGES = (("cp1252", "windows-1252"), ("cp874", "windows-874"))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold()


@pandas_udf(T.StringType())
def nfkc_casefold(texts: pd.Series) -> pd.Series:
    """NFKC normalization followed by full Unicode case folding."""
    return texts.map(_fold)


def spelling_key(c: Column | str) -> Column:
    """Key under which spellings of one place are grouped.

    NFKC and case folding, then every run of white space (Unicode
    White_Space, characters up to U+0020, or U+200B) becomes one space, then
    spaces and commas are stripped from both ends.
    """
    c = F.col(c) if isinstance(c, str) else c
    folded = nfkc_casefold(c)
    spaced = F.regexp_replace(folded, r"[\p{IsWhite_Space}\x00-\x20\x{200B}]+", " ")
    return F.regexp_replace(spaced, r"\A[ ,]+|[ ,]+\z", "")


def _repair(text: str | None) -> dict | None:
    if text is None or text.isascii():
        return None
    for codec, name in MOJIBAKE_CODE_PAGES:
        try:
            fixed = text.encode(codec).decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            continue
        if fixed != text:
            return {"repaired": fixed, "encoding": name}
    return None


@pandas_udf(
    T.StructType([T.StructField("repaired", T.StringType()), T.StructField("encoding", T.StringType())])
)
def mojibake_repair(texts: pd.Series) -> pd.DataFrame:
    """The text re-encoded with a single-byte code page and decoded as UTF-8, when that works."""
    fixed = [_repair(t) for t in texts]
    return pd.DataFrame(
        {
            "repaired": [f["repaired"] if f else None for f in fixed],
            "encoding": [f["encoding"] if f else None for f in fixed],
        }
    )
