"""Column expressions over free-text locations.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the resolver trims from a suffix token,
# and what makes a location "blank".
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_located(c: Column | str) -> Column:
    """True when the location is not null and has at least one character.

    Blank values such as ``" "`` or a tab count as located.
    """
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)


def has_comma(c: Column | str) -> Column:
    return F.instr(_col(c), ",") > 0


def is_comma_only(c: Column | str) -> Column:
    """True for non-empty text made only of commas, such as ``,`` or ``,,``."""
    return _col(c).rlike(r"\A,+\z")


def is_blank(c: Column | str) -> Column:
    """True for non-empty text whose every character is at most U+0020."""
    return _col(c).rlike(r"\A[\x00-\x20]+\z")


def trim_control(c: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def suffix_token(c: Column | str) -> Column:
    """The last comma-separated token, trailing empty tokens dropped, then trimmed.

    ``"Reno, NV,,"`` gives ``"NV"``; ``"TX,"`` gives ``"TX"``; ``",,"`` gives
    ``""``.  Text without a comma gives null, since suffix rules only apply to
    text that has one.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r",+\z", "")
    return F.when(has_comma(c), trim_control(F.substring_index(stripped, ",", -1)))


def fold(c: Column | str) -> Column:
    """Lower-case text for case-insensitive substring matching."""
    return F.lower(_col(c))
