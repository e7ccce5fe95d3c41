"""Column expressions for splitting and checking text fields.

The jobs split lines the way ``String.split`` does on the JVM: on every
occurrence of a one-character separator, keeping leading and inner empty
fields but dropping trailing ones. A string made only of separators therefore
has no fields, while the empty string has one empty field. Spark's own
``split`` keeps trailing empty fields, so the trailing run of separators is
removed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, anchored at both ends of the
# whole string (\z, so a trailing newline or carriage return does not match).
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on ``sep`` and drop trailing empty fields; null stays null."""
    c = _col(c)
    esc = re.escape(sep)
    trimmed = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, esc, -1))
    )


def space_tokens(c: Column | str) -> Column:
    """Tokens of a line split on single spaces, as the word-count jobs define them."""
    return split_fields(c, " ")


def parse_signed(c: Column | str, type_name: str) -> Column:
    """The integer value of a field of sign and ASCII digits that fits ``type_name``, else null.

    The pattern check runs first, so ``try_cast`` only sees digit strings and
    fails (to null) only when the value is out of range.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast(type_name))
