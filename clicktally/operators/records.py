"""Decoding and encoding of the text records the streams carry.

Click records are ``event_ms,city,area,user,ad`` with no quoting: a comma always
separates fields. A record decodes when, after dropping trailing empty fields,
at least five fields remain and fields 1, 4 and 5 are an optional sign and ASCII
digits that fit BIGINT, INT and INT. Extra fields are ignored. City and area are
kept exactly as written.

User lines are ``name age`` split on single spaces; a line decodes when it has at
least two tokens, which are kept as text even when empty.

Each decoder has a ``"drop"`` mode that keeps only the rows that decode and a
``"failfast"`` mode that stops the job on the first row that does not; click
decoding also has ``"keep"``, which keeps every row with null fields where it
fails. The matching ``*_quarantine`` function lists the rows that do not
decode, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.text import parse_signed, space_tokens, split_fields

CLICK_FIELDS = ("event_ms", "city", "area", "user_id", "ad_id")
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"


def click_parts(value: Column | str = "record_value") -> dict[str, Column]:
    """The decoded click fields of a record value and the reason it fails, if it does.

    One split with a limit of six fields serves the hot path: fields 1, 4 and 5
    must be non-empty numbers, so at least five fields remain after dropping
    trailing empty ones exactly when they are present. The full field count is
    only computed to tell ``too_few_fields`` from ``bad_number`` for records
    that fail.
    """
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ",", 6)
    event_ms = parse_signed(F.get(parts, 0), "bigint")
    user_id = parse_signed(F.get(parts, 3), "int")
    ad_id = parse_signed(F.get(parts, 4), "int")
    valid = event_ms.isNotNull() & user_id.isNotNull() & ad_id.isNotNull()
    n = F.coalesce(F.size(split_fields(v, ",")), F.lit(0))
    reason = F.when(valid, F.lit(None).cast("string")).when(n < 5, F.lit(TOO_FEW_FIELDS)).otherwise(F.lit(BAD_NUMBER))
    return {
        "event_ms": event_ms,
        "city": F.get(parts, 1),
        "area": F.get(parts, 2),
        "user_id": user_id,
        "ad_id": ad_id,
        "valid": valid,
        "reason": reason,
    }


def _fail_on(reason: Column, where: Column) -> Column:
    """A filter condition that is true for good rows and raises on the first bad one."""
    return F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("record does not decode ("), reason, F.lit(") at "), where))
    )


def decode_clicks(records: DataFrame, mode: str = "drop", keep: tuple[str, ...] = ("topic_partition", "record_offset", "arrival_ts")) -> DataFrame:
    """Typed clicks of the records that decode, with the record columns in ``keep`` first.

    ``mode="failfast"`` raises on the first record that does not decode instead
    of dropping it; ``mode="keep"`` keeps every record, with null click fields
    for those that do not decode.
    """
    p = click_parts(F.col("record_value"))
    cols = [F.col(k) for k in keep] + [p[k].alias(k) for k in CLICK_FIELDS]
    if mode == "drop":
        return records.where(p["valid"]).select(*cols)
    if mode == "keep":
        return records.select(*[F.col(k) for k in keep], *[F.when(p["valid"], p[k]).alias(k) for k in CLICK_FIELDS])
    if mode == "failfast":
        where = F.concat_ws(":", F.col("topic_partition").cast("string"), F.col("record_offset").cast("string"))
        return records.where(_fail_on(p["reason"], where)).select(*cols)
    raise ValueError(f"unknown mode {mode!r}; use 'drop', 'keep' or 'failfast'")


def click_quarantine(records: DataFrame) -> DataFrame:
    """The records that do not decode, unchanged, with the reason."""
    p = click_parts(F.col("record_value"))
    reason = p["reason"]
    return records.where(~p["valid"]).select(
        "topic_partition", "record_offset", "record_value", reason.alias("reason")
    )


def encode_clicks(clicks: DataFrame, keep: tuple[str, ...] = ("topic_partition", "record_offset"), mode: str = "failfast") -> DataFrame:
    """The record text of typed clicks: the five fields in decimal, joined by commas.

    ``concat_ws`` would silently skip a null field and shift the rest, so a row
    with a null field raises (``failfast``) or is dropped (``drop``).
    """
    any_null = F.lit(False)
    for c in CLICK_FIELDS:
        any_null = any_null | F.col(c).isNull()
    reason = F.when(any_null, F.lit("null field"))
    value = F.concat_ws(
        ",",
        F.col("event_ms").cast("string"),
        F.col("city"),
        F.col("area"),
        F.col("user_id").cast("string"),
        F.col("ad_id").cast("string"),
    ).alias("value")
    if mode == "drop":
        kept = clicks.where(~any_null)
    elif mode == "failfast":
        where = F.concat_ws(":", *[F.col(k).cast("string") for k in keep]) if keep else F.lit("row")
        kept = clicks.where(_fail_on(reason, where))
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'drop' or 'failfast'")
    return kept.select(*[F.col(k) for k in keep], value)


def decode_user_lines(lines: DataFrame, mode: str = "drop", keep: tuple[str, ...] = ("arrival_ts",)) -> DataFrame:
    """Name and age, both text, of the ``name age`` lines with at least two tokens."""
    tokens = space_tokens(F.col("line"))
    n = F.coalesce(F.size(tokens), F.lit(0))
    cols = [F.col(k) for k in keep] + [F.get(tokens, 0).alias("name"), F.get(tokens, 1).alias("age")]
    if mode == "drop":
        return lines.where(n >= 2).select(*cols)
    if mode == "failfast":
        reason = F.when(n < 2, F.lit("fewer than two tokens"))
        return lines.where(_fail_on(reason, F.coalesce(F.col("line"), F.lit("null")))).select(*cols)
    raise ValueError(f"unknown mode {mode!r}; use 'drop' or 'failfast'")


def user_line_quarantine(lines: DataFrame) -> DataFrame:
    """The lines with fewer than two tokens, unchanged, with their token count."""
    n = F.coalesce(F.size(space_tokens(F.col("line"))), F.lit(0))
    return lines.where(n < 2).select("arrival_ts", "line", n.cast("int").alias("tokens"))
