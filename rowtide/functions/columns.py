"""Column expressions shared by the operators. All are independent of the session time zone."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    date_from_unix_date,
    lit,
    lower,
    octet_length,
    pmod,
    substring_index,
    to_json,
    translate,
    trim,
    unix_millis,
    when,
)

from rowtide.model import DAY_MS, DELETE, OP


def column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_hex(col: Column | str) -> Column:
    return lower(F.hex(col))


def byte_count(col: Column | str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return coalesce(octet_length(col), lit(0)).cast("bigint")


def floor_to(col: Column | str, step: int) -> Column:
    """Round ``col`` down (towards negative infinity) to a multiple of ``step``."""
    return column(col) - pmod(col, lit(step))


def window_start_ms(timestamp: Column | str, duration_ms: int) -> Column:
    """Return the start of a timestamp's half-open, epoch-aligned window. Unlike ``window``, this preserves nulls."""
    return floor_to(unix_millis(timestamp), duration_ms)


def utc_date(epoch_ms: Column | str) -> Column:
    days = call_function("div", floor_to(epoch_ms, DAY_MS), lit(DAY_MS))
    return date_from_unix_date(days.try_cast("int"))


def is_delete(op: Column | str = OP) -> Column:
    """Return true for delete operations. Unknown and null operations are not treated as deletes."""
    return column(op).eqNullSafe(DELETE)


def differing_field_names(left: str, right: str, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two struct columns, using null-safe equality."""
    diffs = [
        when(~F.col(left)[name].eqNullSafe(F.col(right)[name]), name)
        for name in field_names
    ]
    return concat_ws(",", *diffs)


def normalize_email(email: Column | str) -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters. Non-ASCII characters are unchanged."""
    return translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)


def email_domain(email: Column | str) -> Column:
    """Return the normalised domain after the last ``@``, or an empty string if there is none."""
    return when(
        column(email).contains("@"), normalize_email(substring_index(email, "@", -1))
    ).otherwise("")


def to_json_with_nulls(record: Column | str, pretty: bool = False) -> Column:
    """Serialise a struct to JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false", "pretty": str(pretty).lower()})
