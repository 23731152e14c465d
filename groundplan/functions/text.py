"""String, path and date expressions that use only built-in Spark functions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat_ws,
    expr,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    trim,
    unhex,
    when,
)

_REGISTRY_DATE_PATTERN = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"
_DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Captures a file name's stem and extension. Leading dots belong to the stem.
_FILE_NAME_PATTERN = r"(?s)\A(\.*+.*?)(?:\.([^.]*))?\z"


def has_text(text: Column | str) -> Column:
    """Return true unless the value is null, empty or only spaces."""
    return isnotnull(text) & (trim(text) != "")


def parse_date(text: str) -> Column:
    """Parse a string column formatted exactly as yyyyMMdd or yyyy-MM-dd into a date; other values become null."""
    iso_date = f"regexp_replace({text}, r'{_REGISTRY_DATE_PATTERN}', '$1-$3-$4')"
    return expr(
        f"if({text} RLIKE r'{_REGISTRY_DATE_PATTERN}', try_cast({iso_date} AS DATE), NULL)"
    )


def parse_number(text: str) -> Column:
    """Parse a string column of decimal numbers into doubles; other values become null."""
    return expr(
        f"if({text} RLIKE r'{_DECIMAL_NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )


def parse_whole_number(text: str) -> Column:
    """Parse a string column into integers, rejecting fractional values: ``3.00`` becomes 3 and ``2.5`` null."""
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its final extension."""
    return regexp_extract(substring_index(path, "/", -1), _FILE_NAME_PATTERN, 1)


def file_extension(path: Column | str) -> Column:
    """Return the final extension in lowercase, or an empty string if there is none."""
    return lower(regexp_extract(substring_index(path, "/", -1), _FILE_NAME_PATTERN, 2))


def sanitize_path(path: Column | str) -> Column:
    """Remove empty, ``.`` and ``..`` segments to prevent path traversal."""
    return array_join(
        F.filter(split(path, "/"), lambda segment: ~segment.isin("", ".", "..")), "/"
    )


def snapshot_folder() -> Column:
    """Return the row's ``day=<day>/`` partition directory. For path safety, raise unless ``day`` is eight digits."""
    day_sql = r"if(day RLIKE r'\A[0-9]{8}\z', day, raise_error('A day is written as yyyyMMdd, got ' || day))"
    return expr(f"'day=' || {day_sql} || '/'")


def to_safe_filename(text: Column | str) -> Column:
    """Convert the text to a short, readable ASCII name that is valid on every file system.

    A hash suffix prevents collisions between values that differ only in case, punctuation or Unicode form.
    """
    slug = btrim(regexp_replace(text, "[^A-Za-z0-9]+", "-"), lit("-")).substr(1, 64)
    return concat_ws("-", nullif(slug, lit("")), sha2(text, 256).substr(1, 16))


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256 into a compact key. Nulls are treated as equal."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def utc_time(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
