"""Lossless column casts. Strings follow the same rules as typed values."""

import re

from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Captures the integer digits, the fractional digits and the exponent.
_NUMBER_PATTERN = "^ *[+-]?([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]{1,6}))? *$"
_TIMEZONE_SUFFIX_PATTERN = ":[0-9]+([.][0-9]*)? *[A-Za-z+-]"
_SUB_MICROSECOND_PATTERN = "[.][0-9]{6}0*[1-9]"


def lossless_cast_sql(column: str, source_type: DataType, target_type: str) -> str:
    """Return SQL that casts ``column`` to ``target_type``, yielding null where the cast would change the value.

    Values are never rounded or truncated: casting 1.005 to two decimal places, or a noon timestamp to a date,
    yields null. Timestamps with a time zone are converted to UTC and those without are unchanged, regardless of
    the session time zone. Casts between unrelated types, such as a number and a timestamp, also yield null.
    """
    if source_type.simpleString() == target_type:
        return column
    is_temporal = target_type in ("date", "timestamp_ntz")
    if is_temporal and isinstance(
        source_type, StringType | DateType | TimestampType | TimestampNTZType
    ):
        ntz_sql = _to_timestamp_ntz_sql(column, source_type)
        return (
            ntz_sql
            if target_type == "timestamp_ntz"
            else _round_trip_cast_sql(ntz_sql, "timestamp_ntz", target_type)
        )
    if target_type == "string" and isinstance(source_type, AtomicType):
        return f"string({_to_utc_sql(column) if isinstance(source_type, TimestampType) else column})"
    if isinstance(source_type, StringType):
        return (
            f"try_cast({column} as boolean)"
            if target_type == "boolean"
            else _parse_number_sql(column, target_type)
        )
    if not is_temporal and isinstance(source_type, NumericType | BooleanType):
        return _round_trip_cast_sql(column, source_type.simpleString(), target_type)
    return f"cast(null as {target_type})"


def _round_trip_cast_sql(value_sql: str, source_type: str, target_type: str) -> str:
    cast_sql = f"try_cast({value_sql} as {target_type})"
    return f"if(try_cast({cast_sql} as {source_type}) = {value_sql}, {cast_sql}, null)"


def _to_utc_sql(timestamp_sql: str) -> str:
    return f"timestampadd(microsecond, unix_micros({timestamp_sql}), timestamp_ntz '1970-01-01')"


def _to_timestamp_ntz_sql(column: str, source_type: DataType) -> str:
    if not isinstance(source_type, StringType):
        return (
            _to_utc_sql(column)
            if isinstance(source_type, TimestampType)
            else f"cast({column} as timestamp_ntz)"
        )
    ntz_sql = f"try_cast({column} as timestamp_ntz)"
    utc_sql = _to_utc_sql(f"try_cast({column} as timestamp)")
    return (
        f"case when {ntz_sql} is null or {column} rlike '{_SUB_MICROSECOND_PATTERN}' then null "
        f"when {column} rlike '{_TIMEZONE_SUFFIX_PATTERN}' then {utc_sql} else {ntz_sql} end"
    )


def _parse_number_sql(column: str, target_type: str) -> str:
    """Return SQL that parses a numeric string, yielding null if it does not fit ``target_type`` exactly.

    The required scale is computed from the string's digits, since it may exceed what any numeric type can hold.
    """
    decimal_type = "decimal(19,0)" if target_type == "bigint" else target_type
    scale = re.findall(r"\d+", decimal_type)[1]
    integer, fraction, exponent = (
        f"regexp_extract({column}, '{_NUMBER_PATTERN}', {group})" for group in (1, 2, 3)
    )
    digits = f"trim(trailing '0' from {integer} || {fraction})"
    required_scale = f"length({digits}) - length({integer}) - coalesce(try_cast({exponent} as int), 0)"
    cast_sql = f"try_cast(try_cast({column} as {decimal_type}) as {target_type})"
    fits_scale = f"{column} rlike '{_NUMBER_PATTERN}' and ({digits} = '' or {required_scale} <= {scale})"
    return f"if(string({cast_sql}) = {column} or {fits_scale}, {cast_sql}, null)"
