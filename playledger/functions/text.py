"""Text cleaning. Trimming removes spaces only; tabs and other whitespace are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_country(code: ColumnOrName) -> Column:
    """Trim and uppercase a country code, returning null if blank. Codes are not validated."""
    return F.upper(blank_to_null(code))


def normalize_channel(channel: ColumnOrName) -> Column:
    """Convert a marketing channel to snake case, e.g. ``Paid Social`` to ``paid_social``."""
    return F.lower(F.replace(F.trim(channel), F.lit(" "), F.lit("_")))


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address. Empty strings are not converted to null."""
    return F.lower(F.trim(email))


def legacy_sku_id(sku_id: ColumnOrName) -> Column:
    """Convert a SKU ID to the format used before the catalogue migration, e.g. ``SKU7`` to ``SK-7``."""
    return F.replace(sku_id, F.lit("SKU"), F.lit("SK-"))


def sql_literal(value: str | int) -> str:
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(value, str)
        else str(value)
    )
