"""Builders for small test feeds, with default values for columns that a test doesn't specify."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playledger.plans.studio import Studio
from playledger.settings import DEFAULTS
from playledger.sources.feeds import SCHEMAS

DEFAULT_VALUES = {
    "player_id": "P1",
    "title_id": "T1",
    "title_name": "First Title",
    "platform": "pc_store",
    "launch_date": "2020-01-01",
    "registered_at": "2026-01-01 12:00",
    "session_start_at": "2026-01-10 12:00",
    "duration_seconds": 600,
    "transaction_at": "2026-01-10 12:00",
    "transaction_type": "iap",
    "gross_amount_usd": 10,
    "leaderboard_id": "board",
    "flagged_for_cheating": False,
    "_loaded_at": "2026-08-08 06:00",
}

_ARROW_TYPES = {
    "string": (pa.string(), str),
    "bigint": (pa.int64(), int),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}

at = datetime.fromisoformat
on = date.fromisoformat


def _parse_ddl_columns(ddl):
    for name, type_name, precision, scale in re.findall(
        r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", ddl
    ):
        if type_name == "decimal":
            yield name, pa.decimal128(
                int(precision), int(scale)
            ), lambda value: Decimal(str(value))
        else:
            yield name, *_ARROW_TYPES[type_name]


def make_arrow_table(ddl, rows):
    """Build an Arrow table from a DDL schema and tuples. Dates, timestamps and decimals may be strings."""
    return pa.table(
        {
            name: pa.array(
                [None if row[index] is None else parse(row[index]) for row in rows],
                data_type,
            )
            for index, (name, data_type, parse) in enumerate(_parse_ddl_columns(ddl))
        }
    )


def make_df(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_feed_table(feed, records):
    """Build a raw feed table from dicts. The first column defaults to sequential IDs, e.g. ``P1`` for players."""
    id_column, *other_columns = (
        name for name, _, _ in _parse_ddl_columns(SCHEMAS[feed])
    )
    rows = [
        (
            record.get(id_column, f"{id_column[0].upper()}{row_number}"),
            *(record.get(name, DEFAULT_VALUES.get(name)) for name in other_columns),
        )
        for row_number, record in enumerate(records, start=1)
    ]
    return make_arrow_table(SCHEMAS[feed], rows)


def make_studio(spark, settings=DEFAULTS, **feeds):
    """Build a Studio from the given records, keyed by feed name without the ``raw_`` prefix."""

    def read_feed(feed):
        return spark.createDataFrame(
            make_feed_table(feed, feeds.get(feed.removeprefix("raw_"), [])),
            SCHEMAS[feed],
        )

    return Studio(spark, read_feed, settings)


def write_feeds(data_dir, **feeds):
    """Write every feed as a Parquet file and return the directory path."""
    Path(data_dir).mkdir(exist_ok=True)
    for feed in SCHEMAS:
        pq.write_table(
            make_feed_table(feed, feeds.get(feed.removeprefix("raw_"), [])),
            f"{data_dir}/{feed}.parquet",
        )
    return str(data_dir)


def write_landing_files(data_dir, **feeds):
    """Add one file to each given feed's landing directory. For an empty feed, only create the directory."""
    for name, records in feeds.items():
        landing_dir = Path(data_dir) / f"raw_{name}.parquet"
        landing_dir.mkdir(parents=True, exist_ok=True)
        if records:
            pq.write_table(
                make_feed_table(f"raw_{name}", records),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, or as scalars if one column is given."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=_nulls_first_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
