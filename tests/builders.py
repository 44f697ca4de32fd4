"""Small frames from tuples and back. Dates and timestamps are written as ISO text; omitted columns are null."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from ebbmark import schemas

_PARSERS = {DateType(): date.fromisoformat, TimestampNTZType(): datetime.fromisoformat}


def to_arrow(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    def typed(value, kind):
        return (
            _PARSERS[kind](value)
            if isinstance(value, str) and kind in _PARSERS
            else value
        )

    records = [
        {field.name: typed(value, field.dataType) for field, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            to_arrow(schemas.SCHEMAS_BY_TABLE[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def frame(schema: StructType | str, rows: Iterable[tuple] = ()) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(
        to_arrow(schema, rows), schema.toNullable()
    )


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows in ascending order, nulls first. A timestamp at midnight reads as its date."""

    def plain(value):
        return (
            str(value).removesuffix(" 00:00:00") if isinstance(value, date) else value
        )

    collected = [
        tuple(map(plain, row)) for row in rows.select(*(columns or ["*"])).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def facts(*rows: tuple) -> DataFrame:
    """Unrevised facts from (series_id, date, value)."""
    return frame(
        schemas.FACT_OBSERVATIONS, [(*row, False, "2024-01-01") for row in rows]
    )


def month(number: int) -> date:
    """The first day of the month that many months after January 2020."""
    return date(2020 + number // 12, number % 12 + 1, 1)


def monthly(series_id: str, values: Iterable[float | None]) -> list[tuple]:
    """(series_id, date, value) for successive months from January 2020."""
    return [(series_id, month(number), value) for number, value in enumerate(values)]


def dim(series_ids: Iterable[str] = (), frequency: str = "Monthly") -> DataFrame:
    return frame(
        schemas.DIM_SERIES,
        [(name, f"Title of {name}", "Index", frequency) for name in series_ids],
    )


def raw(*rows: tuple) -> DataFrame:
    """Raw rows from (series_id, date, text, vintage)."""
    return frame(schemas.RAW_OBSERVATIONS, [(*row, "run") for row in rows])


def catalog(categories: Mapping[str, str | None]) -> DataFrame:
    return frame(
        schemas.CATALOG,
        [
            (n, name, None, category)
            for n, (name, category) in enumerate(categories.items())
        ],
    )


def observations_body(*items: tuple) -> str:
    return json.dumps(
        {"observations": [{"date": str(day), "value": value} for day, value in items]}
    )


def metadata_body(series_id: str, **fields) -> str:
    usual = {
        "title": "A title",
        "units": "Index",
        "frequency": "Monthly",
        "seasonal_adjustment": "None",
    }
    return json.dumps({"seriess": [{"id": series_id} | usual | fields]})


@contextmanager
def setting(name: str, value: str) -> Iterator[None]:
    """Sets an option that the test session otherwise leaves at its default."""
    conf = SparkSession.active().conf
    conf.set(name, value)
    try:
        yield
    finally:
        conf.unset(name)
