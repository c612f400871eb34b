"""Test helpers for inspecting results, data files and query plans, and for simulating job crashes."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pytest

from frostline.shop.dataset import TABLE_SCHEMAS


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_records(records) -> list[tuple]:
    normalized_records = (tuple(map(_normalize_value, record)) for record in records)
    return sorted(
        normalized_records,
        key=lambda record: [
            (value is not None, _to_sort_key(value)) for value in record
        ],
    )


def _to_sort_key(value):
    return repr(value) if isinstance(value, list | dict) else value


def rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps converted to UTC."""
    return _sort_records((df.select(*columns) if columns else df).collect())


def values(df, column) -> list:
    return [value for (value,) in rows(df, column)]


def list_data_files(directory) -> set[str]:
    """Return the relative paths of a directory's Parquet files, excluding hidden paths that readers ignore."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("*.parquet")
    )
    return {
        str(path)
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def run_sql(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, record)) for record in result.fetchall()]


def assert_matches_sql(df, query: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the DuckDB query result, with a tolerance for floats. Return the row count."""
    expected_rows = _sort_records(
        [record[name] for name in df.columns] for record in run_sql(query, data_dir)
    )
    approx_rows = [
        tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]
    assert rows(df) == approx_rows
    return len(expected_rows)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass cleanup in ``except Exception`` handlers."""


@contextmanager
def stopped_at(owner, name: str, call: int = 1):
    """Patch a function or method to raise ``SimulatedCrash`` from call number ``call`` on, and expect the block to raise it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, call_or_crash)
        yield
