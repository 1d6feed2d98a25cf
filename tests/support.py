"""Helpers shared by the tests: DuckDB views over the test tables and row comparison."""

from __future__ import annotations

import duckdb


def duck(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the named tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple], digits: int = 9) -> bool:
    """Multiset equality of rows, with doubles rounded."""

    def norm(row):
        return tuple(round(v, digits) if isinstance(v, float) else v for v in row)

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(map(norm, a), key=key) == sorted(map(norm, b), key=key)
