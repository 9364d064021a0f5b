"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(input_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.0001"))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, input_dir: str, limit: int = 5) -> int:
    """The DataFrame equals the SQL result as a multiset of rows, column by column."""
    cols, expected = duckdb_rows(sql, input_dir)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    actual = normalised(tuple(r) for r in df.collect())
    wanted = normalised(expected)
    missing = wanted - actual
    extra = actual - wanted
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:limit]}; extra e.g. {list(extra)[:limit]}"
    )
    return len(expected)
