import datetime as dt
import decimal
import os
import sys
from pathlib import Path

import pandas as pd
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_local_session

    return build_local_session(cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


def normalise(value):
    """Comparable form of a cell: numbers as rounded floats, instants as naive UTC."""
    if value is None or value is pd.NaT or (not isinstance(value, (list, tuple, bytes)) and pd.isna(value)):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, bool) or isinstance(value, int):
        return int(value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of(records, columns):
    out = [tuple(normalise(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df, ignore=()):
    """Equal as multisets over the columns both results share."""
    spark_cols = [c for c in spark_df.columns if c not in ignore]
    cols = [c for c in spark_cols if c in duck_df.columns]
    assert cols, "no shared columns"
    missing = [c for c in spark_cols if c not in duck_df.columns]
    assert not missing, f"expected result lacks columns {missing}"
    left = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    right = rows_of(duck_df[cols].to_dict("records"), cols)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected rows"
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (c, a, b)
            else:
                assert x == y, (c, a, b)
