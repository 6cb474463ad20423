import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["edge_lines", "edge_catalog", "person", "person_email", "person_language", "place", "tag", "message"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    import tempfile
    from graphprep.session import build_session
    s = build_session("local[4]", shuffle_partitions=8,
                      **{"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small():
    return dataset("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck_rows(sql: str, dataset_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(dataset_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_bag(actual_rows, expected_rows, rel=1e-9):
    a = sorted((tuple(_norm(x) for x in r) for r in actual_rows), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(df, sql: str, dataset_dir: str, rel=1e-9):
    actual = [tuple(r) for r in df.collect()]
    expected = duck_rows(sql, dataset_dir)
    assert_same_bag(actual, expected, rel)
