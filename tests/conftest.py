import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from lexis.session import build_session

    session = build_session("local[4]", app="lexis-tests", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = str(tmp_path_factory.mktemp("shared"))
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(data_dir, *tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def close_rows(a, b, key, tol=1e-9):
    """Compare two row lists (dicts) keyed by ``key`` with a float tolerance."""
    ka = {tuple(r[k] for k in key): r for r in a}
    kb = {tuple(r[k] for k in key): r for r in b}
    assert ka.keys() == kb.keys(), (sorted(ka.keys() - kb.keys())[:5], sorted(kb.keys() - ka.keys())[:5])
    for k, ra in ka.items():
        rb = kb[k]
        for col, va in ra.items():
            vb = rb[col]
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (k, col, va, vb)
                else:
                    assert abs(va - vb) <= tol * max(1.0, abs(va)), (k, col, va, vb)
            else:
                assert va == vb, (k, col, va, vb)
