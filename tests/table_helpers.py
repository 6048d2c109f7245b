import math
import os

import duckdb


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str, query: str) -> list[tuple]:
    con = duckdb.connect()
    for t in ("ratings", "movies", "rating_lines", "movie_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(query).fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _key(row):
    return tuple((v is None, "" if v is None else str(round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same(got: list[tuple], want: list[tuple], tol: float = 1e-9):
    assert len(got) == len(want)
    for x, y in zip(sorted(got, key=_key), sorted(want, key=_key)):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=tol), (x, y)
            else:
                assert u == v, (x, y)
