import math
import os

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        import datetime
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    got = con.execute(f"select {', '.join(columns)} from ({sql})").fetchall()
    return sorted((tuple(canon(x) for x in r) for r in got), key=repr)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr(tuple(x for x in row if not isinstance(x, float)))


def assert_same(df, folder, sql):
    """Same rows as the SQL; doubles are compared to 6 places, with a tolerance for summation order."""
    got = rows(df)
    exp = duck_rows(folder, sql, df.columns)
    assert len(got) == len(exp)
    if got != exp:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
        assert all(_close(a, b) for a, b in zip(got, exp)), [(a, b) for a, b in zip(got, exp) if not _close(a, b)][:3]
