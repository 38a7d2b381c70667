"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("labelled_students", "unlabelled_students", "attendance_log", "counsellor_notes",
          "fold_scores", "keyword_lexicon", "valence_lexicon", "stop_words")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert(None)
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(key).reset_index(drop=True)
    exp = expected.sort_values(key).reset_index(drop=True)
    bad = []
    for c in got.columns:
        for a, b in zip(got[c], exp[c]):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                if a is not b:
                    bad.append((c, a, b))
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol):
                    bad.append((c, a, b))
            elif a != b:
                bad.append((c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
