"""Comparison of DataFrame results as multisets of normalised rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return None if math.isnan(float(v)) else round(float(v), 9)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def bag(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None))


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    g, w = bag(got), bag(expected)
    assert g == w, f"extra {list((g - w).items())[:5]} missing {list((w - g).items())[:5]}"


def rows(spark_df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in spark_df.collect()), key=repr)
