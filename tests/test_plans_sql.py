"""Every plan with a DuckDB statement of its result returns exactly that, on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from helpers import assert_frames_match, data_root, duckdb_frame
from viewcast.plans import diagnostics, feed, forecasting, pages, profile, segments, store, traffic, transforms

MODULES = [segments, transforms, profile, store, feed, diagnostics, forecasting, pages, traffic]


def _cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None and fn.__module__ == mod.__name__:
                    yield pytest.param(fn, getattr(mod, name), id=name[:-4].lower())


def _dirs():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("fn,sql", list(_cases()))
def test_matches_duckdb_sql(spark, folder, fn, sql):
    data_dir = os.path.join(data_root(), folder)
    actual = fn(spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, sql)
    assert_frames_match(actual, expected)
