"""Every job that has a reference SQL text next to it returns the same rows as
that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import os

from support import assert_same_multiset, data_root

import labtrail.plans


def _pairs():
    out = []
    for info in pkgutil.iter_modules(labtrail.plans.__path__):
        mod = importlib.import_module(f"labtrail.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_multiset(job(spark, folder), sql, folder)
