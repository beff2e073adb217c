"""Every job with reference SQL returns the same rows as DuckDB."""

import os

import pytest

from epiflow.plans import evaluation, features, maintenance, monitoring, outbreaks, reports, streams, text
from tests.oracle import assert_same

MODULES = (reports, features, text, evaluation, streams, monitoring, outbreaks, maintenance)
CASES = sorted(((m, n[:-4].lower()) for m in MODULES for n in dir(m)
               if n.endswith("_SQL") and not n.startswith("_")), key=lambda c: c[1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, data_root, folder, mod, name):
    d = os.path.join(data_root, folder)
    assert_same(getattr(mod, name)(spark, d), d, getattr(mod, name.upper() + "_SQL"))
