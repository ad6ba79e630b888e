"""Report jobs against their expected-result SQL on tables with nulls, repeated rows and keys."""

import os

import pytest
from loadbay.plans import landing_reports as L
from tests.compare import duck


@pytest.fixture(scope="module")
def odd(test_data_dir):
    return os.path.join(test_data_dir, "odd")


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def test_approx_keys_within_bound(spark, odd, con):
    got = {r["source_path"]: r["approx_keys"] for r in L.approx_distinct_keys(spark, odd).collect()}
    truth = {r[0]: r[4] for r in con.execute(L.DUPLICATE_COUNT_SQL).fetchall()}
    assert set(got) == set(truth)
    for folder, n in truth.items():
        assert abs(got[folder] - n) <= (2 if n < 100 else 0.03 * n)
