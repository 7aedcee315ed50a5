import pytest

from ratelake.plans import medallion as M
from oracle import assert_same


@pytest.mark.parametrize("name", ["silver_clean", "gold_features", "medallion_run", "bronze_ingest"])
def test_layers_match_statement(spark, sf001, name):
    df = getattr(M, name)(spark, sf001)
    assert_same(df, sf001, getattr(M, name.upper() + "_SQL"))
