"""The command line: mode words in any letter case, and batch as the default."""

import os
import tempfile

import pytest

from thermotill.operators.profile import order_profile, with_cold_drinks_promo
from thermotill.plans.jobs import main, read_profile_csv
from thermotill.sources.sinks import write_csv
from thermotill.live.jobs import read_promo_output


@pytest.fixture(scope="module")
def exports(spark, tables_small):
    base = tempfile.mkdtemp(prefix="thermotill-cli-")
    for name in ("receipts", "weather", "profile_feed"):
        write_csv(spark.read.parquet(os.path.join(tables_small, f"{name}.parquet")), f"{base}/{name}")
    return base


@pytest.mark.parametrize("mode", [[], ["BaTch"]])
def test_batch_mode(spark, exports, tables_small, mode):
    out = os.path.join(tempfile.mkdtemp(prefix="thermotill-cli-"), "out")
    assert main([*mode, f"{exports}/receipts", f"{exports}/weather", out], spark) == 0
    tables = [spark.read.parquet(os.path.join(tables_small, f"{name}.parquet")) for name in ("receipts", "weather")]
    got, want = read_profile_csv(spark, out), order_profile(*tables)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_stream_mode(spark, exports, tables_small):
    out = os.path.join(tempfile.mkdtemp(prefix="thermotill-cli-"), "out")
    assert main(["StreaMing", f"{exports}/profile_feed", out, "--once"], spark) == 0
    feed = with_cold_drinks_promo(spark.read.parquet(os.path.join(tables_small, "profile_feed.parquet")))
    assert read_promo_output(spark, out).count() == feed.count() > 0
