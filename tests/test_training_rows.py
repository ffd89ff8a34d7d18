"""Fitted models do not depend on how the input was split."""

from __future__ import annotations

from attar.operators import models as M
from attar.operators.features import fit_one_hot, train_test_split
from attar.operators.profiling import clean_ledger
from attar.plans import models
from attar.plans.models import _spread
from attar.sources.tables import ShopTables
from tests.conftest import data_dir


def test_forest_is_the_same_from_two_and_eight_partitions(spark):
    ledger = ShopTables(spark, data_dir("sf0.001")).ledger
    clean, spec = clean_ledger(ledger), fit_one_hot(ledger)
    trees = []
    for parts in (2, 8):
        data = M.PriceData(_spread(spark, train_test_split(clean.repartition(parts))), spec)
        trees.append(M.fit_price_forest(data, trees=5, max_depth=4).toDebugString.split("\n", 1)[1])
        data.rows.unpersist()
    assert trees[0] == trees[1]


def test_more_rows_are_fitted_on_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(models, "PARTITION_ROWS", 50)
    for rows, partitions in ((40, 32), (4000, 80)):
        spread = models._spread(spark, spark.range(rows))
        assert spread.rdd.getNumPartitions() == partitions
        spread.unpersist()
