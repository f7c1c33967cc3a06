"""Propensity: deterministic split, scaling, training, stored model and scores."""

from __future__ import annotations

import pytest
from retailstar.plans import propensity
from retailstar.plans.star_model import SalesStar
from retailstar.sources.erp import read_drop_files
from retailstar.sources.storage import new_workspace
from retailstar.sources.tables import TableStore


@pytest.fixture(scope="module")
def workspace(spark, small_dir):
    store = TableStore(spark, new_workspace(spark, "propensity_test"))
    return propensity.PropensityWorkspace(SalesStar.from_data_dir(spark, small_dir), store)


def test_forward_model_ranks_held_out_customers(spark, small_dir):
    scored = propensity.forward_propensity(spark, SalesStar.from_data_dir(spark, small_dir))
    rows = [(r["label"], r["purchase_probability"]) for r in scored.where("split = 'test'").collect()]
    pos = [p for label, p in rows if label == 1]
    neg = [p for label, p in rows if label == 0]
    assert pos and neg
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert wins / (len(pos) * len(neg)) >= 0.65
    assert scored.count() == scored.select("sk_cliente").distinct().count()


def test_scoring_needs_a_stored_model(spark, workspace, scratch):
    with pytest.raises(LookupError, match="best_model"):
        propensity.PropensityWorkspace(workspace.star, TableStore(spark, scratch)).score()


def test_both_feature_sets_see_the_same_later_purchases(spark, small_dir, scratch):
    star = SalesStar.from_data_dir(spark, small_dir)
    rows = propensity.feature_set_comparison(star, TableStore(spark, scratch)).collect()
    assert [(r.feature_set, r.n_features) for r in rows] == [("small", 11)] * 3 + [("full", 15)] * 3
    best = max(r.auc for r in rows)
    assert [r.is_best for r in rows].index(True) == [r.auc for r in rows].index(best) and sum(r.is_best for r in rows) == 1
