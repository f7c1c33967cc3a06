"""Stored star: refresh in layer order, reruns change nothing, new files count once."""

from __future__ import annotations

import os

from retailstar.plans import reports
from retailstar.plans.star_model import SalesStar


def _drop(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_fact_preview_is_a_sub_multiset_of_the_fact(spark, small_dir):
    star = SalesStar.from_data_dir(spark, small_dir)
    preview = reports.fact_preview(star)
    assert preview.count() == 20
    assert preview.exceptAll(star.fact).count() == 0
