"""Comparison of recommenders, and metrics of users and products the model never saw."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from nextcart.plans import scoring
from nextcart.plans.labelling import samples_frame

MEANS = ["users", "mean_precision_at_k", "mean_recall_at_k", "map_at_k", "mean_ndcg_at_k"]


def _means(row):
    return pytest.approx([row[name] for name in MEANS], abs=1e-12)


def test_baselines_score_only_by_history(spark, sf001):
    """Labels pass through and never enter a score."""
    samples = samples_frame(spark, sf001)
    lines = scoring.read_tables(spark, sf001, (scoring.PRIOR_LINES,))[scoring.PRIOR_LINES]
    turned = scoring.popularity_predictions(samples.withColumn("y", 1 - samples["y"]), lines)
    same = scoring.popularity_predictions(samples, lines)
    assert turned.select("user_id", "product_id", "score").exceptAll(same.select("user_id", "product_id", "score")).count() == 0
