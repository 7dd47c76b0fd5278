"""Check how often large jobs scan and shuffle the sales fact table, using executed plans."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from demandloom.plans.regional.enrichment import regional_enrichment
from demandloom.plans.regional.forecasts import sales_feature_table
from tests.support import UNSCALABLE_PLAN_PATTERN, capture_executed_plans


@pytest.mark.parametrize(
    ("job", "times"), [(regional_enrichment, 1), (sales_feature_table, 2)]
)
def test_sales_shuffle_count_with_auto_broadcast_disabled(
    spark, awkward_dir, configure, job, times
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    plans = "\n".join(capture_executed_plans(spark, lambda: job(spark, awkward_dir)))
    # Only transaction-level sales have the xprod column, so it identifies fact table shuffles.
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*xprod#", plans)) == times
    assert not UNSCALABLE_PLAN_PATTERN.findall(plans)
