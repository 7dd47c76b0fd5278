"""Tests for entry points that have a reference SQL definition."""

from __future__ import annotations

import pytest

from demandloom.plans import get_entry_points
from demandloom.plans.definitions import list_definition_names
from tests.support import UNSCALABLE_PLAN_PATTERN, parametrize_entry_points

ENTRY_POINTS_WITH_SQL = sorted(set(list_definition_names()) & set(get_entry_points()))


@parametrize_entry_points(ENTRY_POINTS_WITH_SQL)
def test_physical_plan_has_no_unscalable_operators(result):
    assert not UNSCALABLE_PLAN_PATTERN.findall(result.plan)
