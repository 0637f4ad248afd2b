"""A backlog of order changes, read in any order and in steps of any size, gives the batch result."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shopflow.operators import dims
from shopflow.plans import changes
from shopflow.streaming import order_backlog

AS_OF = "2025-06-15"


def loader_of(spark, base_dir: str):
    def load():
        chg = changes.changes(spark, base_dir)
        return dims.user_dimension(chg, AS_OF), dims.province_dimension(chg)

    return load


def test_a_step_reads_the_days_around_its_own():
    day = dt.date(2025, 6, 10)
    near = order_backlog._near([day, dt.date(1, 1, 1)], dt.timedelta(hours=24))
    assert near == [dt.date(1, 1, 1), dt.date(1, 1, 2), dt.date(2025, 6, 9), day, dt.date(2025, 6, 11)]
