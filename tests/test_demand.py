"""The demand forecast on weeks that it has not seen."""

from __future__ import annotations

import datetime as dt
import math

from ordertrail import jobs

WEEKS = "market_code string, week date, moves long"
MONDAY = dt.date(2020, 1, 6)


def test_job(spark, tiny):
    rows = jobs.demand_forecast(spark, tiny).collect()
    assert rows and all(r.expected_moves >= 0 for r in rows)
