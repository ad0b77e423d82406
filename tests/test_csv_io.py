"""CSV export and positional load: exact round trips and rejected rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from kitchen_ledger import jobs


def _scratch():
    return tempfile.mkdtemp(prefix="kl-csv-")


def test_round_trip_of_every_table(spark, sf001):
    for r in jobs.csv_round_trip(spark, sf001).collect():
        assert r.rows_back == r.rows_in and r.rows_rejected == 0 and r.mismatched == 0, r
