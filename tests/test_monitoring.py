"""Monitoring reports against brute force, hand-worked rows and what really happened."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict

from fleetlens import jobs
from fleetlens.plans.reports import current_records
from fleetlens.plans.staging import ENTITIES
from fleetlens.sources import read_raw


def _at(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


def _kind(value):
    names = {bool: "boolean", int: "number", float: "number", str: "string", type(None): "null", list: "array", dict: "object"}
    return names[type(value)]


def test_payload_keys_match_the_parsed_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = defaultdict(list)
    for name in {e.source for e in ENTITIES.values()}:
        for r in read_raw(spark, folder, name).collect():
            row = r.asDict()
            source = row.get("entity") or name.removeprefix("raw_")
            try:
                document = json.loads(row["data"] or "")
            except ValueError:
                document = None
            found = [(k, _kind(v)) for k, v in document.items()] if isinstance(document, dict) else [(None, "unreadable")]
            for key, kind in found:
                want[source, key, kind].append(row["date"])
    got = {tuple(r) for r in jobs.payload_changes(spark, folder).collect()}
    assert got == {(*k, len(days), min(days), max(days)) for k, days in want.items()} and len(got) > 150
