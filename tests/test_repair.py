"""Repair of damaged histories against a look at every instant."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import as_multiset
from tablewatch.operators.repair import repair_history, ruling_stretches
from tablewatch.spec import HISTORY_COLUMNS, HISTORY_SCHEMA

START = dt.datetime(2026, 9, 1)


def _hour(hours: int | None) -> dt.datetime | None:
    return None if hours is None else START + dt.timedelta(hours=hours)


def _version(table: str | None, size: int | None, start: int, end: int | None, seen: int | None = 0) -> tuple:
    row = {
        "schema_name": "s",
        "table_name": table,
        "table_size_mb": size,
        "last_analyzed_at": _hour(seen),
        "scd_id": "made up",
        "updated_at": _hour(start),
        "valid_from": _hour(start),
        "valid_to": _hour(end),
    }
    return tuple(row.get(c) for c in HISTORY_COLUMNS)


def _random_history(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for table in ("a", "b", None, "c"):
        for _ in range(rng.randint(1, 12)):
            start = rng.randint(0, 20)
            end = rng.choice([None, start, start - 1, *(start + rng.randint(1, 12) for _ in range(6))])
            rows.append(_version(table, rng.choice([None, 1, 2]), start, end, rng.choice([None, 1, 2])))
    return rows + rng.choices(rows, k=4)


@pytest.mark.parametrize("seed", range(6))
def test_every_instant_has_the_state_of_its_ruler(spark, seed):
    rows = _random_history(seed)
    damaged = spark.createDataFrame(rows, HISTORY_SCHEMA).repartition(3)
    repaired = repair_history(damaged)
    found = repaired.collect()
    low = lambda value: (value is not None, value)
    for table in ("a", "b", None, "c"):
        before = [r for r in damaged.collect() if r.table_name == table]
        after = sorted((r for r in found if r.table_name == table), key=lambda r: r.valid_from)
        for a, b in zip(after, after[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or a.table_size_mb != b.table_size_mb
        for half in range(-2, 80):
            at = START + dt.timedelta(minutes=30 * half)
            holds = lambda r: r.valid_from <= at and (r.valid_to is None or at < r.valid_to)
            rulers = sorted(
                filter(holds, before), key=lambda r: (r.valid_from, low(r.table_size_mb), low(r.last_analyzed_at))
            )
            states = [r for r in after if holds(r)]
            assert [r.table_size_mb for r in states] == [r.table_size_mb for r in rulers[-1:]]
            if states and states[0].valid_from == at:
                assert states[0].last_analyzed_at == rulers[-1].last_analyzed_at
    assert len({r.scd_id for r in found}) == len(found)
    assert as_multiset(repair_history(repaired).collect()) == as_multiset(found)


def test_an_empty_history_stays_empty(spark):
    assert repair_history(spark.createDataFrame([], HISTORY_SCHEMA)).collect() == []


def test_work_grows_with_the_number_of_versions():
    many = 200_000
    nested = ruling_stretches(list(range(many)), [2 * many - i for i in range(many)])
    assert len(nested) == 2 * many - 1
