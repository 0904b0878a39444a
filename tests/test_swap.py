"""Tests that a write interrupted at any step is atomic and loses no existing rows."""

import contextlib
import itertools

import pytest

from shelfline import schemas
from shelfline.plans.load import archive_source, load
from shelfline.sources import lease, swap
from shelfline.sources.dated_table import DatedTable
from tests.helpers import (
    D1,
    D2,
    D3,
    files_under,
    raw_lines,
    snapshot_rows,
    collect_statuses,
)

EXISTING_ROWS = [("a", D1, "old"), ("b", D1, "kept"), ("c", D2, "old")]


class SimulatedCrash(Exception):
    pass


@contextlib.contextmanager
def stopped_after(steps):
    """Simulate a crash in a swap after a total of ``steps`` manifest writes and file moves."""
    step_counter = itertools.count()

    def inject_crash(func):
        def wrapper(*args):
            if next(step_counter) >= steps:
                raise SimulatedCrash
            func(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(swap, "write_note", inject_crash(swap.write_note))
        patch.setattr(swap, "_move", inject_crash(swap._move))
        yield


# Ten steps: the manifest, two old and two new files with a checksum each, and the manifest again.
@pytest.mark.parametrize("steps", range(10))
def test_interrupted_write_is_atomic_for_readers(spark, tmp_path, steps):
    table = DatedTable(spark, str(tmp_path), schemas.SNAPSHOT)
    table.overwrite(snapshot_rows(spark, EXISTING_ROWS))
    new_rows = [("a", D1, "new"), ("d", D3, "new")]
    with stopped_after(steps):
        table.replace(snapshot_rows(spark, new_rows), [D1, D2, D3])
    assert collect_statuses(table.read()) == (new_rows if steps else EXISTING_ROWS)
    swap.finish_swaps(table.location)
    assert collect_statuses(spark.read.parquet(table.location)) == (
        new_rows if steps else EXISTING_ROWS
    )


@pytest.mark.parametrize("steps", [3, 7])
def test_retry_preserves_existing_rows_absent_from_batch(spark, warehouse, steps):
    warehouse.snapshot.overwrite(snapshot_rows(spark, EXISTING_ROWS))
    source = archive_source(
        raw_lines(spark, dict.fromkeys([D1, D2, D3], [{"id": "a"}]))
    )
    with stopped_after(steps):
        load(warehouse, source, [D1, D2, D3])
    load(warehouse, source, [D1, D2, D3])
    expected = [("a", date, None) for date in (D1, D2, D3)] + EXISTING_ROWS[1:]
    assert collect_statuses(spark.table(f"{warehouse.namespace}.ods_manga")) == expected


def test_replaying_stale_swap_preserves_later_writes(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), schemas.SNAPSHOT)
    with stopped_after(1):
        table.overwrite(snapshot_rows(spark, EXISTING_ROWS))
    [stale_swap] = swap.pending_swaps(table.location)
    table.overwrite(table.read().filter("manga_id != 'a'"))
    stale_swap.finish()
    assert collect_statuses(table.read()) == EXISTING_ROWS[1:]


def test_job_cannot_commit_after_losing_lease(spark, warehouse, monkeypatch):
    warehouse.snapshot.overwrite(snapshot_rows(spark, EXISTING_ROWS))
    files_before = files_under(warehouse.root)
    monkeypatch.setattr(lease, "_TRUSTED_SHARE", 0)
    with pytest.raises(lease.LeaseLostError):
        load(warehouse, archive_source(raw_lines(spark, {D1: [{"id": "a"}]})), D1)
    assert files_under(warehouse.root) == files_before
