"""Tests that leases serialize concurrent writes to the same dates."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.sources.lease import LeaseLostError, _LeaseFile, lease
from tests.helpers import D1, D2, D3


def test_lease_prevents_lost_updates(tmp_path):
    counter = [0]

    def increment(_):
        with lease(str(tmp_path), D1):
            previous = counter[0]
            time.sleep(0.02)
            counter[0] = previous + 1

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(increment, range(12)))
    assert counter == [12]
    assert not list(tmp_path.iterdir())


def test_lease_blocks_only_overlapping_dates(tmp_path):
    with lease(str(tmp_path), [D1, D2]), lease(str(tmp_path), D3, wait_seconds=0):
        with pytest.raises(TimeoutError), lease(str(tmp_path), D2, wait_seconds=0):
            pass


def test_expired_lease_file_is_ignored_but_not_deleted(tmp_path):
    lease_file = tmp_path / f"{D1}_{D1}_dead"
    lease_file.touch()
    os.utime(lease_file, (0, 0))
    with lease(str(tmp_path), D1, wait_seconds=0):
        pass
    assert list(tmp_path.iterdir()) == [lease_file]


def test_lease_is_renewed_for_long_running_job(tmp_path):
    with lease(str(tmp_path), D1, expiry_seconds=1):
        with pytest.raises(TimeoutError), lease(str(tmp_path), D1, 2, expiry_seconds=1):
            pass


def test_lease_stays_lost_after_failed_renewals(tmp_path):
    def fail_renewal(lease_file):
        raise OSError

    with lease(str(tmp_path), D1, expiry_seconds=1) as require_held:
        require_held()
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(_LeaseFile, "post", fail_renewal)
            time.sleep(1)
        time.sleep(0.5)
        with pytest.raises(LeaseLostError):
            require_held()
