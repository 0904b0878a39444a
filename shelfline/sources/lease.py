"""Lease-based locking for jobs that write the same dates in a warehouse.

Plain Parquet has no transactions, so concurrent merges of a date would overwrite each other. Each
job writes a lease file naming its date range, and proceeds only if it then finds no other active
lease that overlaps it. The only requirement on the file system is consistent listings.
"""

import contextlib
import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator

from pyarrow import fs

from shelfline.dates import Dates, parse_dates
from shelfline.paths import open_location

# Safety margin: the holder treats its lease as lost after this fraction of the expiry period.
_TRUSTED_SHARE = 0.8


class LeaseLostError(RuntimeError):
    """The lease was not renewed in time, so another job may be writing the same dates."""


@contextlib.contextmanager
def lease(
    location: str,
    dates: Dates,
    wait_seconds: float | None = None,
    expiry_seconds: float = 300,
) -> Iterator[Callable[[], None]]:
    """Hold an exclusive lease at ``location`` on the range from the first to the last of ``dates``.

    The lease is renewed while the job runs; a crashed job's lease expires after
    ``expiry_seconds``. Yields a check to call before each commit, which raises ``LeaseLostError``
    once renewals have failed for too long. If ``wait_seconds`` is set, raises ``TimeoutError`` when
    the lease cannot be acquired within that time.
    """
    dates = parse_dates(dates)
    if not dates:
        yield lambda: None
        return
    lease_file = _LeaseFile(location, str(dates[0]), str(dates[-1]), expiry_seconds)
    started = time.monotonic()
    while not lease_file.try_to_take():
        if wait_seconds is not None and time.monotonic() - started > wait_seconds:
            raise TimeoutError(
                f"another job still writes between {dates[0]} and {dates[-1]}"
            )
        time.sleep(random.uniform(0.05, 0.5))
    released = threading.Event()
    heartbeat = threading.Thread(
        target=lease_file.renew_until, args=(released,), daemon=True
    )
    heartbeat.start()
    try:
        yield lease_file.require_held
    finally:
        released.set()
        heartbeat.join()
        lease_file.withdraw()


class _LeaseFile:
    """An empty file named ``FIRST_LAST_TOKEN`` whose modification time acts as a heartbeat."""

    def __init__(
        self, location: str, first: str, last: str, expiry_seconds: float
    ) -> None:
        self.filesystem, self.folder = open_location(location)
        self.first = first
        self.last = last
        self.expiry_seconds = expiry_seconds
        self.name = f"{first}_{last}_{uuid.uuid4().hex}"
        self.filesystem.create_dir(self.folder)
        self.renewed_at = time.monotonic()

    def post(self) -> None:
        self.filesystem.open_output_stream(f"{self.folder}/{self.name}").close()

    def withdraw(self) -> None:
        self.filesystem.delete_file(f"{self.folder}/{self.name}")

    def try_to_take(self) -> bool:
        self.renewed_at = time.monotonic()
        self.post()
        entries = self.filesystem.get_file_info(fs.FileSelector(self.folder))
        mtimes = {entry.base_name: entry.mtime for entry in entries if entry.is_file}
        # Measure lease age on the file system's clock to avoid clock skew between jobs.
        now = mtimes.pop(self.name)
        has_conflict = any(
            self._overlaps(name) and (now - mtime).total_seconds() < self.expiry_seconds
            for name, mtime in mtimes.items()
        )
        if has_conflict:
            self.withdraw()
        return not has_conflict

    def renew_until(self, released: threading.Event) -> None:
        while not released.wait(self.expiry_seconds / 5):
            # A lease that expires before or during a renewal is never reacquired.
            with contextlib.suppress(OSError, LeaseLostError):
                started = time.monotonic()
                self.require_held()
                self.post()
                self.require_held()
                self.renewed_at = started

    def require_held(self) -> None:
        if time.monotonic() - self.renewed_at > _TRUSTED_SHARE * self.expiry_seconds:
            raise LeaseLostError(
                f"the lease from {self.first} to {self.last} has run out"
            )

    def _overlaps(self, name: str) -> bool:
        first, _, rest = name.partition("_")
        return first <= self.last and self.first <= rest.partition("_")[0]
