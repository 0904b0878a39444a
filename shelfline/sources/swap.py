"""Crash-safe replacement of table partitions.

New files are written to a staging folder. Writing a manifest of the old and new files commits the
swap, after which the old files are archived and the new ones are moved into place. Until the moves
complete, readers resolve files through the manifest, and any later writer finishes the swap.
Committed files are never deleted; old ones stay in ``_replaced`` until a storage retention policy
removes them.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyarrow import fs

from shelfline.paths import (
    STAGING_FOLDER,
    child_files,
    child_folders,
    open_location,
    read_text_file,
    write_note,
)

PENDING_FOLDER = "_pending"
REPLACED_FOLDER = "_replaced"


@dataclass(frozen=True)
class Swap:
    """Manifest of the ``old`` and ``new`` file names in each partition that a write replaces."""

    table: str
    name: str
    old: dict[str, list[str]]
    new: dict[str, list[str]]

    @property
    def staging(self) -> str:
        return f"{self.table}/{STAGING_FOLDER}/{self.name}"

    def data_files(self, folder: str) -> list[tuple[str, str]]:
        """Return the current root (staging or table) and path of each new data file in a folder."""
        staged_files = set(child_files(f"{self.staging}/{folder}"))
        names = [name for name in self.new[folder] if not name.startswith(".")]
        roots = [self.staging if name in staged_files else self.table for name in names]
        return [
            (root, f"{root}/{folder}/{name}")
            for root, name in zip(roots, names, strict=True)
        ]

    def finish(self) -> None:
        """Complete the remaining file moves. Safe to call from concurrent jobs."""
        filesystem, table_path = open_location(self.table)
        archive_path = f"{table_path}/{REPLACED_FOLDER}/{self.name}"
        _move_files(filesystem, self.old, table_path, archive_path)
        _move_files(
            filesystem,
            self.new,
            f"{table_path}/{STAGING_FOLDER}/{self.name}",
            table_path,
        )
        _move_files(filesystem, {PENDING_FOLDER: [self.name]}, table_path, archive_path)


def pending_swaps(table: str) -> list[Swap]:
    """Return the swaps that are committed but not yet finished."""
    folder = f"{table}/{PENDING_FOLDER}"
    manifests = {
        name: read_text_file(f"{folder}/{name}")
        for name in child_files(folder)
        if name[0] != "."
    }
    return [
        Swap(table, name, **json.loads(manifest))
        for name, manifest in manifests.items()
        if manifest
    ]


def finish_swaps(table: str) -> None:
    """Finish any swaps left pending by interrupted jobs."""
    for swap in pending_swaps(table):
        swap.finish()


def swap_in(
    table: str,
    write: Callable[[str], None],
    folders_to_clear: Iterable[str],
    pre_commit: Callable[[], None] | None,
) -> None:
    """Replace the partitions that ``write`` stages, and empty any others in ``folders_to_clear``.

    ``write`` receives the staging location. ``pre_commit`` is called just before the commit and
    can abort it by raising an exception.
    """
    swap_id = uuid.uuid4().hex
    staging = f"{table}/{STAGING_FOLDER}/{swap_id}"
    filesystem, staging_path = open_location(staging)
    filesystem.create_dir(staging_path)
    try:
        write(staging)
        finish_swaps(table)
        folders = sorted({*child_folders(staging), *folders_to_clear})
        old, new = (
            {f: child_files(f"{root}/{f}") for f in folders}
            for root in (table, staging)
        )
        if pre_commit:
            pre_commit()
    except BaseException:
        filesystem.delete_dir(staging_path)
        raise
    write_note(
        f"{table}/{PENDING_FOLDER}/{swap_id}", json.dumps({"old": old, "new": new})
    )
    Swap(table, swap_id, old, new).finish()
    filesystem.delete_dir(staging_path)


def _move_files(
    filesystem: fs.FileSystem, files: dict[str, list[str]], source: str, target: str
) -> None:
    paths = [f"{folder}/{name}" for folder, names in files.items() for name in names]
    for folder in filter(files.get, files):
        filesystem.create_dir(f"{target}/{folder}")
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda path: _move(filesystem, f"{source}/{path}", f"{target}/{path}"),
                paths,
            )
        )


def _move(filesystem: fs.FileSystem, source: str, target: str) -> None:
    try:
        filesystem.move(source, target)
    except OSError:
        if filesystem.get_file_info(source).is_file:
            raise
