"""Crash-safe file replacement: an interrupted swap neither loses nor duplicates data."""

import json
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from dewline.filesystem import Folder

_REDO_LOG_FILE = "redo.json"
_MAX_MOVE_WORKERS = 32
_FILES_PER_WORKER = 8


class FileSwap:
    """Replaces files in the ``data`` directory via the sibling ``work`` directory, whose name ends in ``.work``.

    New files are first fully staged in ``work``. A small redo log then records the moves, so the next reader or writer
    can complete them if the job is interrupted. Nothing is deleted: replaced files are archived under ``replaced`` in
    the work directory. No job reads them again, so they can be removed at any time. Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.data = Folder(spark, path)
        self.work = Folder(spark, f"{self.data.root}.work")

    def staging(self) -> AbstractContextManager[str]:
        """Provide a new staging directory in ``work`` for one swap. It is kept on error, as recovery may need it."""
        return self.work.temporary("staged", keep_on_error=True)

    def exchange(
        self,
        staging_dir: str,
        files_to_remove: Collection[str],
        files_to_add: Mapping[str, str],
    ) -> None:
        """Archive ``files_to_remove``, then move each staged file in ``files_to_add`` to its mapped target name."""
        if missing_files := [
            name for name in files_to_remove if not self.data.exists(name)
        ]:
            raise FileNotFoundError(
                f"another job has replaced {self.data.path(missing_files[0])} since it was read"
            )
        if len(set(files_to_add.values())) < len(files_to_add):
            raise ValueError("two staged files would get the same name")
        archive_dir = f"replaced/{staging_dir.removeprefix('staged-')}"
        self.work.create_text(
            _REDO_LOG_FILE,
            json.dumps(
                {
                    "aside": archive_dir,
                    "leaving": list(files_to_remove),
                    "arriving": files_to_add,
                }
            ),
        )
        self.complete()

    def complete(self) -> None:
        """Replay any pending moves from the redo log. Idempotent, even when two processes run it concurrently."""
        if not self.work.exists(_REDO_LOG_FILE):
            return
        redo_log = json.loads(self.work.read_text(_REDO_LOG_FILE))
        archive_names = {
            name: f"{redo_log['aside']}/{i}-{name.rpartition('/')[2]}"
            for i, name in enumerate(redo_log["leaving"])
        }
        _move_files(self.data, archive_names, self.work)
        _move_files(self.work, redo_log["arriving"], self.data)
        _move_idempotent(
            self.work,
            _REDO_LOG_FILE,
            self.work,
            f"{redo_log['aside']}/{_REDO_LOG_FILE}",
        )


def _move_files(source: Folder, new_names: Mapping[str, str], target: Folder) -> None:
    """Move files, in parallel if there are many, because every move on an object store is a blocking copy."""

    def move(name: str) -> None:
        _move_idempotent(source, name, target, new_names[name])

    num_workers = min(len(new_names) // _FILES_PER_WORKER, _MAX_MOVE_WORKERS)
    if num_workers > 1:
        with ThreadPoolExecutor(num_workers) as pool:
            list(pool.map(move, new_names))
    else:
        for name in new_names:
            move(name)


def _move_idempotent(source: Folder, name: str, target: Folder, new_name: str) -> None:
    try:
        source.move(name, new_name, target)
    except (OSError, Py4JJavaError):
        if not target.exists(new_name):
            raise
