"""Table directory layout and the commit protocol for staged writes.

    uploads/yyyymm=202501/         base data, as plain partitioned Parquet
    uploads/_batches/batch=.../    micro-batches pending compaction, one directory each
    uploads/_staged/               in-progress writes
    uploads/_replaced/             superseded files from earlier runs

Spark's reader ignores directories that start with an underscore. Overwriting in place would lose
rows if a job failed mid-write, so Spark writes to a staging directory, which is then renamed into place.
A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

from shelfwatch.sources.files import HadoopFileSystem


class MicroBatch(NamedTuple):
    """Identifies a streaming query's micro-batch. Each batch is committed to a table at most once."""

    stream: str
    number: int


class TableFolder:
    """Manages the table directory at ``path``. An unpartitioned table is treated as a single partition, 0."""

    def __init__(
        self,
        files: HadoopFileSystem,
        path: str,
        partition_column: str | None,
        read_only: bool = False,
    ) -> None:
        self._files = files
        self._path = path
        self._column = partition_column
        self._read_only = read_only
        # Paths committed by this instance. Writes reuse partition paths, so their file names are tracked too.
        self._own: dict[str, list[str] | None] = {}

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        self._resume()
        return self._files.exists(f"{self._path}/_batches")

    def create(self) -> None:
        """Create the table directory if it doesn't exist."""
        self._files.make_folder(f"{self._path}/_batches")

    def has(self, batch: MicroBatch) -> bool:
        """Return whether this micro-batch, or a later one from the same stream, has been committed."""
        return any(
            other.stream == batch.stream and other.number >= batch.number
            for other in self._batches().values()
        )

    def settled(self) -> dict[int, list[str]]:
        """Return the base data paths visible to plain Parquet readers, grouped by partition."""
        self._resume()
        return self._contents(self._path)

    def pending(self) -> dict[int, list[str]]:
        """Return the data paths of batches pending compaction, grouped by partition."""
        self._resume()
        return self._contents(f"{self._path}/_batches", "*/")

    def new_stage(self) -> str:
        """Return a unique staging directory path."""
        if self._read_only:
            raise PermissionError(f"{self._path} was opened for reading only")
        return f"{self._path}/_staged/{uuid.uuid4().hex}"

    def add_batch(self, staging_dir: str, batch: MicroBatch) -> None:
        """Commit a staged write as a new pending batch."""
        batch_dir = self._next_batch(batch)
        self._files.move(staging_dir, batch_dir)
        self._own |= dict.fromkeys(
            chain([batch_dir], *self._contents(batch_dir).values())
        )

    def replace(
        self,
        staging_dir: str,
        extra_partitions: Iterable[int],
        batch: MicroBatch | None = None,
    ) -> None:
        """Commit a staged write, replacing the partitions it contains and those in ``extra_partitions``.

        The renames are recorded in a manifest first, so the next writer can complete them after a crash.
        """
        staged = self._contents(staging_dir)
        base = self.settled()
        pending = self.pending()
        replaced = {*staged, *extra_partitions}
        obsolete = [
            path
            for partition in replaced
            for path in base.get(partition, []) + pending.get(partition, [])
        ]
        # Remove emptied batches too, except each stream's latest, which records the stream's progress.
        batches = self._batches()
        retained = {
            path.rpartition("/")[0]
            for partition in pending.keys() - replaced
            for path in pending[partition]
        }
        latest_dirs = {
            other.stream: path
            for path, other in batches.items()
            if not (batch and batch.stream == other.stream)
        }
        obsolete += sorted(batches.keys() - retained - set(latest_dirs.values()))

        trash_dir = f"{self._path}/_replaced/{uuid.uuid4().hex}"
        removals = {
            path: f"{trash_dir}/{index}-{path.rpartition('/')[2]}"
            for index, path in enumerate(obsolete)
        }
        additions = {
            path: self._path + path.removeprefix(staging_dir)
            for paths in staged.values()
            for path in paths
        }
        if batch:
            additions[f"{staging_dir}/_batch"] = self._next_batch(batch)
        self._files.make_folder(f"{staging_dir}/_batch")
        moves = [
            [path.removeprefix(self._path) for path in move]
            for move in (*removals.items(), *additions.items())
        ]
        self._files.create(
            f"{self._path}/_publishing",
            json.dumps({"aside": trash_dir[len(self._path) :], "moves": moves}),
        )
        self._resume()

        owned = [
            target
            for path, target in removals.items()
            if self._own.pop(path, ()) in (None, self._files.names(target))
        ]
        for path in (
            staging_dir,
            *([trash_dir] if len(owned) == len(removals) else owned),
        ):
            self._files.remove(path)
        self._own |= {
            path: self._files.names(path) if self._column else None
            for path in additions.values()
        }

    def _resume(self) -> None:
        """Complete an in-progress commit by applying the remaining renames in its manifest."""
        manifest_path = f"{self._path}/_publishing"
        if not self._files.exists(manifest_path):
            return
        if self._read_only:
            raise RuntimeError(
                f"{self._path} is half published; try again, or compact it if its writer has stopped"
            )
        manifest = json.loads(self._files.read(manifest_path))
        for source, target in manifest["moves"]:
            if not self._files.exists(self._path + target):
                self._files.move(self._path + source, self._path + target)
        self.create()
        self._files.move(manifest_path, f"{self._path}{manifest['aside']}/_published")

    def _contents(self, directory: str, glob_prefix: str = "") -> dict[int, list[str]]:
        paths_by_partition = {}
        for path in self._files.matching(
            directory, glob_prefix + (f"{self._column}=*" if self._column else "part-*")
        ):
            paths_by_partition.setdefault(
                int(path.rpartition("=")[2]) if self._column else 0, []
            ).append(path)
        return paths_by_partition

    def _batches(self) -> dict[str, MicroBatch]:
        """Return the committed micro-batches keyed by directory, oldest first."""
        self._resume()
        batch_dirs = self._files.matching(f"{self._path}/_batches", "batch=*")
        parts = (path.rsplit("_", 2)[1:] for path in batch_dirs)
        return {
            path: MicroBatch(stream, int(batch_id))
            for path, (stream, batch_id) in zip(batch_dirs, parts, strict=True)
        }

    def _next_batch(self, batch: MicroBatch) -> str:
        next_seq = (
            max(
                (int(path.rpartition("=")[2][:10]) for path in self._batches()),
                default=0,
            )
            + 1
        )
        return (
            f"{self._path}/_batches/batch={next_seq:010d}_{batch.stream}_{batch.number}"
        )


class HighWaterMark:
    """A monotonically increasing value persisted across restarts, such as the latest time a stream has reached."""

    def __init__(self, files: HadoopFileSystem, directory: str) -> None:
        self._files = files
        self._folder = directory
        self._own = None

    def read(self) -> int | None:
        """Return the highest stored value, or None if there is none."""
        return max(
            (int(name) for name in self._files.names(self._folder)), default=None
        )

    def advance(self, value: int) -> None:
        """Persist ``value`` as the name of an empty file, unless the current mark is at least as high."""
        current = self.read()
        if current is None or value > current:
            self._files.create(f"{self._folder}/{value}", "")
            if self._own is not None:
                self._files.remove(f"{self._folder}/{self._own}")
            self._own = value
