"""The version log that records which Parquet folders make up a table.

Overwriting a folder removes the old rows before the new ones are complete. Instead, every write goes
to a new folder and is committed by a small numbered file under ``versions/`` that lists the table's
folders. Readers use the highest version number, so a partial write is never visible.

There is no concurrency control: run only one writer per table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql.types import StructType

from ebbmark.sources.files import Folder

# This partition may hold rows belonging to any other, so it is never pruned.
MIXED_PARTITION = 0


@dataclass(frozen=True)
class BatchId:
    """Identifies a streaming micro-batch so that a table can skip it on replay."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    number: int
    schema: dict
    # SQL expression that computes a row's partition. Fixed by the table's first write.
    partition_by: str | None
    # Maps each folder to its partition, or to None if its rows are unpartitioned.
    folders: dict[str, int | None] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def is_partitioned(self) -> bool:
        return any(partition is not None for partition in self.folders.values())

    def folders_of(self, partitions: Collection[int] | None) -> list[str]:
        """Return the folders that may contain rows of ``partitions``, or all folders if it is None."""
        selected_partitions = (
            {*self.folders.values()}
            if partitions is None
            else {None, MIXED_PARTITION, *partitions}
        )
        return [
            name
            for name, partition in self.folders.items()
            if partition in selected_partitions
        ]

    def has_taken(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.last_batches.get(batch_id.stream, -1) >= batch_id.number
        )


class VersionLog:
    """Reads and writes the version files in ``table_folder``. ``initial`` is current until the first commit."""

    def __init__(self, table_folder: Folder, initial: TableVersion):
        self._home = table_folder
        self._known = initial
        self.files = f"{table_folder.path}/versions/*.json"

    def numbered(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._home.read_text(_version_file_path(number)))
        )

    def current(self) -> TableVersion:
        version = self._known
        number = version.number or max(
            map(_parse_version_number, self._home.names("versions")), default=0
        )
        while self._home.has(_version_file_path(number + 1)):
            number += 1
        if number != version.number:
            self._known = version = self.numbered(number)
        return version

    def add(
        self, base_version: TableVersion, batch_id: BatchId | None, **changes
    ) -> None:
        """Commit the next version by applying ``changes`` to ``base_version``."""
        last_batches = base_version.last_batches | (
            {batch_id.stream: batch_id.number} if batch_id else {}
        )
        version = replace(
            base_version,
            number=base_version.number + 1,
            last_batches=last_batches,
            **changes,
        )
        self._home.add_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._known = version


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def _parse_version_number(filename: str) -> int:
    return int(filename.removesuffix(".json")) if filename.endswith(".json") else 0
