"""Result tables stored as plain Parquet directories, so any reader sees exactly the current rows.

New data is staged in a sibling directory and committed by rename once complete, so a failed job leaves the previous
result intact. A table supports one writer at a time. A writer deletes superseded files that it wrote itself; files
from earlier runs are archived in the sibling `_replaced` directory.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wardline.functions.flags import quoted
from wardline.sources.files import StoragePath, move_all
from wardline.sources.workspace import resolve_output_dir, run_concurrently

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_result.json"
_ROOT_PART = "."


class ResultTable:
    """A result table at `path`. It is complete only if it has a manifest with a matching part count."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = StoragePath(spark, path)
        self._name = self._folder.qualified().rpartition("/")[2]
        self._claim, self._staged = self._beside("wardline"), self._beside("staged")
        # Directory entries created by this writer. Only valid while the table is unchanged since its last write.
        self._made, self._last_write = set(), None

    def is_claimed(self) -> bool:
        """Return whether a result has ever been written to this path, even partially."""
        return self._claim.exists()

    def exists(self) -> bool:
        """Return whether a complete result exists at this path."""
        return self._record() is not None

    @property
    def note(self) -> dict:
        """Lineage metadata recorded by the writer; empty if there is no complete result."""
        return (self._record() or {}).get("note", {})

    def read(self) -> DataFrame:
        """Read the table with its saved column order and types."""
        return self._read(self.path)

    def replace(
        self,
        rows: DataFrame,
        note: Mapping | None = None,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> ResultTable:
        """Overwrite the table with `rows`, which may be derived from it. `options` are Parquet writer options.

        Raises `FileExistsError` if the directory is non-empty and is not a result table.
        """
        return self._replace(
            rows.write.partitionBy(*partition_by).options(**options), rows.schema, note
        )

    def finish_swap(self) -> ResultTable:
        """Recover from an interrupted commit by publishing the fully staged result, if there is one."""
        if self._staged.exists():
            self._swap(_read_manifest(self._staged), is_own=False)
        return self

    def _replace(
        self,
        writer: DataFrameWriter,
        schema: StructType,
        note: Mapping | None,
        **layout: int,
    ) -> ResultTable:
        with self._draft(writer) as temp_dir:
            manifest = {
                "schema": schema.jsonValue(),
                "parts": temp_dir.count_visible(),
                "note": dict(note or {}),
            }
            self._commit(temp_dir, manifest | layout)
        return self

    @contextmanager
    def _draft(self, writer: DataFrameWriter) -> Iterator[StoragePath]:
        if not self.is_claimed():
            if any(self._folder.names()):
                raise FileExistsError(
                    f"{self.path} is neither empty nor an earlier result; choose another folder"
                )
            self._claim.create_text("")
        temp_dir = self._beside(f"draft-{uuid.uuid4().hex}")
        try:
            writer.parquet(temp_dir.qualified())
            yield temp_dir
        finally:
            temp_dir.remove()

    def _commit(
        self,
        temp_dir: StoragePath,
        manifest: dict,
        retired: Collection[str] | None = None,
    ) -> None:
        """Commit `temp_dir`, replacing the `retired` files, or the whole directory if `retired` is None."""
        self.finish_swap()
        manifest = manifest | {"write": uuid.uuid4().hex, "retired": retired}
        (temp_dir / _MANIFEST_FILE).create_text(json.dumps(manifest))
        temp_dir.move_to(self._staged)
        self._swap(manifest, is_own=True)
        log.info("saved %s", self.path)

    def _swap(self, manifest: dict, is_own: bool) -> None:
        """Publish the staged data, skipping moves completed before an interruption and rolling back on failure."""
        if (self._record() or {}).get("write") != self._last_write:
            self._made = set()
        archive_dir = self._folder / f"../_replaced/{self._name}-{uuid.uuid4().hex}"
        trash_dir = self._beside(f"superseded-{uuid.uuid4().hex}")

        def resolve_move(
            name: str, is_incoming: bool
        ) -> tuple[StoragePath, StoragePath]:
            outgoing_dir = trash_dir if self._made & {name, _ROOT_PART} else archive_dir
            return (
                (self._staged / name, self._folder / name)
                if is_incoming
                else (self._folder / name, outgoing_dir / name)
            )

        steps = self._swap_steps(manifest["retired"]) if manifest else []
        moves = [
            *starmap(resolve_move, steps),
            (self._staged, (trash_dir if is_own else archive_dir) / "_emptied"),
        ]
        move_all((source, target) for source, target in moves if source.exists())
        trash_dir.remove()
        if is_own:
            self._last_write = manifest["write"]
            self._made = self._made - {name for name, _ in steps} | {
                name for name, is_incoming in steps if is_incoming
            }

    def _swap_steps(self, retired: Collection[str] | None) -> list[tuple[str, bool]]:
        """Return the ordered `(name, is_incoming)` moves. Sorting puts each file next to its replacement."""
        if retired is None:
            return [(_ROOT_PART, False), (_ROOT_PART, True)]
        incoming = [
            (name, True)
            for name in self._staged.names()
            if not name.startswith(("_", "."))
        ]
        return [
            (_MANIFEST_FILE, False),
            *sorted(incoming + [(name, False) for name in retired]),
            (_MANIFEST_FILE, True),
        ]

    def _beside(self, suffix: str) -> StoragePath:
        return self._folder / f"../.{self._name}.{suffix}"

    def _record(self) -> dict | None:
        manifest = _read_manifest(self._folder)
        return (
            manifest
            if manifest and manifest["parts"] == self._folder.count_visible()
            else None
        )

    def _required_record(self) -> dict:
        if (manifest := self._record()) is None:
            raise FileNotFoundError(f"no complete result has been saved in {self.path}")
        return manifest

    def _read(self, *paths: str) -> DataFrame:
        schema = StructType.fromJson(self._required_record()["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*map(quoted, schema.names))
        )


def _read_manifest(folder: StoragePath) -> dict:
    manifest_path = folder / _MANIFEST_FILE
    return json.loads(manifest_path.read_text()) if manifest_path.exists() else {}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a result table, which must be complete, or any other Parquet file or directory."""
    table = ResultTable(spark, path)
    return table.read() if table.is_claimed() else spark.read.parquet(path)


def get_auxiliary_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the directory for a job's auxiliary tables: a sibling of its main result, never nested inside it."""
    return f"{resolve_output_dir(spark, output_dir)}/{job}_tables"


def save_all(results: Mapping[str, DataFrame], folder: str) -> dict[str, ResultTable]:
    """Write the results concurrently, each to `<folder>/<name>`."""
    spark = next(iter(results.values())).sparkSession
    write_tasks = {
        name: partial(ResultTable(spark, f"{folder}/{name}").replace, df)
        for name, df in results.items()
    }
    return run_concurrently(spark, write_tasks)
