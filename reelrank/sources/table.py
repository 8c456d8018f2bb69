"""Parquet tables with atomic commits.

Data is written to a new directory first; a small versioned manifest then lists the directories that
make up the table. Data is never overwritten, so an interrupted job leaves the previous version
readable, and a DataFrame read from a table is a snapshot unaffected by later writes. Concurrent
writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources import folders

# Tiered compaction: this many parts of one tier are merged into one part of the next. The number of
# active parts and the write amplification thus grow logarithmically with the number of writes.
PARTS_PER_TIER = 8


class ManifestLog:
    """A directory's versioned manifests. The latest complete manifest is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_versions"

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:010d}"

    def _last_number(self) -> int:
        """Return the highest version number, using a pointer file to avoid a directory listing.

        The pointer may be stale or partially written.
        """
        if not folders.exists(self._spark, self._folder):
            return 0
        pointer = (
            folders.read_text_if_complete(self._spark, f"{self._folder}/latest") or ""
        )
        if pointer.isdigit():
            number = int(pointer)
        else:
            names = folders.names_descending(self._spark, self._folder)
            number = next((int(name) for name in names if name.isdigit()), 0)
        while folders.exists(self._spark, self._file(number + 1)):
            number += 1
        return number

    def latest(self) -> dict | None:
        for number in range(self._last_number(), 0, -1):
            try:
                return json.loads(
                    folders.read_text_if_complete(self._spark, self._file(number)) or ""
                )
            except json.JSONDecodeError:
                # Skip incomplete manifests from in-progress or failed writes.
                continue
        return None

    def publish(self, manifest: dict) -> None:
        number = self._last_number() + 1
        folders.create_text(self._spark, self._file(number), json.dumps(manifest))
        folders.create_text(
            self._spark, f"{self._folder}/latest", str(number), overwrite=True
        )


class Table:
    """A versioned Parquet table stored at ``path``.

    Every write returns the written rows, read back from storage. A write with the same ``batch_id``
    as the previous write stores nothing, which makes replaying a streaming micro-batch idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._versions = ManifestLog(spark, self.path)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self, if_absent: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot.

        If the table does not exist, return an empty DataFrame with the schema ``if_absent``, or
        raise ``FileNotFoundError`` if no schema is given.
        """
        manifest = self._versions.latest()
        if manifest is not None:
            return self._contents(manifest)
        if if_absent is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.spark.createDataFrame([], if_absent).limit(0)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return self._commit(rows, [], batch_id, keep_stored=False)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        return self._commit(rows, [], batch_id)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> DataFrame:
        """Insert ``rows``, replacing existing rows with the same ``key``.

        Keys in ``rows`` must be unique and non-null. Only ``rows`` are written, regardless of the
        table's size.
        """
        return self._commit(rows, list(key), batch_id)

    def unused_folders(self) -> list[str]:
        """List data directories of old or uncommitted versions, for a retention job to remove."""
        active_parts = (self._versions.latest() or {}).get("parts", [])
        names = folders.names_descending(self.spark, f"{self.path}/data")
        return [
            self._part_path(name) for name in sorted(set(names) - set(active_parts))
        ]

    def _commit(
        self,
        rows: DataFrame,
        key: list[str],
        batch_id: int | None,
        keep_stored: bool = True,
    ) -> DataFrame:
        manifest = self._versions.latest()
        if manifest and batch_id is not None and batch_id == manifest["batch_id"]:
            # A stateful stream commits its state only if the batch is fully evaluated.
            rows.write.format("noop").mode("append").save()
            return self._scan(manifest, manifest["parts"][-1:])
        parts, tiers = [], []
        if manifest and keep_stored:
            rows = rows.to(StructType.fromJson(manifest["schema"]))
            parts, tiers = self._parts_to_build_on(manifest, key)
        manifest = {
            "parts": [*parts, self._write(rows)],
            "tiers": [*tiers, 0],
            "key": key,
            "batch_id": batch_id,
            "schema": rows.schema.toNullable().jsonValue(),
        }
        self._versions.publish(manifest)
        return self._scan(manifest, manifest["parts"][-1:])

    def _parts_to_build_on(
        self, manifest: dict, key: list[str]
    ) -> tuple[list[str], list[int]]:
        """Compact the existing parts if needed, and return the resulting parts and their tiers."""
        parts = manifest["parts"]
        tiers = manifest.get("tiers", [0] * len(parts))
        if len(parts) > 1 and manifest["key"] != key:
            return [self._write(self._contents(manifest))], [tiers[0] + 1]
        while tiers[-PARTS_PER_TIER:] == [tiers[-1]] * PARTS_PER_TIER:
            compacted = self._write(
                self._contents(manifest | {"parts": parts[-PARTS_PER_TIER:]})
            )
            parts = [*parts[:-PARTS_PER_TIER], compacted]
            tiers = [*tiers[:-PARTS_PER_TIER], tiers[-1] + 1]
        return parts, tiers

    def _part_path(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(self._part_path(part))
        return part

    def _scan(self, manifest: dict, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        return self.spark.read.schema(schema).parquet(*map(self._part_path, parts))

    def _contents(self, manifest: dict) -> DataFrame:
        key, (base, *upserts) = manifest["key"], manifest["parts"]
        if not key or not upserts:
            return self._scan(manifest, manifest["parts"])
        upsert_dfs = [
            self._scan(manifest, [part]).withColumn("_order", F.lit(order))
            for order, part in enumerate(upserts)
        ]
        changes = reduce(DataFrame.unionByName, upsert_dfs)
        row_num = F.row_number().over(
            Window.partitionBy(*key).orderBy(F.desc("_order"))
        )
        latest = (
            changes.withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_age", "_order")
        )
        # An anti join avoids shuffling the large base part as long as the changes are small.
        unchanged = self._scan(manifest, [base]).join(
            changes.select(*key), key, "left_anti"
        )
        return latest.unionByName(unchanged)
