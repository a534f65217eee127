"""Versioned output tables with atomic commits, so an interrupted or retried job never exposes a partial write.

Every write goes to a new subfolder and is then committed by a small version file that lists it. Readers use the
latest version file. Nothing is overwritten or deleted: `superseded` lists the subfolders that the storage
system's retention policy may remove, along with the older version files.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, rank
from pyspark.sql.types import StructType

from tripweave.errors import SourceError
from tripweave.session import checkpointed
from tripweave.sources.filesystem import Folder, escape_glob
from tripweave.sources.locality import compute_bounding_boxes, inside

MAX_PARTS = 16
PART_NAME_PATTERN = re.compile(r"v(?P<number>\d+)-[0-9a-f]{12}")

# Parquet skips data at page granularity, so tables filtered by bounding box use small pages.
LOCAL_PAGE_ROWS = 1024


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version: its subfolders, schema, input fingerprint and last committed micro-batch ID."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    stamp: str | None = None
    batch: int = -1


class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    With a `key`, appends are upserts: new rows supersede all earlier rows with the same key. With `cell_bits` (see
    `compute_bounding_boxes`), rows are clustered so the cost of `read_near` stays roughly constant as history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        cell_bits: Mapping[str, int] | None = None,
    ):
        self.path = path
        self._spark = spark
        self._key = key
        self._cell_bits = cell_bits
        self._folder = Folder(spark, path)

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if there is none."""
        name = self._folder.last_match("_versions/*.json")
        return (
            TableVersion(**json.loads(self._folder.read_text(f"_versions/{name}")))
            if name
            else TableVersion()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read the current rows that match `condition`.

        The filter runs before deduplication, so if it matches a superseded row it must also match its replacement.
        """
        version = self.version()
        if not version.number:
            raise SourceError(f"No table has been written to {self.path}")
        return self._rows(version, condition).drop("_version")

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read the rows in the batch's bounding boxes, a superset of those matching it on the `cell_bits` columns."""
        return self.read(inside(*compute_bounding_boxes(batch, self._cell_bits)))

    def replace(
        self,
        rows: DataFrame,
        stamp: str | None = None,
        audit: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return them as read back from storage.

        `audit` runs on the written rows before the commit; if it raises, the previous version stays current.
        """
        previous = self.version()
        version = replace(
            self._write(self._marked(rows, previous), previous), stamp=stamp
        )
        stored = self._rows(version).drop("_version")
        if audit is not None:
            audit(stored)
        self._commit(version)
        return stored

    def append(
        self, rows: DataFrame, batch: int | None = None, origin: DataFrame | None = None
    ) -> None:
        """Append `rows` without rewriting existing data. A streaming `batch` that is already committed is skipped.

        Computing bounding boxes requires a checkpoint and an extra scan of `rows`. To avoid this, pass a cheaper
        `origin` DataFrame that occupies the same grid cells.
        """
        previous = self.version()
        if batch is not None and batch <= previous.batch:
            return
        added = self._write(self._marked(rows, previous), previous, origin)
        version = replace(
            added,
            parts=previous.parts + added.parts,
            batch=previous.batch if batch is None else batch,
        )
        self._commit(
            self._compacted(version, previous)
            if len(version.parts) > MAX_PARTS
            else version
        )

    def superseded(self) -> list[str]:
        """List the unreferenced subfolders left by earlier versions and failed writes, excluding writes in progress."""
        version = self.version()
        parts = filter(None, map(PART_NAME_PATTERN.fullmatch, self._folder.names()))
        stale = (
            part[0]
            for part in parts
            if int(part["number"]) <= version.number and part[0] not in version.parts
        )
        return sorted(f"{self.path}/{name}" for name in stale)

    def _compacted(self, version: TableVersion, previous: TableVersion) -> TableVersion:
        """Compact the small recent parts, skipping leading parts that are larger than all later parts combined."""
        sizes = [self._folder.size_of(part) for part in version.parts]
        num_skipped = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted = self._write(
            self._rows(replace(version, parts=version.parts[num_skipped:])), previous
        )
        return replace(version, parts=version.parts[:num_skipped] + compacted.parts)

    def _marked(self, rows: DataFrame, previous: TableVersion) -> DataFrame:
        return (
            rows.withColumn("_version", lit(previous.number + 1)) if self._key else rows
        )

    def _write(
        self, rows: DataFrame, previous: TableVersion, origin: DataFrame | None = None
    ) -> TableVersion:
        part = f"v{previous.number + 1}-{uuid.uuid4().hex[:12]}"
        (self._by_box(rows, origin) if self._cell_bits else rows.write).parquet(
            f"{self.path}/{part}"
        )
        return TableVersion(
            previous.number + 1, [part], rows.schema.jsonValue(), batch=previous.batch
        )

    def _by_box(self, rows: DataFrame, origin: DataFrame | None) -> DataFrameWriter:
        if origin is None:
            rows = origin = checkpointed(rows)
        predicates = ", ".join(
            ["false", *map(inside, compute_bounding_boxes(origin, self._cell_bits))]
        )
        with_box = rows.withColumn(
            "box", expr(f"array_position(array({predicates}), true)")
        )
        writer = with_box.sortWithinPartitions(
            "box", *self._cell_bits
        ).write.partitionBy("box")
        return writer.option("parquet.page.row.count.limit", LOCAL_PAGE_ROWS)

    def _commit(self, version: TableVersion) -> None:
        self._folder.create_text(
            f"_versions/{version.number:010d}.json", json.dumps(asdict(version))
        )

    def _rows(
        self, version: TableVersion, condition: Column | str = "true"
    ) -> DataFrame:
        paths = [escape_glob(f"{self.path}/{part}") for part in version.parts]
        reader = self._spark.read.schema(StructType.fromJson(version.schema))
        rows = reader.parquet(*paths, recursiveFileLookup=True).filter(condition)
        if not self._key or len(paths) == 1:
            return rows
        version_window = Window.partitionBy(*self._key).orderBy(desc("_version"))
        return (
            rows.withColumn("_age", rank().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )
