"""A merge-on-read Parquet table with atomic updates.

Each update is a plain Parquet write to a new numbered revision directory, and is committed once
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so an interrupted write
leaves the table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.joins import look_up
from rinkcast.sources import storage

_FULL, _PATCH = "full", "patch"


@dataclass(frozen=True)
class MergeOnReadTable:
    """The latest full snapshot at `location`, merged with all subsequent patches.

    A patch writes only the changed rows. After `max_patches` patches, the table is compacted into
    a new snapshot to keep reads cheap.
    """

    spark: SparkSession
    location: str
    max_patches: int = 32

    def exists(self) -> bool:
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Read the current revision; later writes do not affect the returned DataFrame."""
        paths = self._current_folders()
        if not paths:
            raise InputError(f"no finished table at {self.location}")
        snapshot = self.spark.read.parquet(paths[0])
        if len(paths) == 1:
            return snapshot
        patches = self.spark.read.parquet(*paths[1:])
        patched_keys = patches.select("_key.*").distinct()
        if len(paths) > 2:
            latest_revisions = patches.groupBy("_key").agg(
                F.max("_revision").alias("_revision")
            )
            patches = patches.join(latest_revisions, ["_key", "_revision"], "left_semi")
        unchanged_rows = look_up(
            snapshot, patched_keys, patched_keys.columns, "left_anti"
        )
        return unchanged_rows.unionByName(
            patches.where("_is_row").select(*snapshot.columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Write `rows` as a new full snapshot. They may be derived from the table itself."""
        rows.write.parquet(self._folder(self._next_revision(), _FULL))

    def patch(
        self, rows: DataFrame, keys: Sequence[str], cleared: DataFrame | None = None
    ) -> None:
        """Idempotently upsert `rows`, replacing all stored rows that match on the `keys` columns.

        Stored rows whose key is in `cleared` are deleted even if `rows` has no replacement.
        """
        n_revisions = len(self._current_folders())
        if not n_revisions:
            self.replace(rows)
            return
        changes = rows.withColumn("_is_row", F.lit(True))
        if cleared is not None:
            changes = changes.unionByName(
                cleared.select(*keys), allowMissingColumns=True
            )
        revision = self._next_revision()
        changes = changes.withColumns(
            {"_key": F.struct(*keys), "_revision": F.lit(revision)}
        )
        changes.write.parquet(self._folder(revision, _PATCH))
        if n_revisions >= self.max_patches:
            self.replace(self.read())

    def _folder(self, revision: int, kind: str) -> str:
        return f"{self.location}/revision-{revision:09d}-{kind}"

    def _names(self) -> list[str]:
        return storage.list_matching_names(self.spark, self.location, "revision-*")

    def _next_revision(self) -> int:
        return max((int(name.split("-")[1]) for name in self._names()), default=0) + 1

    def _current_folders(self) -> list[str]:
        """Return the committed revision paths from the latest snapshot onward, oldest first."""
        paths: list[str] = []
        for name in reversed(self._names()):
            if storage.exists(self.spark, f"{self.location}/{name}/_SUCCESS"):
                paths.insert(0, f"{self.location}/{name}")
                if name.endswith(_FULL):
                    break
        return paths
