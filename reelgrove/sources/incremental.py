"""An incrementally updated Parquet table whose write cost depends only on the batch size."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelgrove.sources import files
from reelgrove.sources.tables import create_local_df
from reelgrove.sources.versions import VersionedOutput

BATCHES_PER_COMPACTION_CHECK = 8


class IncrementalTable:
    """A merge-on-read table stored as a snapshot plus the batches committed after it.

    ``merge`` reduces rows to the table's current state, such as the latest row or the sum per key.
    Merging incrementally must give the same result as merging all rows at once. Without ``merge``,
    the table is append-only. The writer caches the batch listing, so adding a batch does not slow
    down as batches accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._batches = VersionedOutput(spark, f"{path}/batches")
        self._snapshots = VersionedOutput(spark, f"{path}/snapshots")
        self._sizes: dict[str, int] = {}

    def add(
        self, df: DataFrame, batch_id: int | None = None, is_merged: bool = False
    ) -> bool:
        """Commit a batch atomically. Skip it and return False if ``batch_id`` is already committed.

        Set ``is_merged`` to skip ``merge`` when it would leave the rows unchanged.
        """
        committed_batches = self._batches.known()
        if batch_id in committed_batches:
            return False
        with self._batches.publish(batch_id) as path:
            (df if is_merged else self._merged(df)).write.parquet(path)
        if (len(committed_batches) + 1) % BATCHES_PER_COMPACTION_CHECK == 0:
            self.compact_if_due()
        return True

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        snapshot_paths, batch_paths = self._live_folders(VersionedOutput.complete)
        return self._read(snapshot_paths + batch_paths)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch as it was written."""
        return self._read([self._batches.known()[batch_id]])

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so reads scan one directory without merging."""
        snapshot_paths, batch_paths = self._live_folders(VersionedOutput.known)
        if batch_paths:
            with self._snapshots.publish(max(self._batches.known())) as path:
                self._read(snapshot_paths + batch_paths).write.parquet(path)

    def compact_if_due(self) -> None:
        """Compact once new batches reach the snapshot's size, keeping total rewrite cost linear."""
        snapshot_paths, batch_paths = self._live_folders(VersionedOutput.known)
        self._sizes = {
            path: self._sizes.get(path) or files.get_folder_size(self._spark, path)
            for path in snapshot_paths + batch_paths
        }
        snapshot_bytes, batch_bytes = (
            sum(map(self._sizes.get, paths)) for paths in (snapshot_paths, batch_paths)
        )
        if len(self._sizes) > 1 and batch_bytes >= snapshot_bytes:
            self.compact()

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need, for the table owner to clean up."""
        snapshot_paths, batch_paths = self._live_folders(VersionedOutput.complete)
        committed_paths = {
            *self._snapshots.complete().values(),
            *self._batches.complete().values(),
        }
        return sorted(committed_paths.difference(snapshot_paths, batch_paths))

    def _live_folders(
        self, list_versions: Callable[[VersionedOutput], Mapping[int, str]]
    ) -> tuple[list[str], list[str]]:
        snapshots = list_versions(self._snapshots)
        snapshot_id = max(snapshots, default=-1)
        batch_paths = [
            path
            for batch_id, path in list_versions(self._batches).items()
            if batch_id > snapshot_id
        ]
        return [snapshots[snapshot_id]] if snapshots else [], batch_paths

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], self._schema.toDDL())
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if len(paths) == 1 else self._merged(df)

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self._merge(df) if self._merge else df).select(self._schema.names)
