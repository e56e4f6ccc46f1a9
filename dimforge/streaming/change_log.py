"""Tables that streams keep current by appending, merged when they are read.

A micro-batch writes its own changes and nothing else, however large the table
is.  Readers merge the changes with the last compacted state.  Compaction is a
job of its own, run now and then, so that readers have few changes to merge.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.sources.schemas import BIGINT, STRING, table
from dimforge.sources.tables import read_stored, stored_or_empty, try_read_stored
from dimforge.workspace import new_folder_name

COMPACTIONS = table(("through", BIGINT), ("state", STRING))


@dataclass(frozen=True)
class ChangeLog:
    """Changes and compacted states under ``folder``, all laid out as ``schema``.

    ``merge`` makes one row per key out of any number of rows.  It must not matter
    to it in which order rows come, how often one comes, or whether some were
    merged before; then late rows, replayed batches and compactions are all safe.
    """

    folder: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes; a batch that comes again replaces itself."""
        changes.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.folder}/changes/batch={batch_id}"
        )

    def _last_compaction(self, spark: SparkSession):
        done = try_read_stored(spark, f"{self.folder}/compactions", COMPACTIONS)
        return None if done is None else done.orderBy(F.desc("through")).first()

    def rows(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """The compacted state and the changes since, not merged yet."""
        last = self._last_compaction(spark)
        with_batch = StructType([*self.schema.fields, *table(("batch", BIGINT)).fields])
        changes = stored_or_empty(spark, f"{self.folder}/changes", with_batch)
        if through is not None:
            changes = changes.where(F.col("batch") <= through)
        if last is None:
            return changes.drop("batch")
        state = read_stored(spark, f"{self.folder}/{last.state}", self.schema)
        return state.unionByName(changes.where(F.col("batch") > last.through).drop("batch"))

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as of the newest change."""
        return self.merge(self.rows(spark)).select(*self.schema.fieldNames())

    def compact(self, spark: SparkSession) -> int | None:
        """Merge state and changes into a new state; returns the last batch in it.

        The newest batch stays out, because its stream may be writing it once more;
        all before it are final.  The new state counts once its record is written,
        which comes last, so a stopped compaction changes nothing.  States and
        changes that newer states cover are not read again and are left to the
        retention rules of the store.
        """
        changes = try_read_stored(spark, f"{self.folder}/changes", table(("batch", BIGINT)))
        newest = None if changes is None else changes.agg(F.max("batch")).first()[0]
        last = self._last_compaction(spark)
        done = last.through if last else None
        if newest is None or newest - 1 <= (-1 if done is None else done):
            return done
        state = new_folder_name("state")
        merged = self.merge(self.rows(spark, through=newest - 1)).select(*self.schema.fieldNames())
        merged.write.parquet(f"{self.folder}/{state}")
        record = spark.createDataFrame([(newest - 1, state)], COMPACTIONS)
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/compactions")
        return newest - 1
