"""Streaming load of box scores into the game fact table.

Box-score rows arrive as a file stream; game headers are a static table.
Each micro-batch drops its own copies, joins its games, and appends only
fact keys the table does not hold yet, looking only at the seasons the batch
touches.  A copy arriving much later is therefore never emitted twice, and a
batch replayed after a failure appends nothing it already wrote.  Two games that
give one player two rows for a team on a date break the fact key and stop the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.facts import primary_key_violations
from dimforge.plans.games import FACT_KEY, FactKeyViolation, fact_rows, games
from dimforge.plans.stored import FCT_GAME_DETAILS
from dimforge.sources.readers import read_stream
from dimforge.sources.tables import read_stored, try_read_stored, write_partitions
from dimforge.streaming.sinks import computed_once, partition_filter, touched_partitions
from dimforge.workspace import new_location


def _refuse(violations: DataFrame) -> None:
    bad = violations.limit(1).collect()
    if bad:
        raise FactKeyViolation(f"fact key repeats, e.g. {bad[0].asDict()}")


def run_fact_stream(spark: SparkSession, stream: DataFrame, headers: DataFrame, root: str) -> str:
    target = f"{root}/fct_game_details"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = fact_rows(batch, headers).select(*FCT_GAME_DETAILS.fieldNames())
        _refuse(primary_key_violations(rows, FACT_KEY))
        seasons = touched_partitions(rows, ["dim_season"])
        if not seasons:
            return
        stored = try_read_stored(spark, target, FCT_GAME_DETAILS)
        if stored is not None:
            known = stored.where(partition_filter(["dim_season"], seasons))
            # A later copy equals the stored row; another game under its key doesn't.
            _refuse(rows.join(known, FACT_KEY, "left_semi").exceptAll(known))
            rows = rows.join(known.select(*FACT_KEY), FACT_KEY, "left_anti")
        write_partitions(rows.select(*FCT_GAME_DETAILS.fieldNames()), target, ["dim_season"], mode="append")

    query = (
        stream.writeStream.foreachBatch(computed_once(sink))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target


def game_details_stream_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None, stream_source: DataFrame | None = None
) -> DataFrame:
    """The fact table after loading the whole box-score stream."""
    root = root or new_location(spark, "fct_game_details_stream")
    stream = stream_source if stream_source is not None else read_stream(spark, data_dir, "game_details")
    target = run_fact_stream(spark, stream, games(spark, data_dir), root)
    return read_stored(spark, target, FCT_GAME_DETAILS)
