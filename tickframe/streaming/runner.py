"""Start streaming queries whose checkpoints and state are stored alongside their output tables."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickframe.errors import OccupiedOutputError
from tickframe.session import SHUFFLE_PARTITIONS_SETTING, get_parallelism
from tickframe.sources.folders import join_path, read_metadata_file, write_note

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state store's row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its ID.

    State is committed as rows are read, so ``process_batch`` must consume the entire batch, which
    an inner join may not do. State is stored off-heap in RocksDB unless the session configures a
    state store provider.
    """
    spark = stream.sparkSession
    checkpoint_path = join_path(output, "_checkpoint")
    owner_path = join_path(output, "_stream")
    metadata_path = join_path(checkpoint_path, "metadata")
    # A new checkpoint restarts batch IDs at 0, so the tables would treat new batches as replays.
    if read_metadata_file(spark, owner_path) not in (
        "",
        read_metadata_file(spark, metadata_path),
    ):
        raise OccupiedOutputError(
            f"The checkpoint of {output} was reset; use a new output folder."
        )

    def record_owner_and_process(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            write_note(spark, owner_path, read_metadata_file(spark, metadata_path))
        process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(record_owner_and_process)
    )
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS_SETTING: str(get_parallelism(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    # A query copies the session config at startup, so the config can be restored right afterward.
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late or how often duplicates arrive.

    Streaming deduplication shuffles every row without partial aggregation. Exact duplicates are
    dropped map-side first, so a repeatedly redelivered row does not skew its key's partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )
