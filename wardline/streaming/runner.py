"""Run a checkpointed streaming query, processing each micro-batch as an idempotent load."""

import json
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.folders import Folder
from wardline.sources.loads import Load
from wardline.sources.tables import Warehouse


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_handler: Callable[[DataFrame, Load], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` for each micro-batch, resuming from the job's checkpoint.

    After a failure, Spark replays the interrupted batch, which keeps the same load ID. The ID
    includes the checkpoint's query ID, so a new checkpoint never overwrites earlier loads.

    Args:
        trigger_interval: Processing-time trigger interval, such as ``"10 seconds"``. If set, the
            call blocks until the query stops. By default it returns once all available data has
            been processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "cannot identify the stream; is PYSPARK_PIN_THREAD switched off?"
            )
        for path in _list_checkpoint_files(
            warehouse.spark, warehouse.checkpoint(job_name), batch_id
        ):
            if not Folder(warehouse.spark, path).exists():
                raise FileNotFoundError(
                    f"the input file {path} does not exist any more"
                )
        batch_handler(batch_df, warehouse.load(job_name, f"{query_id}-{batch_id}"))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint(job_name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _list_checkpoint_files(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> Iterator[str]:
    """Yield a batch's input file paths from the checkpoint. Spark itself skips missing files."""

    def read_log_offsets(batch: int) -> dict[int, int]:
        lines = Folder(spark, checkpoint).text(f"offsets/{batch}").splitlines()[2:]
        matches = (re.fullmatch(r'{"logOffset":(\d+)}', line) for line in lines)
        return {
            source_id: int(match[1]) for source_id, match in enumerate(matches) if match
        }

    previous_offsets = read_log_offsets(batch_id - 1) if batch_id else {}
    for source_id, end_offset in read_log_offsets(batch_id).items():
        log_dir = Folder(spark, f"{checkpoint}/sources/{source_id}")
        for offset in range(previous_offsets.get(source_id, -1) + 1, end_offset + 1):
            is_uncompacted = Folder(spark, f"{log_dir.path}/{offset}").exists()
            lines = log_dir.text(
                str(offset) if is_uncompacted else f"{offset}.compact"
            ).splitlines()[1:]
            entries = map(json.loads, lines)
            yield from (
                unquote(entry["path"])
                for entry in entries
                if entry["batchId"] == offset
            )
