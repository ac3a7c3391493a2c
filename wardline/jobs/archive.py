"""Archive export files in one table, which is cheaper to store and audit than many small files."""

from pyspark.sql import DataFrame

from wardline.schemas import EVENT_FILES
from wardline.sources.loads import Load
from wardline.sources.tables import Warehouse
from wardline.streaming.runner import run_stream


def archive_exports(files_df: DataFrame, warehouse: Warehouse) -> int:
    """Append each file in a *streaming* DataFrame to ``event_files`` exactly once, valid or not.

    The source files are left in place. Returns the number of files archived.
    """
    archive_table = warehouse.table(EVENT_FILES).create()
    batch_counts = []

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        batch_counts.append(
            archive_table.append_once(batch_df.hint("rebalance"), load.load_id)
        )

    run_stream(files_df, warehouse, "archive", process_batch)
    return sum(batch_counts)
