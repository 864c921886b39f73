"""Join hints for summary tables that are usually small but grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.session import checkpoint

# A summary row holds a name or path and a few numbers, so this caps a broadcast at tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    summary_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint and count the small side of a join, and broadcast it if it has at most `max_rows` rows.

    Otherwise hint a sort-merge join, where adaptive query execution splits the other side's skewed partitions.
    """
    summary_df = checkpoint(summary_df)
    return (
        F.broadcast(summary_df)
        if summary_df.count() <= max_rows
        else summary_df.hint("merge")
    )
