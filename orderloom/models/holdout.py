"""Find the latest timestamp in a dataset, for backtests with a time-based holdout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom.sources.scratch import checkpoint_with_metrics

HOLDOUT_DAYS = 90


def checkpoint_with_latest_time(
    df: DataFrame, time_col: str
) -> tuple[DataFrame, Column]:
    """Checkpoint ``df`` and return it with the latest date or timestamp in ``time_col`` as a literal."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, latest=F.max(time_col).cast("string")
    )
    return checkpointed_df, lit(metrics["latest"]).cast(df.schema[time_col].dataType)
