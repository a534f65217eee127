"""Joins to narrow lookup tables that grow with the data but are often small. Row count selects the join strategy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tripweave.operators.skew import HotKeys, SampleSource
from tripweave.session import checkpointed

BROADCAST_ROWS_SETTING = "spark.tripweave.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(spark: SparkSession, num_rows: int) -> bool:
    """Return whether a narrow table of `num_rows` rows can be broadcast. Always false if auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return num_rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


class Lookup:
    """A lookup table that is broadcast if small, and otherwise joined with salting on hot keys.

    The table is checkpointed and counted up front, because Spark would otherwise shuffle the entire other side
    before discovering that the lookup is small. Set `is_cheap` to skip the checkpoint for a table derived from
    already materialised data.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, is_cheap: bool = False
    ):
        self._table = table if is_cheap else checkpointed(table)
        self._keys = list(keys)
        self._is_small = fits_broadcast(table.sparkSession, self._table.count())

    def join_to(
        self,
        df: DataFrame,
        how: str,
        row_id_col: str,
        origin: SampleSource | None = None,
    ) -> DataFrame:
        """Join with `df` on the left. Hot keys are detected from `df`, or from a cheaper `origin` if given."""
        if self._is_small:
            return df.join(broadcast(self._table), self._keys, how)
        return HotKeys.of(df if origin is None else origin, self._keys).join(
            df, self._table, how, row_id_col
        )
