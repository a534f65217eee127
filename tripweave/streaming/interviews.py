"""Sessionize each household's trip entries into interview sessions, separated by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
)

from tripweave.functions import units
from tripweave.functions.aggregates import row_count
from tripweave.functions.columns import is_true, alias_columns
from tripweave.operators.ordered_groups import OrderedGroups, max_before, sum_before
from tripweave.session import checkpointed
from tripweave.sources.locality import (
    TIME_CELL_BITS,
    TRIP_CELL_BITS,
    compute_bounding_boxes,
    inside,
)
from tripweave.streaming.base import StreamJob

SESSION_KEY = ["ident", "earliest"]
SESSION_CELL_BITS = {"ident": TRIP_CELL_BITS["ident"], "earliest": TIME_CELL_BITS}


class InterviewSessions(StreamJob):
    """Maintains interview sessions, which end after more than `gap_seconds` of inactivity.

    A late entry can extend a session or merge two. Each batch is merged only with stored sessions within one gap of
    its time ranges, so even for a household in every batch the cost depends only on its recent entries. If a session's
    start moves earlier, it is written as a new row and its old row is marked as no longer current.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * units.MINUTE
    ):
        super().__init__(spark, folder)
        self.gap = gap_seconds * units.MICROS_PER_SECOND
        self.sessions = self.table(
            "sessions", key=SESSION_KEY, cell_bits=SESSION_CELL_BITS
        )

    def prepare(self, raw_trips: DataFrame) -> DataFrame:
        return raw_trips.filter("ident IS NOT NULL").select(
            "ident", "np", unix_micros("entered_at").alias("entered")
        )

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        fragments = self._fragments(batch)
        if self.sessions.exists():
            nearby_sessions = self.sessions.read(self._within_gap_of(fragments)).filter(
                "is_current"
            )
            fragments = fragments.unionByName(nearby_sessions)
        fragments = checkpointed(fragments)
        current_sessions = self._sessions_of(fragments).withColumn(
            "is_current", lit(True)
        )
        tombstones = fragments.filter("is_current").withColumn("is_current", lit(False))
        latest_state = F.max(struct("is_current", "latest", "trips", "members")).alias(
            "session"
        )
        upserts = (
            current_sessions.unionByName(tombstones)
            .groupBy(*SESSION_KEY)
            .agg(latest_state)
        )
        self.sessions.append(upserts.select(*SESSION_KEY, "session.*"), batch_id)

    def result(self) -> DataFrame:
        sessions = self.sessions.read().filter("is_current")
        times = {
            "started_at": timestamp_micros("earliest"),
            "ended_at": timestamp_micros("latest"),
        }
        return sessions.select(
            "ident",
            *alias_columns(times),
            "trips",
            size("members").cast("bigint").alias("persons"),
        )

    def _fragments(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate entries into session fragments, using tumbling windows one gap long.

        A household's entries within one window always belong to the same session.
        """
        aggs = {
            "earliest": F.min("entered"),
            "latest": F.max("entered"),
            "trips": row_count(),
            "members": collect_set("np"),
        }
        fragments = batch.groupBy("ident", units.round_down("entered", self.gap)).agg(
            *alias_columns(aggs)
        )
        return fragments.select("ident", *aggs, lit(False).alias("is_current"))

    def _within_gap_of(self, fragments: DataFrame) -> str:
        """Build a SQL predicate for stored sessions that may be within one gap of the fragments.

        The boxes only bound start times. A fragment is shorter than the gap, so the upper bound adds one extra gap.
        """
        predicates = (
            f"{inside({'ident': box['ident']})} AND latest >= {low - self.gap} AND earliest <= {high + 2 * self.gap}"
            for box in compute_bounding_boxes(fragments, SESSION_CELL_BITS)
            for low, high in [box["earliest"]]
        )
        return " OR ".join(predicates) or "false"

    def _sessions_of(self, fragments: DataFrame) -> DataFrame:
        households = OrderedGroups.of(fragments, ["ident"], ["earliest", "is_current"])
        fragments = households.annotate(fragments, quiet_since=max_before("latest"))
        is_new_session = is_true(col("earliest") - col("quiet_since") > self.gap).cast(
            "int"
        )
        aggs = {
            "earliest": F.min("earliest"),
            "latest": F.max("latest"),
            "trips": F.sum("trips"),
            "members": array_distinct(flatten(collect_set("members"))),
        }
        numbered = households.annotate(fragments, opened=sum_before(is_new_session))
        return (
            numbered.groupBy("ident", col("opened") + is_new_session)
            .agg(*alias_columns(aggs))
            .select("ident", *aggs)
        )
