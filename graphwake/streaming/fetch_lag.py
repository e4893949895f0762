"""Match the stream of updates to the stream of export fetches to measure fetch lag."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphwake.functions.times import to_micros, millis_between, elapsed_exceeds
from graphwake.operators import intake
from graphwake.operators.frames import stacked
from graphwake.operators.joins import semi_join
from graphwake.operators.ordered import lowest, with_running_aggregates
from graphwake.sources.fetches import is_successful
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal, KeyedTable
from graphwake.storage.scratch import Scratch
from graphwake.streaming.runner import start_stream
from graphwake.vocabulary import Vocabulary


class FetchLagTracker:
    """Matches each update to the first successful fetch of its resource within ``max_lag`` of its arrival.

    A stream-stream join would drop data that arrives behind its watermark, and pair every update of a hot
    resource with every fetch in the window. Instead, both streams are appended to one persisted timeline.
    Each batch re-reads the time range it affects and recomputes the matches in that range.
    """

    def __init__(
        self,
        output: Location,
        vocabulary: Vocabulary,
        max_lag: timedelta = timedelta(hours=1),
    ):
        self.output = output
        self.vocabulary = vocabulary
        self.patience = max_lag
        # An update has a `seq` and a fetch has a `fetch_id`.
        self.timeline = Journal(
            output / "timeline",
            "uri string, time timestamp, seq bigint, fetch_id bigint",
        )
        self.table = KeyedTable(
            output / "table",
            "seq bigint, uri string, fetch_id bigint, lag_ms bigint, batch bigint",
            ["seq"],
            "batch",
        )

    def start(
        self, events: DataFrame, fetches: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        updates = intake.get_accepted_rows(
            events, self.vocabulary, "received_ts"
        ).filter(intake.is_update())
        arrivals = stacked(
            updates.select("uri", F.col("received_ts").alias("time"), "seq"),
            fetches.filter(is_successful()).select(
                "uri", F.col("fetched_ts").alias("time"), "fetch_id"
            ),
        )
        return start_stream(arrivals, self._store, self.output, every)

    def read(self) -> DataFrame:
        return self.table.current().drop("batch")

    def _store(self, arrivals: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        self.timeline.tidy(unless_holding=batch_name)
        self.timeline.append(arrivals, batch_name)
        arrivals = self.timeline.read(batch_name)
        time_micros = F.unix_micros("time")
        start_us, end_us = arrivals.agg(F.min(time_micros), F.max(time_micros)).first()
        if start_us is None:
            return

        def shift_time(time_us: int, num_windows: int) -> Column:
            return F.timestamp_micros(
                F.lit(time_us + num_windows * to_micros(self.patience))
            )

        # A new fetch can match updates up to one lag window earlier, and a new update fetches up to one window later.
        in_range = self.timeline.read().filter(
            F.col("time").between(shift_time(start_us, -1), shift_time(end_us, 1))
        )
        is_fetch_or_fully_covered = F.col("fetch_id").isNotNull() | (
            F.col("time") <= shift_time(end_us, 0)
        )
        affected = semi_join(
            in_range.filter(is_fetch_or_fully_covered), arrivals, "uri"
        ).distinct()
        with Scratch(self.output.spark) as scratch:
            matches = match_first_fetches(affected, self.patience, scratch)
            self.table.append(matches.withColumn("batch", F.lit(batch_id)), batch_name)
        self.table.tidy()


def match_first_fetches(
    timeline: DataFrame, max_lag: timedelta, scratch: Scratch
) -> DataFrame:
    """Return each update in ``timeline`` with the ``fetch_id`` and ``lag_ms`` of its match, or nulls if unmatched."""
    fetch = F.when(F.col("fetch_id").isNotNull(), F.struct("time", "fetch_id"))
    newest_first = [F.desc("time"), F.asc_nulls_first("seq"), "fetch_id"]
    with_next_fetch = with_running_aggregates(
        timeline, ["uri"], newest_first, scratch, next_fetch=lowest(fetch)
    )
    is_within_lag = ~elapsed_exceeds(max_lag, F.col("time"), F.col("next_fetch.time"))
    return with_next_fetch.filter(F.col("seq").isNotNull()).select(
        "seq",
        "uri",
        F.when(is_within_lag, F.col("next_fetch.fetch_id")).alias("fetch_id"),
        F.when(
            is_within_lag, millis_between(F.col("time"), F.col("next_fetch.time"))
        ).alias("lag_ms"),
    )
