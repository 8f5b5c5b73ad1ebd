"""Incident monitoring for dispatchers: route deviations, silent vehicles, and alerts joined to the latest ETA.

Late-arriving data can change stored results by merging two deviation episodes, splitting a reporting gap
or providing a better ETA match for an alert. Each micro-batch therefore reads the stored rows it can
affect, recomputes them together with the new events, and writes only the changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators import endpoints, telemetry
from waybill.operators.intervals import merge_intervals
from waybill.operators.relational import lookup, union_all
from waybill.session import cached
from waybill.sources.fleet import Fleet
from waybill.sources.keyed import KeyedTable, open_request_table
from waybill.streaming.runner import Output


class _IntervalStore:
    """A store of time intervals, keyed by group and ``end`` time so that reads can skip old intervals."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group_cols: Sequence[str],
        end: str,
    ):
        self.table = KeyedTable(
            spark,
            path,
            f"{schema}, revision bigint, withdrawn boolean",
            keys=group_cols,
            time=end,
            precedence=["revision"],
        )
        self._group = list(group_cols)

    def read(self) -> DataFrame:
        return self._standing(self.table.read())

    def revise(
        self,
        events_df: DataFrame,
        lookback_minutes: int,
        recompute: Callable[[DataFrame], DataFrame],
        batch_name: str,
    ) -> None:
        """Recompute and replace intervals ending at or after their group's earliest event minus the lookback."""
        if self.table.log.has(batch_name):
            return
        revision = F.lit(self.table.log.version() + 1)

        def with_revision(intervals_df: DataFrame, withdrawn: bool) -> DataFrame:
            return intervals_df.withColumns(
                {"revision": revision, "withdrawn": F.lit(withdrawn)}
            )

        if not self.table.log.writes():
            self.table.log.append(
                with_revision(recompute(self.read()), withdrawn=False), batch_name
            )
            return
        with cached(self._affected(events_df, lookback_minutes)) as before_df, cached(
            recompute(before_df)
        ) as after_df:
            changed_df = after_df.select(*before_df.columns).subtract(before_df)
            deleted_df = before_df.join(after_df, self.table.keys, "left_anti")
            self.table.log.append(
                union_all(
                    [
                        with_revision(changed_df, withdrawn=False),
                        with_revision(deleted_df, withdrawn=True),
                    ]
                ),
                batch_name,
            )

    def _affected(self, events_df: DataFrame, lookback_minutes: int) -> DataFrame:
        cutoffs_df = events_df.groupBy(*self._group).agg(
            (F.min("received_at") - clock.minutes_interval(lookback_minutes)).alias(
                "_reach"
            )
        )
        start_date = (
            cutoffs_df.selectExpr("to_date(min(_reach))").first()[0]
            or clock.END_OF_TIME
        )
        recent_df = self._standing(self.table.since(start_date))
        return (
            recent_df.join(cutoffs_df, self._group)
            .filter(f"{self.table.time} >= _reach")
            .drop("_reach")
        )

    @staticmethod
    def _standing(df: DataFrame) -> DataFrame:
        return df.filter("NOT withdrawn").drop("revision", "withdrawn")


def deviation_episodes(
    spark: SparkSession, folder: str, fleet: Fleet, gap_minutes: int = 15
) -> Output:
    """Build a sink that sessionizes alerts by vehicle and route, allowing gaps of up to ``gap_minutes``."""
    group_cols = ["vehicle_id", "route_id"]
    alerts_table = open_request_table(
        spark,
        f"{folder}/episode_alerts",
        "vehicle_id string, route_id string, deviation_km double",
    )
    episode_store = _IntervalStore(
        spark,
        f"{folder}/deviation_episodes",
        """vehicle_id string, route_id string, started_at timestamp_ntz, ended_at timestamp_ntz, alerts bigint,
        max_deviation_km double""",
        group_cols,
        end="ended_at",
    )

    def process_batch(requests_df: DataFrame, batch_name: str) -> None:
        alerts_table.upsert(
            endpoints.build_deviation_alerts(requests_df, fleet["routes_waypoints"]),
            batch_name,
        )
        alerts_df = alerts_table.log.read_batch(batch_name)
        new_intervals_df = alerts_df.selectExpr(
            *group_cols,
            "received_at AS started_at",
            "received_at AS ended_at",
            "1L AS alerts",
            "deviation_km AS max_deviation_km",
        )
        aggregations = {
            "alerts": F.sum("alerts"),
            "max_deviation_km": F.max("max_deviation_km"),
        }

        def recompute(existing_df: DataFrame) -> DataFrame:
            return merge_intervals(
                existing_df.unionByName(new_intervals_df),
                group_cols,
                "started_at",
                "ended_at",
                gap_minutes,
                aggregations,
            )

        episode_store.revise(alerts_df, gap_minutes, recompute, batch_name)

    return Output(
        process_batch, episode_store.read, [alerts_table, episode_store.table]
    )


def silent_vehicles(
    spark: SparkSession, folder: str, fleet: Fleet, quiet_minutes: int = 20
) -> Output:
    """Build a sink that tracks position reporting gaps longer than ``quiet_minutes`` and when reporting resumed.

    Each stored row holds an active interval and the gap that follows it. A vehicle's last gap is open-ended
    and is measured up to the latest position timestamp across all vehicles.
    """
    open_end_sentinel = clock.timestamp_lit(clock.END_OF_TIME)
    gap_store = _IntervalStore(
        spark,
        f"{folder}/silences",
        "vehicle_id string, active_since timestamp_ntz, last_seen_at timestamp_ntz, silent_until timestamp_ntz",
        ["vehicle_id"],
        end="silent_until",
    )

    def process_batch(requests_df: DataFrame, batch_name: str) -> None:
        resumed_at = F.lead("active_since").over(
            Window.partitionBy("vehicle_id").orderBy("active_since")
        )
        with cached(
            telemetry.extract_positions(requests_df).select("vehicle_id", "received_at")
        ) as positions_df:
            new_intervals_df = positions_df.selectExpr(
                "vehicle_id",
                "received_at AS active_since",
                "received_at AS last_seen_at",
            )

            def recompute(existing_df: DataFrame) -> DataFrame:
                intervals_df = existing_df.drop("silent_until").unionByName(
                    new_intervals_df
                )
                merged_df = merge_intervals(
                    intervals_df,
                    ["vehicle_id"],
                    "active_since",
                    "last_seen_at",
                    quiet_minutes,
                )
                return merged_df.withColumn(
                    "silent_until", F.coalesce(resumed_at, open_end_sentinel)
                )

            gap_store.revise(positions_df, 0, recompute, batch_name)

    def read() -> DataFrame:
        max_event_time = gap_store.table.log.read().agg(F.max("last_seen_at")).scalar()
        return (
            gap_store.read()
            .select(
                "vehicle_id",
                "last_seen_at",
                F.nullif("silent_until", open_end_sentinel).alias("resumed_at"),
            )
            .withColumn(
                "silent_minutes",
                clock.minutes_between(
                    "last_seen_at", F.coalesce("resumed_at", max_event_time)
                ),
            )
            .filter(F.col("silent_minutes") > quiet_minutes)
        )

    return Output(process_batch, read, [gap_store.table])


def alerts_with_eta(
    spark: SparkSession, folder: str, fleet: Fleet, within_minutes: int = 5
) -> Output:
    """Build a sink that joins each deviation alert to its vehicle's latest ETA in the preceding ``within_minutes``.

    A stored match is only replaced by one with a more recent ETA request, so it is safe to upsert
    matches computed from a subset of the events.
    """
    events_table = KeyedTable(
        spark,
        f"{folder}/alert_and_eta_events",
        """request_id bigint, vehicle_id string, received_at timestamp_ntz, is_alert boolean, deviation_km double,
        distance_remaining_km double, eta timestamp_ntz, current_speed_kmh double""",
        keys=["request_id"],
        time="received_at",
    )
    matches_table = KeyedTable(
        spark,
        f"{folder}/alerts_with_eta",
        """request_id bigint, vehicle_id string, alerted_at timestamp_ntz, deviation_km double,
        eta_received_at timestamp_ntz, eta_request_id bigint, distance_remaining_km double, eta timestamp_ntz,
        current_speed_kmh double""",
        keys=["request_id"],
        time="alerted_at",
        precedence=["eta_received_at", "eta_request_id"],
    )

    def get_candidate_events(new_events_df: DataFrame) -> DataFrame:
        """Return stored events for the same vehicles in the same or adjacent time buckets."""
        if len(events_table.log.writes()) == 1:
            return new_events_df
        bucket = clock.slot("received_at", 60 * within_minutes)
        join_keys_df = new_events_df.select(
            "vehicle_id", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        ).distinct()
        existing_df = events_table.around(new_events_df, within_minutes).withColumn(
            "slot", bucket
        )
        return lookup(
            existing_df, join_keys_df, ["vehicle_id", "slot"], "left_semi"
        ).drop("slot")

    def process_batch(requests_df: DataFrame, batch_name: str) -> None:
        events_table.upsert(
            telemetry.union_alerts_and_etas(requests_df, fleet["routes_waypoints"]),
            batch_name,
        )
        matches_table.upsert(
            telemetry.join_alerts_to_latest_eta(
                get_candidate_events(events_table.log.read_batch(batch_name)),
                within_minutes,
            ),
            batch_name,
        )

    return Output(
        process_batch,
        lambda: matches_table.read().drop("eta_received_at"),
        [events_table, matches_table],
    )
