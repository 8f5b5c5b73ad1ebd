"""Test each model against its baseline on held-out data, and with little or no training data."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_deviation_request,
    make_decoded_requests,
    make_delivery,
    make_fleet,
    make_df,
    make_waypoints_df,
    route,
    rows,
    make_trip,
)
from tests.compare import assert_same_rows
from waybill.functions import geo
from waybill.models import demand, segments, trips, waypoints
from waybill.operators import endpoints
from waybill.operators.decoding import decode_requests
from waybill.queries import predictions
from waybill.sources.fleet import Export, Store

CUTOFF = predictions.HELD_OUT_FROM
MINUTES_PER_DAY = 24 * 60


def read_evaluation(model_dir: str) -> dict:
    return json.loads(Path(model_dir, "evaluation.json").read_text())


def test_duration_model_outperforms_planned_hours_baseline(spark, export, folder):
    scored_pdf = trips.backtest_duration(
        Export(spark, export), CUTOFF, folder
    ).toPandas()
    assert (
        scored_pdf.predicted_hours > 0
    ).all() and scored_pdf.actual_hours.isna().any()
    mae = (scored_pdf.predicted_hours - scored_pdf.actual_hours).abs().mean()
    assert (
        mae
        <= 0.7
        * (scored_pdf.planned_hours.astype(float) - scored_pdf.actual_hours)
        .abs()
        .mean()
    )
    assert read_evaluation(folder)["model_error"] == pytest.approx(mae)


def test_fuel_model_halves_mae_of_fleet_average_baseline(spark, export, folder):
    scored_pdf = trips.backtest_fuel(Export(spark, export), CUTOFF, folder).toPandas()
    assert (scored_pdf.predicted_liters > 0).all()
    actual_liters = scored_pdf.fuel_consumed_liters.astype(float).where(
        lambda liters: liters > 0
    )
    baseline_mae = (scored_pdf.baseline_liters - actual_liters).abs().mean()
    assert (
        scored_pdf.predicted_liters - actual_liters
    ).abs().mean() <= 0.5 * baseline_mae
    assert read_evaluation(folder)["baseline_error"] == pytest.approx(baseline_mae)


def test_lateness_model_outperforms_baseline_without_data_leakage(
    spark, export, folder
):
    source = Export(spark, export)
    scored_df = trips.backtest_lateness(source, CUTOFF, folder)
    scored_pdf = scored_df.toPandas()
    n_late = scored_pdf.is_late.sum()
    n_not_late = (~scored_pdf.is_late).sum()
    roc_auc = (
        scored_pdf.late_probability.rank()[scored_pdf.is_late].sum()
        - n_late * (n_late + 1) / 2
    ) / (n_late * n_not_late)
    assert roc_auc >= 0.68 and scored_pdf.late_probability.between(0, 1).all()
    assert (
        read_evaluation(folder)["model_error"]
        < read_evaluation(folder)["baseline_error"]
    )

    train_delivered_at = F.when(
        F.col("scheduled_datetime") < CUTOFF, F.col("delivered_datetime")
    )
    masked_source = {
        "routes": source["routes"],
        "vehicles": source["vehicles"],
        "trips": source["trips"].drop(
            "arrival_datetime", "fuel_consumed_liters", "status"
        ),
        "deliveries": source["deliveries"]
        .where("delivered_datetime IS NOT NULL")
        .withColumn(
            "delivered_datetime",
            train_delivered_at.otherwise(F.col("scheduled_datetime")),
        )
        .drop("recipient_signature"),
    }
    rescored_df = trips.backtest_lateness(masked_source, CUTOFF, f"{folder}/blinded")
    assert_same_rows(
        rescored_df.drop("is_late").collect(), scored_df.drop("is_late").collect()
    )


def test_models_use_fallbacks_without_training_data(folder):
    tables = make_fleet(
        routes=[route(estimated_duration_hours=3)],
        trips=[make_trip(0, None)],
        deliveries=[make_delivery(late=31)],
    )
    assert rows(trips.backtest_duration(tables, CUTOFF, f"{folder}/hours")) == [
        (1, 3, None, 3)
    ]
    assert rows(trips.backtest_fuel(tables, CUTOFF, f"{folder}/fuel")) == [
        (1, 10, None, None)
    ]
    assert rows(trips.backtest_lateness(tables, CUTOFF, f"{folder}/late")) == [
        (1, True, 0.5)
    ]


def test_models_trained_on_one_trip_handle_unknown_vehicles_and_drivers(folder):
    train_offset = -90 * MINUTES_PER_DAY
    tables = make_fleet(
        vehicles=[{"capacity_kg": 0}],
        routes=[route(estimated_duration_hours=1)],
        trips=[
            make_trip(train_offset, train_offset + 120, total_weight_kg=5),
            make_trip(vehicle_id=None, driver_id=99),
        ],
        deliveries=[
            make_delivery(train_offset + 10),
            make_delivery(train_offset + 90, late=45),
            make_delivery(trip_id=2),
        ],
    )
    assert rows(trips.backtest_duration(tables, CUTOFF, f"{folder}/hours")) == [
        (2, 1, 2, pytest.approx(2))
    ]
    assert rows(trips.backtest_fuel(tables, CUTOFF, f"{folder}/fuel")) == [
        (2, 10, 10, pytest.approx(10))
    ]
    [(_, _, probability)] = rows(
        trips.backtest_lateness(tables, CUTOFF, f"{folder}/late")
    )
    assert 0 <= probability <= 1


@pytest.mark.parametrize(("size", "limit"), [("export", 1.05), ("large_export", 0.85)])
def test_forecast_matches_or_outperforms_recent_mean_baseline(
    spark, request, size, limit
):
    forecast_pdf = predictions.city_demand_forecast(
        spark, request.getfixturevalue(size)
    ).toPandas()
    assert (
        len(forecast_pdf) == 28 * forecast_pdf.destination_city.nunique()
        and (forecast_pdf.forecast_deliveries >= 0).all()
    )
    mse = (
        (forecast_pdf.forecast_deliveries - forecast_pdf.actual_deliveries) ** 2
    ).mean()
    baseline_mse = (
        (forecast_pdf.baseline_deliveries - forecast_pdf.actual_deliveries) ** 2
    ).mean()
    assert math.sqrt(mse / baseline_mse) <= limit


def test_forecast_extrapolates_linear_trend_and_is_sensitive_to_oldest_week():
    last_day = date(2024, 7, 31)

    def compute_mean_forecast(early_surge: int) -> float:
        daily_counts = [
            (
                "Cali",
                last_day - timedelta(days_ago),
                9000 - days_ago + early_surge * (days_ago >= 385),
            )
            for days_ago in range(392)
        ]
        history_df = make_df(
            "destination_city string, full_date date, deliveries bigint", daily_counts
        )
        return (
            demand.forecast_demand(history_df, last_day)
            .agg(F.avg("forecast_deliveries"))
            .first()[0]
        )

    assert compute_mean_forecast(0) == pytest.approx(9014.5, abs=0.5)
    assert compute_mean_forecast(9000) < 9010


def test_outlook_covers_all_open_work_and_predicts_slow_trips(spark, export):
    source = Export(spark, export)
    outlook_df = predictions.open_work_outlook(spark, export)
    open_trips_df = (
        source["trips"]
        .where("status = 'in_progress'")
        .selectExpr("'trip'", "trip_id", "trip_id")
    )
    pending_df = source["deliveries"].where("delivery_status = 'pending'")
    pending_df = pending_df.selectExpr("'delivery'", "delivery_id", "trip_id")
    assert rows(outlook_df, "item", "item_id", "trip_id") == rows(
        open_trips_df.union(pending_df)
    )

    with_actuals_df = outlook_df.join(
        source["trips"].join(source["routes"], "route_id"), "trip_id", "left"
    ).selectExpr(
        "*",
        "estimated_duration_hours AS planned",
        "bigint(arrival_datetime - departure_datetime) / 3600 AS hours",
    )
    invariants = [
        "every((predicted_hours > 0) <=> nullif(planned > 0, false))",
        "every((predicted_liters > 0) <=> nullif(distance_km > 0, false))",
        "every((late_probability BETWEEN 0 AND 1) <=> nullif(item = 'delivery' AND route_code IS NOT NULL, false))",
        "count(DISTINCT trip_id, nvl(predicted_hours, 0), nvl(predicted_liters, 0)) = count(DISTINCT trip_id)",
    ]
    assert rows(with_actuals_df, *invariants) == [(True,) * 4]
    [(mae_ratio, risk_ratio)] = rows(
        with_actuals_df.where("hours > 0").selectExpr(
            "*", "hours > 1.3 * planned AS slow"
        ),
        "avg(abs(predicted_hours - hours)) / avg(abs(planned - hours))",
        "avg(if(slow, late_probability, NULL)) / avg(if(NOT slow, late_probability, NULL))",
    )
    assert mae_ratio <= 0.7 and risk_ratio >= 1.2


def test_forecast_excludes_cities_without_history(folder):
    tables = make_fleet(
        routes=[route(), route("Pasto")],
        trips=[make_trip(), make_trip(route_id=2)],
        deliveries=[
            make_delivery(-MINUTES_PER_DAY),
            make_delivery(),
            make_delivery(),
            make_delivery(trip_id=2),
        ],
    )
    actual = rows(
        demand.backtest_demand(
            tables, date(2024, 1, 1), date(2024, 8, 29), folder, days_ahead=2
        )
    )
    assert [row[:4] for row in actual] == [
        ("Cali", date(2024, 8, 30), 2, 1 / 28),
        ("Cali", date(2024, 8, 31), 0, 1 / 28),
    ]
    assert (
        rows(
            demand.backtest_demand(
                tables, date(2020, 1, 1), date(2020, 2, 1), f"{folder}/empty"
            )
        )
        == []
    )


@pytest.mark.parametrize("size", ["export", "large_export"])
def test_driver_clusters_have_low_within_cluster_variance(spark, request, size):
    clusters_pdf = predictions.driver_clusters(
        spark, request.getfixturevalue(size)
    ).toPandas()
    features = clusters_pdf[list(segments.PROFILE_FEATURES)].to_numpy(float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((features - features[clusters_pdf.cluster == k].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for k in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == clusters_pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[clusters_pdf.cluster, range(len(features))].sum()
        <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("liters", "clusters"), [([], 0), ([10, 10], 1), ([10, 10, 30], 2)]
)
def test_drivers_with_identical_features_share_a_cluster(folder, liters, clusters):
    tables = make_fleet(
        drivers=[{}] * len(liters),
        routes=[route(estimated_duration_hours=2)],
        trips=[
            make_trip(driver_id=n, fuel_consumed_liters=fuel)
            for n, fuel in enumerate(liters, start=1)
        ],
    )
    actual = rows(
        segments.driver_clusters(
            tables["drivers"], tables["trips"], tables["routes"], folder
        )
    )
    assert len(actual) == len(liters)
    assert (
        len({row[1:] for row in actual}) == len({row[-1] for row in actual}) == clusters
    )


def test_learned_waypoints_follow_winding_road_and_ignore_detour(spark, folder):
    rng = random.Random(1)

    def get_road_point(progress: float) -> tuple[float, float]:
        return 6 - progress, -74 - 0.5 * progress + 0.12 * math.sin(6 * progress)

    def simulate_trip(
        vehicle_id: int, route_id: str, detour_offset: float = 0
    ) -> list[dict]:
        requests = []
        for step in range(40):
            lat, lon = get_road_point((step + rng.random()) / 40)
            position = (
                (0, 0)
                if step == 5
                else (lat + rng.gauss(0, 0.002), lon + detour_offset * (15 < step < 25))
            )
            requests.append(
                make_deviation_request(
                    vehicle_id * 100 + step,
                    3 * step,
                    position,
                    vehicle_id=str(vehicle_id),
                    route_id=route_id,
                )
            )
        return requests

    dense_waypoints = [get_road_point(step / 30) for step in range(31)]
    store = Store(spark, folder)
    initial_waypoints = {
        "sparse": [get_road_point(0), get_road_point(1)],
        "dense": dense_waypoints,
        "unseen": None,
        "one spot": [get_road_point(0), get_road_point(0)],
    }
    store.append_rows("routes_waypoints", make_waypoints_df(initial_waypoints))
    train_requests = [
        *simulate_trip(1, "sparse"),
        *simulate_trip(2, "sparse"),
        *simulate_trip(3, "sparse"),
        *simulate_trip(4, "sparse", 0.3),
    ]
    train_requests += (
        simulate_trip(5, "new")
        + simulate_trip(6, "dense")
        + simulate_trip(10, "one spot", 0.3)
    )
    learned_df = waypoints.upsert_learned_waypoints(
        make_decoded_requests(*train_requests), store
    )

    assert rows(learned_df, "route_id") == [("new",), ("one spot",), ("sparse",)]
    stored_waypoints = dict(store["routes_waypoints"].collect())
    assert (
        stored_waypoints["dense"] == dense_waypoints
        and stored_waypoints["unseen"] is None
    )
    assert (stored_waypoints["sparse"][0], stored_waypoints["sparse"][-1]) == (
        get_road_point(0),
        get_road_point(1),
    )
    assert stored_waypoints["new"] == sorted(stored_waypoints["new"], reverse=True)

    def count_alerts(requests: list[dict]) -> int:
        return endpoints.build_deviation_alerts(
            make_decoded_requests(*requests).where("lat != 0"),
            store["routes_waypoints"],
        ).count()

    assert count_alerts(simulate_trip(7, "sparse") + simulate_trip(8, "new")) == 0
    assert count_alerts(simulate_trip(9, "sparse", 0.3)) == 9

    assert waypoints.upsert_learned_waypoints(
        make_decoded_requests(*train_requests), store
    ).isEmpty()
    assert dict(store["routes_waypoints"].collect()) == stored_waypoints


def test_learned_waypoints_recover_held_out_roads_without_detours(spark, large_export):
    source = Export(spark, large_export)
    roads_df = source["routes_waypoints"].select(
        "route_id", geo.filter_valid_points("waypoints").alias("road")
    )
    roads_df = roads_df.where(
        (F.size("road") > 1) & (geo.max_segment_km("road") <= waypoints.MAX_GAP_KM)
    )
    requests_df = decode_requests(source["app_requests"])
    learned_df = waypoints.learn_waypoints(requests_df, make_waypoints_df({}))

    points_df = learned_df.join(roads_df, "route_id").select(
        "road", F.inline("waypoints")
    )
    [off_road_rate] = points_df.agg(
        F.avg((geo.nearest_point_km(geo.point(), "road") > 5).cast("int"))
    ).first()
    on_road_df = requests_df.join(roads_df, "route_id").where(
        geo.nearest_point_km(geo.point(), "road") <= 5
    )
    is_covered = F.ifnull(
        geo.nearest_point_km(geo.point(), "waypoints") <= 5, F.lit(False)
    )
    [coverage] = (
        on_road_df.join(learned_df, "route_id", "left")
        .agg(F.avg(is_covered.cast("int")))
        .first()
    )
    assert off_road_rate < 0.01 and coverage > 0.85
