"""Synthetic fleet tables of any size, for load tests.

Every value is a function of the seed and the row's id, so the tables are built in parallel and do
not depend on partitioning. Unique codes are derived from ids and never collide.
"""

from __future__ import annotations

from datetime import date
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.draws import DeterministicRandom
from waybill.functions.numeric import to_decimal
from waybill.operators.ordered import number_rows, sum_preceding
from waybill.operators.relational import lookup
from waybill.session import run_in_parallel
from waybill.sources import schemas
from waybill.sources.table import create_empty_df

DEFAULT_SEED = 42

# Vehicle type: capacity in kg, fuel type, share of the fleet.
VEHICLE_TYPES = {
    "Camión Grande": (5000, "diesel", 0.3),
    "Camión Mediano": (3000, "diesel", 0.3),
    "Van": (1500, "gasolina", 0.3),
    "Motocicleta": (50, "gasolina", 0.1),
}

# Cities served (hub first) and the symmetric road distances between them, in km.
CITIES = ("Bogotá", "Medellín", "Cali", "Barranquilla", "Cartagena")
ROAD_KM = {
    ("Bogotá", "Medellín"): 440,
    ("Bogotá", "Cali"): 460,
    ("Bogotá", "Barranquilla"): 1000,
    ("Bogotá", "Cartagena"): 1050,
    ("Medellín", "Cali"): 420,
    ("Medellín", "Barranquilla"): 640,
    ("Medellín", "Cartagena"): 640,
    ("Cali", "Barranquilla"): 1100,
    ("Cali", "Cartagena"): 1100,
    ("Barranquilla", "Cartagena"): 120,
}
TOLL_PER_100_KM = 15000

# Maintenance type: base cost, service interval in days.
SERVICES = {
    "Cambio de aceite": (150000, 30),
    "Revisión de frenos": (250000, 60),
    "Cambio de llantas": (450000, 90),
    "Mantenimiento general": (350000, 45),
    "Revisión de motor": (500000, 60),
    "Alineación y balanceo": (180000, 30),
}
TRIPS_PER_SERVICE = 20

# Sampling weights for the departure hour (0-23) and the number of stops per trip.
HOUR_WEIGHTS = (2, 2, 2, 2, 2, 2, 6, 6, 8, 8, 8, 8, 6, 6, 7, 7, 7, 7, 6, 6, 2, 2, 2, 2)
STOP_COUNT_PROBABILITIES = {2: 0.1, 3: 0.2, 4: 0.4, 5: 0.2, 6: 0.1}

# Components of synthetic names and addresses.
GIVEN_NAMES = """Adriana Andrés Beatriz Camilo Carolina Daniel Diana Esteban Fabiola Felipe Gloria Héctor Inés
    Jairo Juliana Leonardo Lucía Mateo Marcela Óscar Paula Ramiro Sofía Tomás Valeria Wilson Ximena""".split()
FAMILY_NAMES = """Acosta Arango Bermúdez Botero Cárdenas Castaño Duque Escobar Franco Giraldo Guzmán Henao Jaramillo
    Londoño Mejía Montoya Naranjo Ospina Peña Quintero Restrepo Rojas Salazar Toro Uribe Vélez Zapata""".split()
STREET_TYPES = ("Avenida", "Calle", "Carrera", "Diagonal", "Transversal")

# A prime, so that modular multiplication permutes a range of codes without collisions.
_STRIDE = 104_729


def _look_up_attribute(
    key_col: str, attributes: dict[str, tuple], position: int
) -> Column:
    return F.map_from_arrays(
        F.lit(list(attributes)), F.lit([row[position] for row in attributes.values()])
    )[F.col(key_col)]


def _generate_ids(spark: SparkSession, count: int, id_col: str) -> DataFrame:
    return spark.range(1, count + 1).toDF(id_col)


def _random_date(
    rng: DeterministicRandom,
    name: str,
    as_of: date,
    min_offset_days: int,
    max_offset_days: int,
) -> Column:
    return F.date_add(
        F.lit(as_of), rng.integer(name, min_offset_days, max_offset_days).cast("int")
    )


def _random_full_name(rng: DeterministicRandom) -> Column:
    parts = (
        ("given", GIVEN_NAMES),
        ("family", FAMILY_NAMES),
        ("second_family", FAMILY_NAMES),
    )
    return F.concat_ws(" ", *(rng.choice(name, options) for name, options in parts))


def _random_street_address(rng: DeterministicRandom) -> Column:
    street, cross_street, house_number = (
        rng.integer(part, 1, 150).cast("string")
        for part in ("road", "crossing", "door")
    )
    return F.concat_ws(
        " ",
        rng.choice("street", STREET_TYPES),
        street,
        F.lit("#"),
        F.concat_ws("-", cross_street, house_number),
    )


def _format_code(prefix: str, number_col: str, digits: int) -> Column:
    """Concatenate a prefix and a number zero-padded to at least ``digits`` digits."""
    return F.expr(
        f"concat('{prefix}', repeat('0', {digits} - length(string({number_col}))), string({number_col}))"
    )


def _format_license_plate(id_col: str) -> Column:
    """Build a plate of three letters and three digits, adding a series suffix once combinations run out."""
    num_plates = 26**3 * 900
    code = f"({id_col} % {num_plates} * {_STRIDE} % {num_plates})"
    letters = ", ".join(
        f"chr(65 + {code} div {900 * 26**place} % 26)" for place in (2, 1, 0)
    )
    series = f"nullif({id_col} div {num_plates}, 0)"
    return F.expr(
        f"concat_ws('-', concat({letters}, string(100 + {code} % 900)), string({series}))"
    )


def generate_vehicles(
    spark: SparkSession, count: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate vehicles acquired in the last five years, about 90% of them active."""
    rng = DeterministicRandom(seed, "vehicle", "vehicle_id")
    type_weights = {name: row[2] for name, row in VEHICLE_TYPES.items()}
    vehicles = _generate_ids(spark, count, "vehicle_id").withColumn(
        "vehicle_type", rng.weighted("type", type_weights)
    )
    return vehicles.withColumns(
        {
            "license_plate": _format_license_plate("vehicle_id"),
            "capacity_kg": _look_up_attribute("vehicle_type", VEHICLE_TYPES, 0),
            "fuel_type": _look_up_attribute("vehicle_type", VEHICLE_TYPES, 1),
            "acquisition_date": _random_date(rng, "acquired", as_of, -5 * 365, -30),
            "status": rng.weighted("status", {"active": 0.9, "maintenance": 0.1}),
        }
    ).transform(schemas.VEHICLES.with_defaults)


def generate_drivers(
    spark: SparkSession, count: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate drivers hired in the last five years, with licences recently expired or expiring within three years."""
    rng = DeterministicRandom(seed, "driver", "driver_id")
    columns = {
        "employee_code": _format_code("EMP", "driver_id", digits=4),
        "first_name": rng.choice("given", GIVEN_NAMES),
        "last_name": rng.choice("family", FAMILY_NAMES),
        "license_number": F.col("driver_id") * _STRIDE % (9 * 10**9) + 10**9,
        "license_expiry": _random_date(rng, "expiry", as_of, -30, 3 * 365),
        "phone": rng.integer("phone", 3_100_000_000, 3_999_999_999),
        "hire_date": _random_date(rng, "hired", as_of, -5 * 365, -7),
        "status": rng.weighted("status", {"active": 0.95, "inactive": 0.05}),
    }
    return (
        _generate_ids(spark, count, "driver_id")
        .withColumns(columns)
        .transform(schemas.DRIVERS.with_defaults)
    )


def generate_routes(
    spark: SparkSession, count: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate routes between ``CITIES``: three per direction for hub pairs and two for others, 48 by default.

    A larger ``count`` cycles through the same network to produce more variants.
    """
    network = [
        f"struct('{origin}', '{destination}', {ROAD_KM.get((origin, destination)) or ROAD_KM[destination, origin]})"
        for origin, destination in permutations(CITIES, 2)
        for _ in range(3 if CITIES[0] in (origin, destination) else 2)
    ]
    rng = DeterministicRandom(seed, "route", "route_id")
    route_expr = (
        f"get(array({', '.join(network)}), int((route_id - 1) % {len(network)}))"
    )
    return (
        _generate_ids(spark, len(network) if count is None else count, "route_id")
        .selectExpr(
            "route_id",
            f"inline(array({route_expr})) AS (origin_city, destination_city, road_km)",
        )
        .withColumn(
            "distance_km", F.round(F.col("road_km") + rng.uniform("detour", -50, 50), 2)
        )
        .withColumns(
            {
                "route_code": _format_code("R", "route_id", digits=3),
                "estimated_duration_hours": F.col("distance_km")
                / rng.uniform("speed", 60, 80),
                "toll_cost": F.floor(F.col("distance_km") / 100) * TOLL_PER_100_KM,
            }
        )
        .transform(schemas.ROUTES.with_defaults)
    )


def generate_trips(
    vehicles: DataFrame,
    drivers: DataFrame,
    routes: DataFrame,
    count: int,
    as_of: date,
    seed: int = DEFAULT_SEED,
    days: int = 730,
) -> DataFrame:
    """Generate trips for active vehicles and drivers, spread evenly over the ``days`` before ``as_of``.

    Eligible rows in each parent table are numbered consecutively, and each trip joins on a random
    row number. The result is empty if any parent table has no eligible rows.
    """
    spark = vehicles.sparkSession
    pools = {
        "route_id": routes.filter(
            "distance_km > 0 AND estimated_duration_hours > 0"
        ).select("route_id", "distance_km", "estimated_duration_hours"),
        "vehicle_id": vehicles.filter("status = 'active' AND capacity_kg > 0").select(
            "vehicle_id", "capacity_kg"
        ),
        "driver_id": drivers.filter("status = 'active'").select("driver_id"),
    }
    pool_sizes = dict(
        run_in_parallel(spark, lambda key: (key, pools[key].count()), pools)
    )
    if not (count and all(pool_sizes.values())):
        return create_empty_df(spark, schemas.TRIPS.schema)
    numbered_pools = dict(
        run_in_parallel(
            spark, lambda key: (key, number_rows(pools[key], [key], "pick")), pools
        )
    )
    rng = DeterministicRandom(seed, "trip", "trip_id")
    trips = _generate_ids(spark, count, "trip_id")
    for key in pools:
        # A left join stops Spark from broadcasting trips, which would limit parallelism to the pool's few partitions.
        trips = lookup(
            trips.withColumn("pick", rng.integer(key, 1, pool_sizes[key])),
            numbered_pools[key],
            "pick",
            "left",
        )

    day_offset = F.expr(f"(trip_id - 1) * {days:d} div {count:d} - {days:d}")
    minute_offset = (
        day_offset * 24 + rng.weighted("hour", dict(enumerate(HOUR_WEIGHTS)))
    ) * 60 + rng.integer("minute", 0, 59)
    duration_seconds = F.rint(
        F.col("estimated_duration_hours") * rng.uniform("pace", 0.8, 1.3) * 3600
    )
    has_arrived = F.col("due") < clock.timestamp_lit(as_of)
    return (
        trips.withColumn(
            "departure_datetime",
            clock.add_seconds(clock.timestamp_lit(as_of), minute_offset * 60),
        )
        .withColumn("due", clock.add_seconds("departure_datetime", duration_seconds))
        .withColumns(
            {
                "arrival_datetime": F.when(has_arrived, F.col("due")),
                "fuel_consumed_liters": F.col("distance_km")
                * rng.uniform("thirst", 0.08, 0.15),
                "total_weight_kg": F.col("capacity_kg") * rng.uniform("load", 0.4, 0.9),
                "status": F.when(has_arrived, "completed").otherwise("in_progress"),
            }
        )
        .transform(schemas.TRIPS.with_defaults)
    )


def _random_weight_factor(seed: int, delivery_id: Column | str) -> Column:
    """Sample an exponential value in integer millionths, so that sums do not depend on row order."""
    return F.ceil(
        DeterministicRandom(seed, "package", delivery_id).exponential("weight") * 10**6
    )


def _allocated_kg(share: Column) -> Column:
    return to_decimal(
        F.greatest(share * 0.95 * F.col("total_weight_kg"), F.lit(0.5)), 10
    )


def allocate_weight(
    deliveries: DataFrame, trips: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split 95% of each loaded trip's weight over its packages by random shares, at least 0.5 kg each."""
    weight_factors = deliveries.select(
        "delivery_id",
        "trip_id",
        _random_weight_factor(seed, "delivery_id").alias("draw"),
    )
    trip_weights = trips.filter("total_weight_kg > 0").select(
        "trip_id", "total_weight_kg"
    )
    trip_totals = (
        weight_factors.groupBy("trip_id")
        .agg(F.sum("draw").alias("trip_draws"))
        .join(trip_weights, "trip_id")
    )
    share = F.col("draw") / F.col("trip_draws")
    return lookup(weight_factors, trip_totals, "trip_id", "inner").select(
        "delivery_id",
        "trip_id",
        share.alias("share"),
        _allocated_kg(share).alias("allocated_kg"),
    )


def _generate_child_rows(
    parents: DataFrame, index: str, key: str, first: str, stop: str
) -> DataFrame:
    """Explode each parent into one row per ``index`` in ``[first, stop)``, with ``key`` offset by ``earlier_children``."""
    exploded = parents.selectExpr(
        "*", f"explode(sequence({first}, {stop} - 1)) AS {index}"
    )
    return exploded.selectExpr("*", f"earlier_children + {index} + 1 AS {key}")


def generate_deliveries(
    trips: DataFrame, routes: DataFrame, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate two to six evenly spaced deliveries for each trip with a route, numbered in trip order.

    About 90% arrive within 30 minutes of schedule and the rest are one to three hours late.
    Deliveries on in-progress trips are pending. Weights match those from ``allocate_weight``.
    """
    stop_count = DeterministicRandom(seed, "trip", "trip_id").weighted(
        "stops", STOP_COUNT_PROBABILITIES
    )
    trips_with_stops = (
        trips.join(routes, "route_id")
        .select(
            "trip_id",
            "departure_datetime",
            "arrival_datetime",
            "total_weight_kg",
            "destination_city",
        )
        .withColumn("children", stop_count)
    )
    rng = DeterministicRandom(seed, "delivery", "trip_id", "stop_index")
    has_arrived = F.col("arrival_datetime").isNotNull()
    step_seconds = F.coalesce(
        clock.seconds_between("departure_datetime", "arrival_datetime")
        / F.col("children"),
        F.lit(1800),
    )
    delay_minutes = F.when(rng.chance("punctual", 0.9), rng.integer("slack", -30, 30))
    delay_minutes = delay_minutes.otherwise(rng.integer("delay", 60, 180))
    # Delivery ids are consecutive within a trip, so its few weight factors can be summed before the explode.
    total_weight_factor = sum(
        F.when(
            F.col("children") >= stop,
            _random_weight_factor(seed, F.col("earlier_children") + stop),
        ).otherwise(0)
        for stop in range(1, max(STOP_COUNT_PROBABILITIES) + 1)
    )
    share = _random_weight_factor(seed, "delivery_id") / F.col("trip_draws")
    return (
        sum_preceding(trips_with_stops, [], ["trip_id"], "earlier_children", "children")
        .withColumns({"step": step_seconds, "trip_draws": total_weight_factor})
        .transform(_generate_child_rows, "stop_index", "delivery_id", "0", "children")
        .withColumn(
            "scheduled_datetime",
            clock.add_seconds(
                "departure_datetime", F.expr("(stop_index + 0.5D) * step")
            ),
        )
        .withColumns(
            {
                "tracking_number": _format_code(
                    f"PK{as_of.year}", "delivery_id", digits=8
                ),
                "customer_name": _random_full_name(rng),
                "delivery_address": F.concat_ws(
                    ", ", _random_street_address(rng), "destination_city"
                ),
                "package_weight_kg": F.when(
                    F.col("total_weight_kg") > 0, _allocated_kg(share)
                ),
                "delivered_datetime": F.when(
                    has_arrived,
                    clock.add_seconds("scheduled_datetime", delay_minutes * 60),
                ),
                "delivery_status": F.when(has_arrived, "delivered").otherwise(
                    "pending"
                ),
                "recipient_signature": has_arrived & rng.chance("signed", 0.95),
            }
        )
        .transform(schemas.DELIVERIES.with_defaults)
    )


def generate_maintenance(
    vehicles: DataFrame,
    trips: DataFrame,
    seed: int = DEFAULT_SEED,
    run_length: int = 4096,
) -> DataFrame:
    """Generate one service per 20 trips (at least one), spread evenly over each vehicle's time in use.

    Vehicles with more than ``run_length`` services are split across multiple tasks.
    """
    vehicle_usage = (
        trips.groupBy("vehicle_id")
        .agg(
            F.expr(f"greatest(count(*) div {TRIPS_PER_SERVICE}, 1) AS children"),
            F.expr("min(departure_datetime) AS first_departure"),
            F.expr("max(arrival_datetime) AS last_arrival"),
        )
        .filter("last_arrival IS NOT NULL")
        .join(vehicles.select("vehicle_id"), "vehicle_id")
    )
    rng = DeterministicRandom(seed, "service", "vehicle_id", "service_index")
    days_in_use = F.floor(
        clock.seconds_between("first_departure", "last_arrival") / 86400
    )
    day_offset = F.floor(
        days_in_use * (F.col("service_index") + 1) / (F.col("children") + 1)
    )
    return (
        sum_preceding(vehicle_usage, [], ["vehicle_id"], "earlier_children", "children")
        .selectExpr("*", f"explode(sequence(0, children - 1, {run_length:d})) AS run")
        .repartition(
            trips.sparkSession.sparkContext.defaultParallelism, "vehicle_id", "run"
        )
        .transform(
            _generate_child_rows,
            "service_index",
            "maintenance_id",
            "run",
            f"least(run + {run_length:d}, children)",
        )
        .withColumns(
            {
                "maintenance_date": F.date_add(
                    F.to_date("first_departure"), day_offset.cast("int")
                ),
                "maintenance_type": rng.choice("type", list(SERVICES)),
            }
        )
        .withColumns(
            {
                "description": F.expr(
                    "concat(maintenance_type, ' programado para ', string(maintenance_date))"
                ),
                "cost": _look_up_attribute("maintenance_type", SERVICES, 0)
                * rng.uniform("cost", 0.8, 1.2),
                "next_maintenance_date": F.date_add(
                    "maintenance_date",
                    _look_up_attribute("maintenance_type", SERVICES, 1),
                ),
                "performed_by": _random_full_name(rng),
            }
        )
        .transform(schemas.MAINTENANCE.with_defaults)
    )
