"""Compare sketch-based estimates with exact results."""

from tests.builders import make_delivery, route, rows, table, make_trip
from tests.compare import connect
from waybill.operators import sketches
from waybill.queries import analytics

ROUTED_DELIVERIES_SQL = """(SELECT *, date_trunc('month', scheduled_datetime)::DATE AS month
    FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id) WHERE scheduled_datetime IS NOT NULL)"""


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, large_export
):
    exact = connect(large_export).execute(
        f"""SELECT destination_city, month,
            list((epoch_us(delivered_datetime) - epoch_us(scheduled_datetime)) / 1e6 / 60)
        FROM {ROUTED_DELIVERIES_SQL} WHERE delivery_status = 'delivered' AND delivered_datetime IS NOT NULL GROUP BY ALL"""
    )
    groups = {(city, month): values for city, month, values in exact.fetchall()}
    actual = rows(analytics.lateness_percentiles_approx(spark, large_export))
    assert len(actual) == len(groups)
    for city, month, row_count, *estimates in actual:
        values = groups[city, month]
        assert row_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * row_count
            )
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * row_count
            )


def test_approx_distinct_customers_are_within_tolerance_at_every_cube_level(
    spark, large_export
):
    exact = connect(large_export).execute(
        f"""SELECT destination_city, month, count(*), count(DISTINCT customer_name)
        FROM {ROUTED_DELIVERIES_SQL} GROUP BY CUBE (destination_city, month)"""
    )
    groups = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = rows(analytics.distinct_customers_approx(spark, large_export))
    assert len(actual) == len(groups)
    for city, month, row_count, estimate in actual:
        delivery_count, customer_count = groups[city, month]
        assert row_count == delivery_count and abs(estimate - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_empty_names_and_case_or_whitespace_variants_are_distinct_customers():
    deliveries = table(
        "deliveries",
        *(make_delivery(customer_name=name) for name in ("", "a", "a", "A", "a ")),
    )
    customer_sketches = sketches.build_customer_sketches(
        deliveries, table("trips", make_trip()), table("routes", route())
    )
    assert set(
        rows(
            sketches.estimate_distinct_customers(customer_sketches),
            "deliveries",
            "customers",
        )
    ) == {(5, 4)}


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(
    spark, large_export
):
    exact = connect(large_export).execute(
        "SELECT customer_name, count(*) FROM deliveries GROUP BY ALL"
    )
    counts = dict(exact.fetchall())
    total = sum(counts.values())
    actual = rows(analytics.frequent_customers_approx(spark, large_export))
    assert {name for name, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, reported_total in actual:
        assert reported_total == total and counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_all_customers_in_small_table_are_frequent(many_partitions):
    deliveries = table(
        "deliveries", *({"customer_name": name} for name in ("", "a", "a"))
    )
    assert rows(sketches.find_frequent_customers(deliveries)) == [
        ("", 1, 3),
        ("a", 2, 3),
    ]
    assert rows(sketches.find_frequent_customers(table("deliveries"))) == []
