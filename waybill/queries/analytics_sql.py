"""DuckDB reference SQL for the exact (non-approximate) queries in ``queries.analytics``."""

from waybill.queries.warehouse_sql import WITH_FACTS

OPERATIONS_VIEW = f"""{WITH_FACTS}
SELECT full_date, strftime(time_bucket(INTERVAL 30 MINUTE, scheduled_datetime), '%H:%M') AS hour_24, license_plate,
    first_name || ' ' || last_name AS driver_name, route_code, customer_name, delivery_time_minutes, delay_minutes,
    is_on_time, fuel_consumed_liters
FROM facts JOIN vehicles USING (vehicle_id) JOIN drivers USING (driver_id)
WHERE year(full_date) BETWEEN 2020 AND 2030
"""

MONTHLY_TREND = f"""{WITH_FACTS}
SELECT year(full_date)::INT AS year, month(full_date)::INT AS month_num, count(*) AS total_deliveries,
    avg(delay_minutes) AS avg_delay
FROM facts WHERE year(full_date) BETWEEN 2020 AND 2030 GROUP BY ALL ORDER BY ALL
"""

SHIFT_PERFORMANCE = f"""{WITH_FACTS}
SELECT 'Turno ' || ((hour(scheduled_datetime) + 18) % 24 // 8 + 1) AS shift, avg(delivery_time_minutes) AS avg_duration,
    sum(cost_per_delivery)::DECIMAL(20,2) AS total_cost, sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue
FROM facts GROUP BY ALL
"""

WEEKLY_PUNCTUALITY = f"""{WITH_FACTS}
SELECT (isodow(full_date) - 1)::INT AS day_of_week, dayname(full_date) AS day_name, isodow(full_date) > 5 AS is_weekend,
    CASE WHEN hour(scheduled_datetime) BETWEEN 6 AND 11 THEN 'Mañana'
        WHEN hour(scheduled_datetime) BETWEEN 12 AND 19 THEN 'Tarde' ELSE 'Noche' END AS time_of_day,
    count(*) AS deliveries, avg(is_on_time::INT) AS on_time_rate, avg(delay_minutes) AS avg_delay
FROM facts WHERE year(full_date) BETWEEN 2020 AND 2030 GROUP BY ALL
"""

DELIVERY_CUBE = f"""{WITH_FACTS}
SELECT grouping(month, destination_city, vehicle_type)::INT AS rollup_level, month, destination_city, vehicle_type,
    count(*) AS deliveries, count(*) FILTER (is_on_time) AS on_time_deliveries,
    count(DISTINCT customer_name) AS customers, sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue
FROM (SELECT *, date_trunc('month', full_date)::DATE AS month FROM facts) LEFT JOIN vehicles USING (vehicle_id)
GROUP BY CUBE (month, destination_city, vehicle_type) HAVING count(*) > 0
"""

ROUTE_PROFITABILITY = f"""{WITH_FACTS}, monthly AS (
    SELECT route_id, date_trunc('month', full_date)::DATE AS month, count(*) AS deliveries,
        count(DISTINCT trip_id) AS trips, sum(revenue_per_delivery)::DECIMAL(20,2) AS revenue,
        sum(cost_per_delivery)::DECIMAL(20,2) AS cost,
        sum(revenue_per_delivery - cost_per_delivery)::DECIMAL(20,2) AS margin,
        count(*) FILTER (cost_per_delivery > revenue_per_delivery) AS loss_deliveries
    FROM facts WHERE cost_per_delivery IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY margin DESC)::INT AS margin_rank FROM monthly
"""

ROLLING_ON_TIME = f"""{WITH_FACTS}, days AS (SELECT DISTINCT destination_city, full_date FROM facts)
SELECT d.*, count(*) FILTER (f.full_date = d.full_date) AS deliveries,
    count(*) FILTER (d.full_date - f.full_date < 7) AS deliveries_7d,
    avg(is_on_time::INT) FILTER (d.full_date - f.full_date < 7) AS on_time_rate_7d,
    avg(is_on_time::INT) FILTER (d.full_date - f.full_date >= 7) AS previous_rate_7d
FROM days d JOIN facts f ON f.destination_city = d.destination_city AND d.full_date - f.full_date BETWEEN 0 AND 13
GROUP BY ALL
"""

DRIVER_GRADES = f"""{WITH_FACTS}
SELECT driver_id, count(delivery_id) AS deliveries, count(*) FILTER (is_on_time) AS on_time_deliveries,
    count(*) FILTER (recipient_signature) AS signed_deliveries,
    CASE WHEN count(delivery_id) = 0 THEN 'Regular' WHEN on_time_deliveries >= 0.95 * count(*) THEN 'Alto'
        WHEN on_time_deliveries >= 0.8 * count(*) THEN 'Medio' ELSE 'Bajo' END AS performance_category
FROM drivers LEFT JOIN facts USING (driver_id) GROUP BY driver_id
"""

CUSTOMER_CATEGORIES = f"""{WITH_FACTS}
SELECT customer_name, min(full_date) AS first_delivery_date, max(full_date) AS last_delivery_date,
    count(*) AS total_deliveries, sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue,
    first(destination_city ORDER BY in_city DESC, destination_city DESC) AS main_city,
    CASE WHEN count(*) >= 20 THEN 'Premium' WHEN count(*) >= 3 THEN 'Regular' ELSE 'Ocasional' END AS customer_category
FROM (SELECT *, count(*) OVER (PARTITION BY customer_name, destination_city) AS in_city FROM facts)
GROUP BY customer_name
"""

CUSTOMER_RETENTION = f"""{WITH_FACTS}, cohorts AS (
    SELECT customer_name, date_trunc('month', min(full_date))::DATE AS cohort FROM facts GROUP BY customer_name
)
SELECT cohort, date_diff('month', cohort, full_date)::INT AS months_later, count(DISTINCT customer_name) AS customers,
    sum(revenue_per_delivery)::DECIMAL(20,2) AS revenue, customers / any_value(size) AS retention
FROM facts JOIN (SELECT *, count(*) OVER (PARTITION BY cohort) AS size FROM cohorts) USING (customer_name)
GROUP BY cohort, months_later
"""
