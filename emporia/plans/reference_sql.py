"""Building blocks of the reference SQL kept beside each query (DuckDB dialect).

They restate the link tables of ``links`` over views named after the extracts.
"""

LINES = "(SELECT DISTINCT * FROM order_items)"

ORDER_MONTHS = """(SELECT DISTINCT order_id,
        strftime(order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS purchase_month
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)"""

ORDER_DAYS = """(SELECT DISTINCT order_id, CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)"""

CATEGORIES = """(SELECT DISTINCT p.product_id, coalesce(t.en, p.product_category_name, 'unknown') AS category_english
    FROM (SELECT DISTINCT product_id, product_category_name FROM products) p
    LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS en
               FROM product_category_name_translation GROUP BY 1) t
      ON p.product_category_name = t.product_category_name)"""

ORDER_CUSTOMER_STATES = """(SELECT oc.order_id, cs.customer_state
    FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) oc
    LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) cs ON oc.customer_id = cs.customer_id)"""

PURCHASES = """(SELECT p.order_id, c.customer_unique_id, p.order_purchase_timestamp
    FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders
          WHERE order_purchase_timestamp IS NOT NULL) p
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers WHERE customer_unique_id IS NOT NULL) c
      ON p.customer_id = c.customer_id)"""

CENTROIDS = """(SELECT geolocation_zip_code_prefix AS zip, avg(CAST(geolocation_lat AS DOUBLE)) AS lat,
        avg(CAST(geolocation_lng AS DOUBLE)) AS lng, count(*) AS sightings
    FROM (SELECT DISTINCT * FROM geolocation)
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
      AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
    GROUP BY 1)"""


def cents(col: str) -> str:
    return f"TRY_CAST({col} AS DECIMAL(12,2))"


def haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    return (
        f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))))"
    )
