"""Order status history from weekly extract sightings (``order_status_log``).

Each weekly extract lists the open orders it saw.  Sightings are ordered by ``batch_id`` (the
extract date), never by arrival, so late rows fall into place; an order missing from a batch is
not deleted, it was just not seen.  Every query partitions by ``order_id``, whose history is
bounded by the number of weekly batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.sources.snapshot import lake_rows


def sightings(log: DataFrame) -> DataFrame:
    """One row per (order_id, batch_id): repeated rows collapse."""
    return log.select("order_id", "batch_id", "order_status", "extracted_at").dropDuplicates(["order_id", "batch_id", "order_status", "extracted_at"])


def status_changes(log: DataFrame) -> DataFrame:
    """(order_id, batch_id, old_status, new_status) for each first sighting and each status change."""
    s = sightings(log)
    w = Window.partitionBy("order_id").orderBy("batch_id")
    with_prev = s.select(
        "order_id",
        "batch_id",
        F.lag("order_status").over(w).alias("old_status"),
        F.col("order_status").alias("new_status"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.where((F.col("_n") == 1) | ~F.col("old_status").eqNullSafe(F.col("new_status"))).drop("_n")


def current_state(log: DataFrame) -> DataFrame:
    """(order_id, order_status, batch_id, extracted_at) of each order's sighting with the greatest batch.

    A grouped ``max_by`` aggregates map side, so an order's sightings never meet in one window.
    """
    s = sightings(log)
    latest = s.groupBy("order_id").agg(F.max_by(F.struct("order_status", "batch_id", "extracted_at"), "batch_id").alias("s"))
    return latest.select("order_id", "s.order_status", "s.batch_id", "s.extracted_at")


def status_history_scd2(log: DataFrame) -> DataFrame:
    """Validity intervals of each order's status: one row per maximal run of equal statuses."""
    starts = status_changes(log).select("order_id", "batch_id", F.col("new_status").alias("order_status"))
    w = Window.partitionBy("order_id").orderBy("batch_id")
    nxt = F.lead("batch_id").over(w)
    return starts.select(
        "order_id",
        "order_status",
        F.col("batch_id").alias("valid_from_batch"),
        nxt.alias("valid_to_batch"),
        nxt.isNull().alias("is_current"),
    )


def extract_diff(log: DataFrame) -> DataFrame:
    """(batch_id, order_id, change, old_status, new_status) between each batch and the previous one.

    The batch calendar (one row per weekly extract) is small and broadcast; each sighting is
    projected onto the batch after it, and a full outer join on (order_id, batch_id) yields new,
    changed and vanished orders.
    """
    s = sightings(log).select("order_id", "batch_id", "order_status")
    batches = s.select("batch_id").distinct()
    calendar = batches.select(
        F.col("batch_id").alias("prev_batch"), F.lead("batch_id").over(Window.orderBy("batch_id")).alias("batch_id")
    ).where(F.col("batch_id").isNotNull())
    previous = s.join(calendar, s.batch_id == calendar.prev_batch).select(
        "order_id", calendar.batch_id.alias("batch_id"), F.col("order_status").alias("old_status"), F.lit(True).alias("_was")
    )
    # every batch but the first has a previous one, so it appears in the calendar
    current = s.join(calendar.select("batch_id"), "batch_id").select(
        "order_id", "batch_id", F.col("order_status").alias("new_status"), F.lit(True).alias("_is")
    )
    both = current.join(previous, ["order_id", "batch_id"], "full_outer")
    change = (
        F.when(F.col("_was").isNull(), F.lit("new"))
        .when(F.col("_is").isNull(), F.lit("vanished"))
        .when(~F.col("old_status").eqNullSafe(F.col("new_status")), F.lit("changed"))
    )
    return both.select("batch_id", "order_id", change.alias("change"), "old_status", "new_status").where(F.col("change").isNotNull())


def order_status_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """First sightings and status changes of every order across the weekly extracts."""
    return status_changes(lake_rows(spark, root, "order_status_log"))


def current_order_state_query(spark: SparkSession, root: str) -> DataFrame:
    """Each order's sighting in the latest weekly extract that saw it."""
    return current_state(lake_rows(spark, root, "order_status_log"))


def order_status_history_scd2_query(spark: SparkSession, root: str) -> DataFrame:
    """Status validity intervals over extract batches, the current one flagged."""
    return status_history_scd2(lake_rows(spark, root, "order_status_log"))


def extract_diff_query(spark: SparkSession, root: str) -> DataFrame:
    """Orders new, changed or vanished between each weekly extract and the previous one."""
    return extract_diff(lake_rows(spark, root, "order_status_log"))


# --- reference SQL (DuckDB, over views named after the tables) -----------------------------

ORDER_STATUS_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT order_id, batch_id, order_status FROM order_status_log),
     w AS (SELECT order_id, batch_id, order_status,
                  lag(order_status) OVER (PARTITION BY order_id ORDER BY batch_id) AS old_status,
                  row_number() OVER (PARTITION BY order_id ORDER BY batch_id) AS n
           FROM s)
SELECT order_id, batch_id, old_status, order_status AS new_status
FROM w WHERE n = 1 OR old_status IS DISTINCT FROM order_status
"""

CURRENT_ORDER_STATE_SQL = """
SELECT order_id, order_status, batch_id, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) AS n
      FROM (SELECT DISTINCT * FROM order_status_log))
WHERE n = 1
"""

ORDER_STATUS_HISTORY_SCD2_SQL = """
WITH s AS (SELECT DISTINCT order_id, batch_id, order_status FROM order_status_log),
     w AS (SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY batch_id) AS prev,
                  row_number() OVER (PARTITION BY order_id ORDER BY batch_id) AS n FROM s),
     starts AS (SELECT order_id, batch_id, order_status FROM w WHERE n = 1 OR prev IS DISTINCT FROM order_status)
SELECT order_id, order_status, batch_id AS valid_from_batch,
       lead(batch_id) OVER (PARTITION BY order_id ORDER BY batch_id) AS valid_to_batch,
       lead(batch_id) OVER (PARTITION BY order_id ORDER BY batch_id) IS NULL AS is_current
FROM starts
"""

EXTRACT_DIFF_SQL = """
WITH s AS (SELECT DISTINCT order_id, batch_id, order_status FROM order_status_log),
     b AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev FROM (SELECT DISTINCT batch_id FROM s)),
     cur AS (SELECT s.order_id, s.batch_id, s.order_status FROM s JOIN b USING (batch_id) WHERE b.prev IS NOT NULL),
     prv AS (SELECT s.order_id, b.batch_id, s.order_status FROM s JOIN b ON s.batch_id = b.prev)
SELECT coalesce(cur.batch_id, prv.batch_id) AS batch_id,
       coalesce(cur.order_id, prv.order_id) AS order_id,
       CASE WHEN prv.order_id IS NULL THEN 'new' WHEN cur.order_id IS NULL THEN 'vanished' ELSE 'changed' END AS change,
       prv.order_status AS old_status, cur.order_status AS new_status
FROM cur FULL OUTER JOIN prv ON cur.order_id = prv.order_id AND cur.batch_id = prv.batch_id
WHERE prv.order_id IS NULL OR cur.order_id IS NULL OR cur.order_status IS DISTINCT FROM prv.order_status
"""


def batch_date(col: str) -> F.Column:
    """The extract date encoded in a yyyymmdd batch id."""
    return F.to_date(F.col(col).cast("string"), "yyyyMMdd")


def status_dwell_times(log: DataFrame) -> DataFrame:
    """Per status: how long orders stayed in it, from the closed runs of the status history.

    A run is closed when a later run of another status follows it; its dwell time is the number
    of days between the extract that first showed the status and the extract that first showed
    the next one.  Output per order_status: closed_runs, open_runs (runs still current), and
    avg_days, p50_days and p90_days over closed runs (exact, interpolated percentiles).
    """
    from emporia.operators.quantiles import exact_percentiles

    runs = status_history_scd2(log)
    closed = runs.where(F.col("valid_to_batch").isNotNull()).select(
        "order_status", F.datediff(batch_date("valid_to_batch"), batch_date("valid_from_batch")).cast("double").alias("days")
    )
    pct = exact_percentiles(closed, ["order_status"], "days", {"p50_days": 0.5, "p90_days": 0.9}, count_col="closed_runs")
    avg = closed.groupBy("order_status").agg(F.avg("days").alias("avg_days"))
    open_runs = runs.where(F.col("is_current")).groupBy("order_status").agg(F.count(F.lit(1)).alias("open_runs"))
    return (
        open_runs.join(pct, "order_status", "full_outer")
        .join(avg, "order_status", "left")
        .select(
            "order_status",
            F.coalesce("closed_runs", F.lit(0)).cast("bigint").alias("closed_runs"),
            F.coalesce("open_runs", F.lit(0)).cast("bigint").alias("open_runs"),
            "avg_days",
            "p50_days",
            "p90_days",
        )
    )


def status_dwell_times_query(spark: SparkSession, root: str) -> DataFrame:
    """Days orders stayed in each status, from the weekly status history."""
    return status_dwell_times(lake_rows(spark, root, "order_status_log"))


STATUS_DWELL_TIMES_SQL = f"""
WITH runs AS ({ORDER_STATUS_HISTORY_SCD2_SQL}),
     closed AS (SELECT order_status,
                       CAST(date_diff('day', strptime(CAST(valid_from_batch AS VARCHAR), '%Y%m%d'),
                                             strptime(CAST(valid_to_batch AS VARCHAR), '%Y%m%d')) AS DOUBLE) AS days
                FROM runs WHERE valid_to_batch IS NOT NULL),
     c AS (SELECT order_status, count(*) AS closed_runs, avg(days) AS avg_days,
                  quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days FROM closed GROUP BY 1),
     o AS (SELECT order_status, count(*) AS open_runs FROM runs WHERE is_current GROUP BY 1)
SELECT coalesce(c.order_status, o.order_status) AS order_status, coalesce(c.closed_runs, 0) AS closed_runs,
       coalesce(o.open_runs, 0) AS open_runs, c.avg_days, c.p50_days, c.p90_days
FROM c FULL OUTER JOIN o ON c.order_status = o.order_status
"""
