"""Order versions: the current version of every order and its status history.

Versions come from the order snapshot and the change extracts, both staged
like the snapshot. The current version of an order is the greatest by
(change time, change row over snapshot row, change id, status with NULL
lowest); taking a maximum is associative and idempotent, so arrival order,
lateness and redelivered records never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.keys import surrogate_key
from tallyspark.functions.time import month_start, utc_date
from tallyspark.operators.marts import MART_DAILY_REVENUE_BODY, MARTS_CTES, _sk
from tallyspark.operators.staging import STAGING_CTES, STG_ORDER_COLUMNS, with_ctes

STATE_COLUMNS = ["order_sk_id", *STG_ORDER_COLUMNS, "last_change_id"]


def change_time() -> Column:
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


def versions(stg_snapshot: DataFrame | None, stg_changes: DataFrame | None) -> DataFrame:
    """Staged versions with ``last_change_id`` (NULL for snapshot rows) and ``is_change``."""
    parts = []
    if stg_snapshot is not None:
        parts.append(
            stg_snapshot.select(*STG_ORDER_COLUMNS, F.lit(None).cast("bigint").alias("last_change_id"), F.lit(0).alias("is_change"))
        )
    if stg_changes is not None:
        parts.append(
            stg_changes.select(*STG_ORDER_COLUMNS, F.col("change_id").cast("bigint").alias("last_change_id"), F.lit(1).alias("is_change"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rank() -> list[Column]:
    """What decides which version of an order is the current one, as far as its status goes."""
    return [change_time().alias("t"), F.col("is_change").alias("c"), F.col("last_change_id").alias("id"), F.col("order_status").alias("s")]


def version_order() -> Column:
    """Struct whose maximum is the current version of an order (payload fields follow the ranking fields).

    The update time is the change time where there is one, so only that is noted.
    """
    return F.struct(
        *_rank(),
        *[F.col(c) for c in STG_ORDER_COLUMNS if c not in ("order_nk_id", "order_status", "updated_at")],
        F.col("updated_at").isNotNull().alias("u"),
    )


def latest_versions(v: DataFrame, within=()) -> DataFrame:
    """One row per order id: its greatest version, with ``is_change`` kept for later merges.

    ``within`` names columns that follow from the order id; where ``v`` is
    partitioned by them, nothing is shuffled. They are kept at the end.
    """
    best = v.groupBy(*within, "order_nk_id").agg(F.max(version_order()).alias("v"))
    return best.select(
        surrogate_key(F.col("order_nk_id")).alias("order_sk_id"),
        "order_nk_id",
        *[F.col(f"v.{c}").alias(c) for c in STG_ORDER_COLUMNS if c not in ("order_nk_id", "order_status", "updated_at")],
        F.when(F.col("v.u"), F.col("v.t")).alias("updated_at"),
        F.col("v.s").alias("order_status"),
        F.col("v.id").alias("last_change_id"),
        F.col("v.c").alias("is_change"),
        *within,
    ).select("order_sk_id", *STG_ORDER_COLUMNS, "last_change_id", "is_change", *within)


def current_order_state(stg_snapshot: DataFrame, stg_changes: DataFrame) -> DataFrame:
    """The current version of every order (batch form of the streaming state)."""
    return latest_versions(versions(stg_snapshot, stg_changes)).select(*STATE_COLUMNS)


def current_statuses(stg_snapshot: DataFrame, stg_changes: DataFrame) -> DataFrame:
    """The status of every order's current version; only what decides it is shuffled."""
    best = versions(stg_snapshot, stg_changes).groupBy("order_nk_id").agg(F.max(F.struct(*_rank())).alias("v"))
    return best.select("order_nk_id", F.col("v.s").alias("order_status"))


def status_history(stg_snapshot: DataFrame, stg_changes: DataFrame) -> DataFrame:
    """Type-2 status history: distinct (order, status, valid_from) with ``valid_to`` and ``is_current``.

    ``valid_to`` is the next greater ``valid_from`` of the same order; versions
    with equal ``valid_from`` share it. The window runs per order over its
    distinct version times only.
    """
    v = versions(stg_snapshot, stg_changes).select("order_nk_id", "order_status", change_time().alias("valid_from"))
    rows = v.distinct()
    times = rows.select("order_nk_id", "valid_from").distinct()
    w = Window.partitionBy("order_nk_id").orderBy("valid_from")
    nxt = times.withColumn("valid_to", F.lead("valid_from").over(w))
    h = rows.join(nxt, ["order_nk_id", "valid_from"], "left")
    return h.select("order_nk_id", "order_status", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))



def status_transitions(history: DataFrame) -> DataFrame:
    """Monthly counts of status transitions between consecutive versions of each order.

    Versions of one order at the same instant are reduced to their greatest
    status (NULL lowest); the previous status comes from a window over each
    order's versions, so no group larger than one order's history forms.
    """
    at = history.groupBy("order_nk_id", "valid_from").agg(F.max("order_status").alias("order_status"))
    w = Window.partitionBy("order_nk_id").orderBy("valid_from")
    t = at.select(
        "order_nk_id",
        F.lag("order_status").over(w).alias("from_status"),
        F.col("order_status").alias("to_status"),
        F.lag("valid_from").over(w).alias("prev_at"),
        "valid_from",
    ).where(F.col("prev_at").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    g = t.groupBy(month_start(utc_date("valid_from")).alias("month"), "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    return g.select("month", "from_status", "to_status", F.col("transitions").cast("bigint").alias("transitions"))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

STAGED_CHANGES_SQL = """
SELECT change_id, batch_id, order_id AS order_nk_id, customer_id AS customer_nk_id, product_id AS product_nk_id,
       lower(status) AS order_status, CAST(amount_cents AS DECIMAL(18,0)) AS amount_cents,
       CAST(coalesce(discount_cents, 0) AS DECIMAL(18,0)) AS discount_cents,
       lower(channel) AS acquisition_channel, created_at, updated_at
FROM order_changes WHERE order_id IS NOT NULL
"""

_STG = ", ".join(STG_ORDER_COLUMNS)

_VERSION_CTES = {
    **STAGING_CTES,
    "stg_changes": STAGED_CHANGES_SQL,
    "candidates": f"SELECT {_STG}, CAST(NULL AS BIGINT) AS last_change_id, 0 AS is_change FROM stg_orders "
    f"UNION ALL SELECT {_STG}, change_id AS last_change_id, 1 AS is_change FROM stg_changes",
    "current_state": f"""
SELECT {_sk('order_nk_id')} AS order_sk_id, {_STG}, last_change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_nk_id ORDER BY coalesce(updated_at, created_at) DESC, is_change DESC,
         last_change_id DESC NULLS LAST, order_status DESC NULLS LAST, customer_nk_id DESC NULLS LAST,
         product_nk_id DESC NULLS LAST, amount_cents DESC NULLS LAST, discount_cents DESC NULLS LAST,
         acquisition_channel DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
  FROM candidates) WHERE rn = 1
""",
}

CURRENT_ORDER_STATE_SQL = with_ctes(_VERSION_CTES, "SELECT * FROM current_state")

ORDER_STATUS_HISTORY_SQL = with_ctes(
    {
        **_VERSION_CTES,
        "v": "SELECT order_nk_id, order_status, coalesce(updated_at, created_at) AS valid_from FROM candidates",
        "r": "SELECT DISTINCT * FROM v",
        "n": "SELECT order_nk_id, valid_from, lead(valid_from) OVER (PARTITION BY order_nk_id ORDER BY valid_from) AS valid_to "
        "FROM (SELECT DISTINCT order_nk_id, valid_from FROM v)",
    },
    "SELECT r.order_nk_id, r.order_status, r.valid_from, n.valid_to, n.valid_to IS NULL AS is_current "
    "FROM r JOIN n ON r.order_nk_id = n.order_nk_id AND r.valid_from = n.valid_from",
)

# Daily revenue with every order at its current version in place of the staged orders.
CURRENT_STATE_DAILY_REVENUE_SQL = with_ctes(
    {
        **{k: v for k, v in _VERSION_CTES.items()},
        "stg_orders_current": f"SELECT {_STG} FROM current_state",
        **{
            k: v.replace("FROM stg_orders", "FROM stg_orders_current")
            for k, v in MARTS_CTES.items()
            if k not in STAGING_CTES
        },
    },
    MART_DAILY_REVENUE_BODY,
)
