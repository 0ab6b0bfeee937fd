"""Loads of the order fact from the snapshot and the daily change extracts.

The first run creates the full fact. Each later run applies the change
batches not yet applied, in ascending batch order: a batch's rows are
staged like the snapshot, only the greatest change id of an order within a
batch counts, and a row loads only when its cursor is strictly above the
fact's largest cursor before that batch. Loaded rows replace every fact row
of the same order key; nothing is deleted.

Pending batches are applied ``batches_per_merge`` at a time (all at once by
default). :func:`tallyspark.sinks.incremental.apply_batches` reproduces the
batch-by-batch marks exactly, and of an order loaded by several batches the
last one wins, so grouping changes only the number of merges, not the result.

Rows behind the mark are skipped for good, so the fact drifts from the truth.
:func:`refresh_fact` rebuilds it whole from every order's current version.

A run that stops, wherever it does, is completed by the next one: the fact's
journal says whether it was being written whole or which merge was under way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import staging, star
from tallyspark.operators.history import _VERSION_CTES, STAGED_CHANGES_SQL
from tallyspark.operators.staging import STAGING_CTES, with_ctes
from tallyspark.operators.star import STAR_CTES
from tallyspark.operators.star import FCT_COLUMNS
from tallyspark.operators import history
from tallyspark.operators.quality import checks_for, run_checks
from tallyspark.plans.build import report_checks
from tallyspark.plans.models import ShopModels
from tallyspark.sinks.incremental import apply_batches, high_water_mark, latest_batch_rows, merge_table, new_rows, pending_batches, with_mark
from tallyspark.sinks.journal import CREATE, REFRESH, Journal, finish_open_swap
from tallyspark.sinks.tables import write_table

CREATED_AT = "created_at"
UPDATE_CURSOR = "update_time"


def cursor_expr(name: str) -> Column:
    """The cursor of a fact or staged row: ``created_at`` or the change time."""
    if name == CREATED_AT:
        return F.col("created_at")
    if name == UPDATE_CURSOR:
        return F.coalesce(F.col("updated_at"), F.col("created_at"))
    raise ValueError(f"unknown cursor {name!r}")


def staged_changes(raw_changes: DataFrame) -> DataFrame:
    """Change rows staged like the snapshot (NULL order ids dropped), with change and batch ids in front."""
    return staging.stg_orders(raw_changes, keep=("change_id", "batch_id"))


def last_change_per_batch(staged: DataFrame) -> DataFrame:
    """Within each batch keep, per order id, the one row with the greatest change id.

    A redelivered record repeats its change id with identical values, so it
    counts once.
    """
    w = Window.partitionBy("batch_id", "order_nk_id").orderBy(F.col("change_id").desc())
    return staged.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def change_fact_rows(models: ShopModels, staged: DataFrame, unmatched: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Fact rows of staged change rows, built exactly like the full fact, keeping batch and change ids.

    ``unmatched`` names the ids among them that no or several dimension rows have, if known.
    """
    net = star.int_orders_net(staged, keep=("change_id", "batch_id"))
    return star.fct_orders(
        net, models.dim_customers, models.dim_products, ("batch_id", "change_id"), models.customer_salts, models.product_salts, unmatched=unmatched
    )


def without_idle_values(annotated: DataFrame) -> DataFrame:
    """The same change rows, but those that do not load keep only their ids.

    They are still needed: one of them may be the last change of its order in a
    batch, and then the changes before it don't load either.
    """
    ids = ("change_id", "batch_id", "order_nk_id", "loads")
    return annotated.select(*[F.col(c) if c in ids else F.when(F.col("loads"), F.col(c)).alias(c) for c in annotated.columns if c != "mark"])


#: The fact's partition column and the keys that its files are sorted by.
FACT_LAYOUT = ("order_date", ("customer_sk_id",))


def delivered_batches(raw_changes: DataFrame) -> list[int]:
    return sorted(r[0] for r in raw_changes.select("batch_id").distinct().collect())


def _write_fact(spark: SparkSession, models: ShopModels, path: str, cursor: str, kind: str = CREATE, batches=()) -> None:
    """Replace the whole fact, old partitions included; until that is complete the journal asks for it again."""
    journal = Journal(spark, path)
    journal.start(kind, batches)
    rows, noted = with_mark(models.fct_orders_by(), cursor_expr(cursor))
    write_table(rows, path, partition_by=FACT_LAYOUT[0], cluster_by=FACT_LAYOUT[1], balance="kept")
    mark = high_water_mark(noted)
    if mark is None:  # a fact without rows has no files and cannot be read, so the journal keeps asking for it
        mark = high_water_mark(spark.read.parquet(path), cursor_expr(cursor))
    journal.finish(mark)


def complete_fact(spark: SparkSession, models: ShopModels, raw_changes: DataFrame, path: str, cursor: str = CREATED_AT) -> None:
    """Carries out what a stopped run has left open, or creates the fact from the snapshot if there is none."""
    journal = Journal(spark, path)
    finish_open_swap(journal, path, *FACT_LAYOUT)
    if journal.open and journal.open.kind == REFRESH:
        refresh_fact(spark, models, raw_changes, path, cursor)
    elif not journal.complete:
        _write_fact(spark, models, path, cursor)


def check_fact(models: ShopModels, fact: DataFrame) -> list:
    """Runs the fact's declared checks and logs those that fail."""
    tables = {"fct_orders": fact, "dim_customers": models.dim_customers, "dim_products": models.dim_products}
    return report_checks(run_checks(tables, checks_for("fct_orders")), "fct_orders")


def load_fact_incrementally(
    spark: SparkSession,
    models: ShopModels,
    raw_changes: DataFrame,
    path: str,
    cursor: str = CREATED_AT,
    batches_per_merge: int | None = None,
    check: bool = True,
    unmatched: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Create or update the order-date-partitioned fact at ``path`` and check it; returns it read back.

    A load that stopped is completed first. Batches already applied are skipped.
    ``check=False`` is for callers that run the fact's checks themselves.
    ``unmatched`` names the ids among the changes that no or several dimension
    rows have, if known; by default the changes are read for it.
    """
    complete_fact(spark, models, raw_changes, path, cursor)
    journal = Journal(spark, path)
    pending = pending_batches(journal, delivered_batches(raw_changes))
    step = batches_per_merge or max(len(pending), 1)
    staged = staged_changes(raw_changes)
    if pending and unmatched is None:
        unmatched = models.with_orders(staged).unmatched_ids
    mark = journal.mark
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        rows = staged.where(F.col("batch_id").isin(group))
        annotated = apply_batches(rows, mark, cursor_expr(cursor), offered=last_change_per_batch(rows))
        # all changes of an order meet once, for both choices among them
        last = last_change_per_batch(without_idle_values(annotated).repartition("order_nk_id")).where("loads")
        loaded = change_fact_rows(models, latest_batch_rows(last, "order_nk_id"), unmatched)
        mark = merge_table(spark, loaded.select(*FCT_COLUMNS), path, "order_sk_id", *FACT_LAYOUT, cursor_expr(cursor), group, mark)
    fact = spark.read.parquet(path).select(*FCT_COLUMNS)
    if pending and check:
        check_fact(models, fact)
    return fact


def refresh_fact(
    spark: SparkSession,
    models: ShopModels,
    raw_changes: DataFrame,
    path: str,
    cursor: str = CREATED_AT,
    unmatched: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Full refresh: replace the fact at ``path`` by one built from the current version of every order received so far.

    What the fact held before has no influence. Orders and statuses that the
    high-water mark has skipped are mended, and later loads go on after the
    last batch delivered. The fact is checked and returned read back.
    ``unmatched`` names the ids among the orders and the changes that no or
    several dimension rows have, if known.
    """
    batches = delivered_batches(raw_changes)
    known = staged_changes(raw_changes.where(F.col("batch_id") <= batches[-1])) if batches else None  # a batch that arrives meanwhile is left to the next load
    versions = history.versions(models.stg_orders, known)
    current = history.latest_versions(versions).select(*staging.STG_ORDER_COLUMNS)
    _write_fact(spark, models.with_orders(current, versions, unmatched), path, cursor, REFRESH, batches)
    fact = spark.read.parquet(path).select(*FCT_COLUMNS)
    check_fact(models, fact)
    return fact


def skipped_change_rows(stg_orders: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Change rows the created_at high-water mark skips, each with the mark it met.

    Candidates are all change rows with an order id (repeats kept); the mark
    of batch ``b`` is the largest ``created_at`` of the snapshot and of every
    candidate of an earlier batch.
    """
    mark0 = high_water_mark(stg_orders, "created_at")
    cand = staged_changes(raw_changes)
    annotated = apply_batches(cand, mark0, F.col("created_at"))
    return annotated.where(~F.col("loads")).select(
        "change_id",
        "batch_id",
        F.col("order_nk_id").alias("order_id"),
        F.col("order_status").alias("status"),
        F.col("acquisition_channel").alias("channel"),
        "created_at",
        "updated_at",
        "mark",
    )


def rows_new_since_mark(stg_orders: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Staged change rows strictly newer than the snapshot's largest ``created_at`` (all when it is empty)."""
    return new_rows(staged_changes(raw_changes), stg_orders, cursor="created_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

ORDERS_NEW_SINCE_WATERMARK_SQL = with_ctes(
    {**STAGING_CTES, "ch": STAGED_CHANGES_SQL},
    "SELECT * FROM ch WHERE created_at > (SELECT max(created_at) FROM stg_orders)",
)

LATE_ORDER_ROWS_REPORT_SQL = with_ctes(
    {
        **STAGING_CTES,
        "ch": STAGED_CHANGES_SQL,
        "bm": "SELECT batch_id, max(created_at) AS m FROM ch GROUP BY batch_id",
        "m0": "SELECT max(created_at) AS m0 FROM stg_orders",
        "marks": "SELECT batch_id, greatest(m0, coalesce(max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING "
        "AND 1 PRECEDING), m0)) AS mark FROM bm, m0",
    },
    "SELECT change_id, batch_id, order_nk_id AS order_id, order_status AS status, acquisition_channel AS channel, "
    "created_at, updated_at, mark FROM ch JOIN marks USING (batch_id) WHERE created_at <= mark",
)


_FACT_COLS = "order_sk_id, order_nk, customer_sk_id, product_sk_id, order_date, status, amount_usd, channel, created_at, updated_at"


def _incremental_ctes(cursor: str) -> dict:
    return {
            **STAR_CTES,
        "ch": STAGED_CHANGES_SQL,
            "pick": "SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY batch_id, order_nk_id ORDER BY change_id DESC) = 1",
            "net": "SELECT batch_id, order_nk_id AS order_id, customer_nk_id AS customer_id, product_nk_id AS product_id, "
            "order_status AS status, acquisition_channel AS channel, created_at, updated_at, "
            "CAST(CAST(amount_cents - discount_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS amount_usd FROM pick",
            "rws": "SELECT md5(o.order_id) AS order_sk_id, o.order_id AS order_nk, c.customer_sk_id, p.product_sk_id, "
            "(DATE '1970-01-01' + CAST(floor(epoch_us(o.created_at) / 86400000000.0) AS INTEGER)) AS order_date, "
            "o.status, o.amount_usd, o.channel, o.created_at, o.updated_at, o.batch_id FROM net o "
            "LEFT JOIN dim_customers c ON o.customer_id = c.customer_nk LEFT JOIN dim_products p ON o.product_id = p.product_nk",
            "bm": f"SELECT batch_id, max({cursor}) AS m FROM rws GROUP BY batch_id",
            "m0": f"SELECT max({cursor}) AS m0 FROM fct_orders",
            "marks": "SELECT batch_id, CASE WHEN m0 IS NULL THEN max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED "
            "PRECEDING AND 1 PRECEDING) ELSE greatest(m0, coalesce(max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED "
            "PRECEDING AND 1 PRECEDING), m0)) END AS mark FROM bm, m0",
            "loaded": f"SELECT r.* FROM rws r JOIN marks k USING (batch_id) WHERE k.mark IS NULL OR {cursor.replace('updated_at', 'r.updated_at').replace('created_at', 'r.created_at')} > k.mark",
            "last": "SELECT * FROM loaded QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_sk_id)",
            "fct_loaded": f"SELECT {_FACT_COLS} FROM fct_orders WHERE order_sk_id NOT IN (SELECT order_sk_id FROM last) "
            f"UNION ALL SELECT {_FACT_COLS} FROM last",
    }


def _incremental_sql(cursor: str) -> str:
    return with_ctes(_incremental_ctes(cursor), "SELECT * FROM fct_loaded")


FULL_REFRESH_FCT_ORDERS_SQL = with_ctes(
    {
        **_VERSION_CTES,
        "stg_orders_current": f"SELECT {', '.join(staging.STG_ORDER_COLUMNS)} FROM current_state",
        **{k: v.replace("FROM stg_orders", "FROM stg_orders_current") for k, v in STAR_CTES.items() if k not in STAGING_CTES},
    },
    f"SELECT {_FACT_COLS} FROM fct_orders",
)

LOAD_FCT_ORDERS_INCREMENTAL_SQL = _incremental_sql("created_at")
LOAD_FCT_ORDERS_BY_UPDATE_CURSOR_SQL = _incremental_sql("coalesce(updated_at, created_at)")


# The daily report over the loaded fact in place of the full one.
NIGHTLY_DAILY_REVENUE_SQL = with_ctes(_incremental_ctes("created_at"), star.AGG_DAILY_REVENUE_BODY.replace("fct_orders", "fct_loaded"))

INCREMENTAL_VS_CURRENT_STATE_SQL = with_ctes(
    {
        **_incremental_ctes("created_at"),
        **{k: _VERSION_CTES[k] for k in ("stg_changes", "candidates", "current_state")},
        "fi": "SELECT order_nk AS order_id, status FROM fct_loaded WHERE order_nk IS NOT NULL",
        "si": "SELECT order_nk_id AS order_id, order_status AS current_status FROM current_state",
        "per": "SELECT fi.order_id, CASE WHEN bool_or(fi.status IS NULL) THEN NULL ELSE min(fi.status) END AS fact_status, "
        "bool_or(fi.status IS DISTINCT FROM si.current_status) AS differs, bool_or(si.order_id IS NOT NULL) AS in_current, "
        "max(si.current_status) AS current_status FROM fi LEFT JOIN si ON fi.order_id = si.order_id GROUP BY fi.order_id",
    },
    "SELECT order_id, fact_status, current_status, true AS in_fact, in_current FROM per WHERE differs OR NOT in_current "
    "UNION ALL SELECT order_id, CAST(NULL AS VARCHAR), current_status, false, true FROM si "
    "WHERE order_id NOT IN (SELECT order_id FROM fi)",
)
