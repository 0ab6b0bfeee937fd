"""Declarative data checks.

Each check returns its violating rows and passes when there are none. For a
suite, :func:`run_checks` computes only the failure counts. Uniqueness and
relationship checks each take one aggregation or anti-join, which also counts
the column's NULLs. The other not-null, accepted-values and expression checks of
one table are folded into a single aggregation (one scan), and the per-check rows
are unioned into one small report. A failing check never stops the run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyspark.operators.joins import key_salts, salted_join

# ---------------------------------------------------------------------------
# Single checks: the violating rows
# ---------------------------------------------------------------------------


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in two or more rows, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside the list, with ``n_records``; NULL passes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))


def relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row; the rows of a large key spread over join partitions."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    present = child.where(F.col(column).isNotNull())
    return salted_join(present, keys, column, "__parent_key", key_salts(present, column), "left_anti")


def _same(df: DataFrame, column: str) -> list[Column]:
    """What tells a column's values apart in counts: for surrogate keys, whose long random texts do not compress, 128 bits of hash.

    ``__key`` is NULL where the value is.
    """
    if not column.endswith("_sk_id") or df.schema[column].dataType != StringType():
        return [F.col(column).alias("__key")]
    return [F.when(F.col(column).isNotNull(), F.xxhash64(column)).alias("__key"), F.xxhash64(F.lit(1), F.col(column)).alias("__key2")]


def _rows_where(condition: str) -> Column:
    """The number of rows counted in ``__n`` whose key fulfils the condition."""
    return F.expr(f"coalesce(sum(__n) FILTER (WHERE {condition}), 0)")


def count_repeated(df: DataFrame, column: str) -> DataFrame:
    """The number ``c0`` of distinct non-NULL values that occur in two or more rows, and ``c1`` of rows with NULL."""
    counts = df.groupBy(*_same(df, column)).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(F.expr("count_if(__key IS NOT NULL AND __n > 1)").alias("c0"), _rows_where("__key IS NULL").alias("c1"))


def count_unrelated(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """The number ``c0`` of child rows whose non-NULL key matches no parent row, and ``c1`` of those with a NULL key.

    The rows are counted by key before the join, which so gets one row for each
    key, however many rows a key has.
    """
    keys = parent.where(F.col(field_name).isNotNull())
    by, known = _same(child, column), _same(parent, field_name)
    if len(by) != len(known):
        by, known = [F.col(column).alias("__key")], [F.col(field_name).alias("__key")]
    counts = child.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    unknown = counts.join(keys.select(*known), [c for c in counts.columns if c != "__n"], "left_anti")
    return unknown.agg(_rows_where("__key IS NOT NULL").alias("c0"), _rows_where("__key IS NULL").alias("c1"))


def expression_is_true(df: DataFrame, expression: str) -> DataFrame:
    """Rows where the rule is false; a rule that evaluates to NULL passes."""
    return df.where(~F.expr(expression))


# ---------------------------------------------------------------------------
# Suites
# ---------------------------------------------------------------------------

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
EXPRESSION = "expression_is_true"


@dataclass(frozen=True)
class Check:
    """One declared check of a model's column or rule."""

    model: str
    check: str
    target: str  # the column, or the rule text for expression checks
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None

    def violations(self, tables: dict[str, DataFrame]) -> DataFrame:
        df = tables[self.model]
        if self.check == NOT_NULL:
            return not_null(df, self.target)
        if self.check == UNIQUE:
            return unique(df, self.target)
        if self.check == ACCEPTED_VALUES:
            return accepted_values(df, self.target, self.values)
        if self.check == RELATIONSHIPS:
            return relationships(df, self.target, tables[self.parent], self.parent_field)
        if self.check == EXPRESSION:
            return expression_is_true(df, self.target)
        raise ValueError(f"unknown check {self.check!r}")


REPORT_SCHEMA = "model string, check string, target string, failures bigint, passed boolean"


def _report_rows(model: str, pairs: list[tuple[str, str]], counts: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of counts (columns c0..cn) into report rows."""
    stack = ", ".join(
        f"'{check}', '{target.replace(chr(39), chr(39) * 2)}', c{i}" for i, (check, target) in enumerate(pairs)
    )
    rows = counts.selectExpr(f"stack({len(pairs)}, {stack}) as (check, target, failures)")
    return rows.select(
        F.lit(model).alias("model"),
        "check",
        "target",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure count per check: one row with model, check, target, failures, passed.

    Counting rules: not_null counts NULL rows; unique counts distinct non-NULL
    values occurring twice or more; accepted_values counts distinct non-NULL
    values outside the list; relationships counts child rows whose non-NULL
    key has no parent; expression_is_true counts rows where the rule is false.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        by_model.setdefault(chk.model, []).append(chk)
    for model, model_checks in by_model.items():
        df = tables[model]
        # NULLs of a column that is grouped anyway are counted there, which saves reading it twice
        grouped = {c.target for c in model_checks if c.check in (UNIQUE, RELATIONSHIPS)}
        nulls = {c.target: c for c in model_checks if c.check == NOT_NULL and c.target in grouped}
        scalar = [c for c in model_checks if c.check in (NOT_NULL, ACCEPTED_VALUES, EXPRESSION) and nulls.get(c.target) is not c]
        if scalar:
            aggs = []
            for i, c in enumerate(scalar):
                if c.check == NOT_NULL:
                    aggs.append(F.count_if(F.col(c.target).isNull()).alias(f"c{i}"))
                elif c.check == EXPRESSION:
                    aggs.append(F.count_if(~F.expr(c.target)).alias(f"c{i}"))
                else:
                    col = F.col(c.target)
                    aggs.append(F.count_distinct(F.when(col.isNotNull() & ~col.isin(*c.values), col)).alias(f"c{i}"))
            parts.append(_report_rows(model, [(c.check, c.target) for c in scalar], df.agg(*aggs)))
        for c in model_checks:
            if c.check == UNIQUE:
                n = count_repeated(df, c.target)
            elif c.check == RELATIONSHIPS:
                n = count_unrelated(df, c.target, tables[c.parent], c.parent_field)
            else:
                continue
            pairs = [(c.check, c.target)]
            if nulls.pop(c.target, None):
                pairs.append((NOT_NULL, c.target))
            parts.append(_report_rows(model, pairs, n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# The project's declared checks
# ---------------------------------------------------------------------------

# Closed lists of the enumerations, as declared.
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
PLANS = ("free", "starter", "pro", "enterprise")
CATEGORIES = ("electronics", "clothing", "food", "software")
CHANNELS = ("organic", "paid", "referral", "direct")


def _nn(model, *cols):
    return [Check(model, NOT_NULL, c) for c in cols]


def _uq(model, *cols):
    return [Check(model, UNIQUE, c) for c in cols]


DECLARED_CHECKS: list[Check] = [
    *_nn("stg_orders", "order_nk_id", "customer_nk_id", "product_nk_id"),
    *_uq("stg_orders", "order_nk_id"),
    Check("stg_orders", ACCEPTED_VALUES, "order_status", ORDER_STATUSES),
    *_nn("stg_customers", "customer_nk_id", "email_address"),
    *_uq("stg_customers", "customer_nk_id"),
    Check("stg_customers", ACCEPTED_VALUES, "subscription_plan", PLANS),
    *_nn("stg_products", "product_nk_id"),
    *_uq("stg_products", "product_nk_id"),
    Check("stg_products", ACCEPTED_VALUES, "product_category", CATEGORIES),
    *_nn("int_orders_net", "amount_usd"),
    *_nn("dim_customers", "customer_sk_id", "customer_nk"),
    *_uq("dim_customers", "customer_sk_id", "customer_nk"),
    *_nn("dim_products", "product_sk_id", "product_nk"),
    *_uq("dim_products", "product_sk_id", "product_nk"),
    *_nn("fct_orders", "order_sk_id", "customer_sk_id", "product_sk_id"),
    *_uq("fct_orders", "order_sk_id"),
    Check("fct_orders", RELATIONSHIPS, "customer_sk_id", parent="dim_customers", parent_field="customer_sk_id"),
    Check("fct_orders", RELATIONSHIPS, "product_sk_id", parent="dim_products", parent_field="product_sk_id"),
    *_nn("mart_customer_lifetime_value", "customer_sk_id", "customer_id"),
    *_uq("mart_customer_lifetime_value", "customer_sk_id", "customer_id"),
    Check("mart_customer_lifetime_value", ACCEPTED_VALUES, "plan", PLANS),
    Check("mart_customer_lifetime_value", EXPRESSION, "total_spend_usd >= 0"),
    Check("mart_customer_lifetime_value", EXPRESSION, "avg_order_value_usd is not null or total_orders = 0"),
    *_nn("mart_daily_revenue", "date_day", "channel", "country"),
    Check("mart_daily_revenue", ACCEPTED_VALUES, "channel", CHANNELS),
    Check("mart_daily_revenue", EXPRESSION, "total_revenue_usd >= 0"),
    Check("mart_daily_revenue", EXPRESSION, "order_count > 0"),
    Check("mart_daily_revenue", EXPRESSION, "avg_order_value_usd is not null or order_count = 0"),
    *_nn("agg_daily_revenue", "date_day", "total_revenue_usd"),
    *_nn("rpt_customer_lifetime_value", "customer_id", "total_spend_usd"),
    *_uq("rpt_customer_lifetime_value", "customer_id"),
]


def checks_for(model: str) -> list[Check]:
    """The declared checks of one model."""
    return [c for c in DECLARED_CHECKS if c.model == model]


def rule_violations(df: DataFrame, rules: list[str]) -> DataFrame:
    """One row per (row, rule it breaks): ``rule`` first, then the row's columns.

    All rules are evaluated in one pass: each row carries the array of rules
    it breaks, which is exploded (a row breaking none disappears).
    """
    broken = F.array_compact(
        F.array(*[F.when(~F.expr(r), F.lit(r)) for r in rules])
    )
    return df.select(F.explode(broken).alias("rule"), *df.columns)


# ---------------------------------------------------------------------------
# Checks derived from column roles
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Roles:
    """Column roles of a set of tables, from which checks are derived.

    ``primary_keys``: model -> column; ``foreign_keys``: (model, column) ->
    (parent model, parent column); ``closed_lists``: (model, column) -> values.
    """

    primary_keys: dict[str, str] = field(default_factory=dict)
    foreign_keys: dict[tuple[str, str], tuple[str, str]] = field(default_factory=dict)
    closed_lists: dict[tuple[str, str], tuple] = field(default_factory=dict)

    def checks(self) -> list[Check]:
        """Primary key: not_null and unique. Foreign key: not_null and relationships. Closed list: accepted_values."""
        out: list[Check] = []
        for model, col in self.primary_keys.items():
            out += [Check(model, NOT_NULL, col), Check(model, UNIQUE, col)]
        for (model, col), (parent, pcol) in self.foreign_keys.items():
            out += [
                Check(model, NOT_NULL, col),
                Check(model, RELATIONSHIPS, col, parent=parent, parent_field=pcol),
            ]
        for (model, col), values in self.closed_lists.items():
            out.append(Check(model, ACCEPTED_VALUES, col, tuple(values)))
        return out


# Roles of the staged tables.
STAGING_ROLES = Roles(
    primary_keys={
        "stg_orders": "order_nk_id",
        "stg_customers": "customer_nk_id",
        "stg_products": "product_nk_id",
    },
    foreign_keys={
        ("stg_orders", "customer_nk_id"): ("stg_customers", "customer_nk_id"),
        ("stg_orders", "product_nk_id"): ("stg_products", "product_nk_id"),
    },
    closed_lists={
        ("stg_orders", "order_status"): ORDER_STATUSES,
        ("stg_orders", "acquisition_channel"): CHANNELS,
        ("stg_customers", "subscription_plan"): PLANS,
        ("stg_products", "product_category"): CATEGORIES,
    },
)


# ---------------------------------------------------------------------------
# Reference SQL of single checks (DuckDB, over the raw tables)
# ---------------------------------------------------------------------------


def _staged(body: str) -> str:
    from tallyspark.operators.staging import STAGING_CTES, with_ctes

    return with_ctes(STAGING_CTES, body)


NULL_PRODUCT_IDS_SQL = _staged("SELECT * FROM stg_orders WHERE product_nk_id IS NULL")
DUPLICATE_CUSTOMER_IDS_SQL = _staged(
    "SELECT customer_nk_id, CAST(count(*) AS BIGINT) AS n_records FROM stg_customers "
    "WHERE customer_nk_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)
UNACCEPTED_STATUS_VALUES_SQL = _staged(
    "SELECT order_status, CAST(count(*) AS BIGINT) AS n_records FROM stg_orders "
    "WHERE order_status IS NOT NULL AND order_status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled') "
    "GROUP BY 1"
)
ORDERS_UNKNOWN_CUSTOMER_SQL = _staged(
    "SELECT o.* FROM stg_orders o WHERE o.customer_nk_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_nk_id = o.customer_nk_id)"
)


def _check_sql(c: Check) -> str:
    """One report row of a check as SQL over CTEs named after the models."""
    lit = c.target.replace("'", "''")
    head = f"SELECT '{c.model}' AS model, '{c.check}' AS \"check\", '{lit}' AS target, "
    if c.check == NOT_NULL:
        n = f"(SELECT count(*) FROM {c.model} WHERE {c.target} IS NULL)"
    elif c.check == UNIQUE:
        n = (f"(SELECT count(*) FROM (SELECT {c.target} FROM {c.model} WHERE {c.target} IS NOT NULL "
             f"GROUP BY 1 HAVING count(*) > 1))")
    elif c.check == ACCEPTED_VALUES:
        vals = ", ".join(f"'{v}'" for v in c.values)
        n = (f"(SELECT count(DISTINCT {c.target}) FROM {c.model} WHERE {c.target} IS NOT NULL "
             f"AND {c.target} NOT IN ({vals}))")
    elif c.check == RELATIONSHIPS:
        n = (f"(SELECT count(*) FROM {c.model} x WHERE x.{c.target} IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM {c.parent} y WHERE y.{c.parent_field} = x.{c.target}))")
    else:
        n = f"(SELECT count(*) FROM {c.model} WHERE NOT ({c.target}))"
    return head + f"CAST({n} AS BIGINT) AS failures, {n} = 0 AS passed"


def checks_sql(checks: list[Check]) -> str:
    """A UNION ALL of one SELECT per check (the models must be available as CTEs)."""
    return "\nUNION ALL\n".join(_check_sql(c) for c in checks)


ROLE_BASED_CHECKS_SQL = _staged(checks_sql(STAGING_ROLES.checks()))
