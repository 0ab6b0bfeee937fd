"""A semantic layer: views of dimensions and measures, queried by name.

A :class:`View` binds named dimensions (column expressions, including time
frames and yes/no segments) and measures (``sum``, ``average``, ``count``,
``count_distinct``) to a DataFrame. :func:`query` picks dimensions and
measures by name and returns one grouped, lazy DataFrame: a projection of
only the fields used, an optional row filter, one aggregation, an optional
group filter, sort and limit. No dimensions gives a grand total; no
measures gives the distinct dimension rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.time import month_start, quarter_start, utc_date, week_start
from tallyspark.operators.joins import key_salts, salted_join



@dataclass(frozen=True)
class Dimension:
    name: str
    expr: Column
    label: str | None = None
    hidden: bool = False
    fmt: str | None = None  # "usd" renders as dollars in reports


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str  # sum | average | count | count_distinct
    expr: Column | None = None
    label: str | None = None
    fmt: str | None = None
    description: str = ""
    drill_fields: tuple[str, ...] = ()

    def aggregate(self) -> Column:
        if self.kind == "sum":
            return F.sum(self.expr)
        if self.kind == "average":
            return F.avg(self.expr)
        if self.kind == "count":
            return F.count(F.lit(1)) if self.expr is None else F.count(self.expr)
        if self.kind == "count_distinct":
            return F.count_distinct(self.expr)
        raise ValueError(f"unknown measure kind {self.kind!r}")


@dataclass
class View:
    name: str
    table: DataFrame
    dimensions: dict[str, Dimension] = field(default_factory=dict)
    measures: dict[str, Measure] = field(default_factory=dict)

    def dimension(self, name: str) -> Dimension:
        try:
            return self.dimensions[name]
        except KeyError:
            raise KeyError(f"view {self.name} has no dimension {name!r}; known {sorted(self.dimensions)}") from None

    def measure(self, name: str) -> Measure:
        try:
            return self.measures[name]
        except KeyError:
            raise KeyError(f"view {self.name} has no measure {name!r}; known {sorted(self.measures)}") from None


def dims(*ds: Dimension) -> dict[str, Dimension]:
    return {d.name: d for d in ds}


def measures(*ms: Measure) -> dict[str, Measure]:
    return {m.name: m for m in ms}


FRAMES = ("raw", "time", "date", "week", "month", "quarter", "year")


def timeframes(name: str, column: Column, frames=FRAMES, is_date: bool = False, label: str | None = None) -> list[Dimension]:
    """Dimensions ``<name>_<frame>`` of a time column.

    ``raw`` is the value itself, ``time`` truncated to the second, ``date``
    the UTC date, ``week`` the Monday on or before it, ``month`` and
    ``quarter`` their first day, ``year`` an integer. A date column
    (``is_date``) is used as is, without any zone conversion.
    """
    day = column if is_date else utc_date(column)
    exprs = {
        "raw": column,
        "time": F.date_trunc("second", column),
        "date": day,
        "week": week_start(day),
        "month": month_start(day),
        "quarter": quarter_start(day),
        "year": F.year(day).cast("int"),
    }
    prefix = label or name
    return [Dimension(f"{name}_{f}", exprs[f], f"{prefix} {f.title()}") for f in frames]


def with_timeframes(df: DataFrame, name: str, column: str, frames=FRAMES, is_date: bool = False) -> DataFrame:
    """Add the time-frame columns of ``column`` to a DataFrame."""
    return df.select("*", *[d.expr.alias(d.name) for d in timeframes(name, F.col(column), frames, is_date)])


def yesno(name: str, predicate: Column, label: str | None = None) -> Dimension:
    """A yes/no segment: the predicate, NULL counting as no."""
    return Dimension(name, F.coalesce(predicate, F.lit(False)), label)


def _order(view_cols: list[str], order_by) -> list[Column]:
    out = []
    for item in order_by:
        name, direction = (item, "asc") if isinstance(item, str) else item
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def query(
    view: View,
    dimensions=(),
    measures=(),
    where: Column | str | None = None,
    having: Column | str | None = None,
    order_by=(),
    limit: int | None = None,
) -> DataFrame:
    """Evaluate measures grouped by dimensions of a view.

    ``where`` filters rows and may use any of the view's dimensions by name;
    ``having`` filters groups by measure or dimension names; ``order_by``
    holds names or ``(name, 'asc'|'desc')`` pairs, NULLs last.
    """
    dim_objs = [view.dimension(d) for d in dimensions]
    meas_objs = [view.measure(m) for m in measures]
    df = view.table
    keys = [d.expr.alias(d.name) for d in dim_objs]
    if where is not None:
        # expose every dimension by name to the filter; Catalyst prunes the unused ones
        extra = [d.expr.alias(d.name) for d in view.dimensions.values() if d.name not in df.columns]
        df = df.select("*", *extra).where(F.expr(where) if isinstance(where, str) else where)
        keys = [F.col(d.name) for d in dim_objs]
    if meas_objs:
        aggs = [m.aggregate().alias(m.name) for m in meas_objs]
        out = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    else:
        out = df.select(*keys).distinct()
    if having is not None:
        out = out.where(F.expr(having) if isinstance(having, str) else having)
    if order_by:
        out = out.orderBy(*_order(out.columns, order_by))
    if limit is not None:
        out = out.limit(limit)
    return out


def drill(view: View, measure: str, cell: dict) -> DataFrame:
    """The distinct drill-field rows behind one cell of a measure (NULL-safe match)."""
    m = view.measure(measure)
    if not m.drill_fields:
        raise ValueError(f"measure {measure!r} declares no drill fields")
    df = view.table
    cond = F.lit(True)
    for name, value in cell.items():
        expr = view.dimension(name).expr
        cond = cond & expr.eqNullSafe(F.lit(value))
    fields = [view.dimension(f).expr.alias(f) for f in m.drill_fields]
    return df.where(cond).select(*fields).distinct()


def usd_text(c: Column) -> Column:
    """``$1,234.50`` (``-$3.00`` for negatives); rounded half-up to cents, once."""
    r = F.round(c, 2)
    body = F.format_number(F.abs(r), 2)
    return F.when(c.isNull(), F.lit(None)).when(r < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


def format_report(result: DataFrame, view: View) -> DataFrame:
    """Render a query result for export: dollar fields as text, labels applied, hidden fields left out."""
    fields = {**view.dimensions, **view.measures}
    cols = []
    for name in result.columns:
        f = fields.get(name)
        if f is not None and getattr(f, "hidden", False):
            continue
        c = F.col(name)
        if f is not None and f.fmt == "usd":
            c = usd_text(c)
        cols.append(c.alias(f.label if f is not None and f.label else name))
    return result.select(*cols)


def join_related(
    fact: DataFrame, relationships: dict[str, tuple[DataFrame, str, str]], used: list[str], salts: dict[str, dict] | None = None
) -> DataFrame:
    """Left-join only the dimensions whose attributes a query uses.

    ``relationships`` maps a dimension name to ``(table, fact key, dimension
    key)``; ``used`` lists qualified attributes ``dimension.column``. The
    attribute becomes column ``dimension_column``. Repeated dimension keys
    multiply fact rows, as a left join does. Large fact keys spread over join
    partitions; ``salts`` gives them by fact key where they are known, and others
    are counted, which computes the fact once more.
    """
    salts = salts or {}
    out = fact
    by_dim: dict[str, list[str]] = {}
    for q in used:
        d, c = q.split(".", 1)
        by_dim.setdefault(d, []).append(c)
    for d, cols in by_dim.items():
        table, fk, pk = relationships[d]
        right = table.select(F.col(pk).alias(f"__{d}_key"), *[F.col(c).alias(f"{d}_{c}") for c in cols])
        out = salted_join(out, right, fk, f"__{d}_key", salts[fk] if fk in salts else key_salts(fact, fk)).drop(f"__{d}_key")
    return out
