"""Measure rules: each rule type turns a table into one number.

All rules of a policy are measured in **one scan**: every rule contributes
named aggregate expressions, identical ones are shared (``count(*)`` once for
all rules), one ``agg`` computes them (per group when measuring partitions such
as daily loads), and each rule's value is a Column over those aggregates. The
result is unpivoted to one row per (group, rule) with ``inline``.

Built-in rule types:

* ``row_count``: rows, repeats counted;
* ``null_rate``: nulls / rows, 0.0 for no rows (NaN is not null);
* ``uniqueness``: non-null values minus distinct non-null values (exact);
* ``freshness``: minutes from the column's latest value to ``as_of``,
  +Infinity when it has none, negative when the value is ahead;
* ``schema``: missing + unexpected + type-mismatched columns against the
  expected canonical schema (computed from the schema alone, no scan).

User rule types are registered with :func:`register_rule_type`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions.canonical import canonical_type
from assayer.functions.columns import column_ref, has_column, resolve_type


class RuleConfigError(ValueError):
    """A rule is misconfigured (unknown type, missing column or schema)."""


@dataclass(frozen=True)
class RuleSpec:
    """One rule of a policy, as needed to measure it."""

    rule_name: str
    rule_type: str
    column_name: str | None = None
    expected_schema: dict[str, str] | None = None
    rule_ord: int = 0


@dataclass
class Measurable:
    """A table to measure: its DataFrame and how names resolve to columns.

    ``resolve(name, exact)`` returns the Column of a (possibly dotted) name;
    ``exact=True`` asks for a value whose equality is exact (for distinct
    counts). ``schema`` is the schema columns are checked against.
    """

    df: DataFrame
    schema: T.StructType
    resolve: Callable[[str, bool], Column]
    has: Callable[[str], bool]
    type_of: Callable[[str], T.DataType | None]


def table_measurable(df: DataFrame) -> Measurable:
    schema = df.schema

    def type_of(name: str) -> T.DataType | None:
        try:
            return resolve_type(schema, name)
        except KeyError:
            return None

    return Measurable(
        df=df,
        schema=schema,
        resolve=lambda name, exact=False: column_ref(schema, name),
        has=lambda name: has_column(schema, name),
        type_of=type_of,
    )


Aggregates = dict[str, Column]
ValueFn = Callable[[RuleSpec, Callable[[str], Column], Column | None, Measurable], Column]


@dataclass(frozen=True)
class RuleType:
    """A rule type: the aggregates it needs and how they combine to its value."""

    name: str
    needs_column: bool
    aggregates: Callable[[Measurable, RuleSpec], Aggregates]
    value: ValueFn
    needs_schema: bool = False
    doc: str = field(default="")


_RULE_TYPES: dict[str, RuleType] = {}


def register_rule_type(rule_type: RuleType) -> RuleType:
    """Register a rule type; a second type with the same name is an error."""
    if rule_type.name in _RULE_TYPES:
        raise ValueError(f"rule type {rule_type.name!r} is already registered")
    _RULE_TYPES[rule_type.name] = rule_type
    return rule_type


def rule_types() -> dict[str, RuleType]:
    return dict(_RULE_TYPES)


def _key(kind: str, name: str | None = None) -> str:
    return kind if name is None else f"{kind}:{name}"


# -- built-in rule types ------------------------------------------------------------


def _rows(m: Measurable, r: RuleSpec) -> Aggregates:
    return {_key("rows"): F.count(F.lit(1))}


register_rule_type(
    RuleType(
        "row_count",
        False,
        _rows,
        lambda r, a, as_of, m: a(_key("rows")).cast("double"),
    )
)


def _nulls(m: Measurable, r: RuleSpec) -> Aggregates:
    c = m.resolve(r.column_name, False)
    return {_key("rows"): F.count(F.lit(1)), _key("nulls", r.column_name): F.count_if(c.isNull())}


register_rule_type(
    RuleType(
        "null_rate",
        True,
        _nulls,
        lambda r, a, as_of, m: F.when(a(_key("rows")) == 0, F.lit(0.0)).otherwise(
            a(_key("nulls", r.column_name)).cast("double") / a(_key("rows")).cast("double")
        ),
    )
)


def _distinct(m: Measurable, r: RuleSpec) -> Aggregates:
    c = m.resolve(r.column_name, True)
    return {
        _key("nonnull", r.column_name): F.count(c),
        _key("distinct", r.column_name): F.count_distinct(c),
    }


register_rule_type(
    RuleType(
        "uniqueness",
        True,
        _distinct,
        lambda r, a, as_of, m: (
            a(_key("nonnull", r.column_name)) - a(_key("distinct", r.column_name))
        ).cast("double"),
    )
)


def minutes_between(latest: Column, as_of: Column) -> Column:
    """Minutes from ``latest`` to ``as_of``; +Infinity when ``latest`` is NULL."""
    minutes = (F.unix_micros(as_of.cast("timestamp")) - F.unix_micros(latest)).cast("double") / 6e7
    return F.coalesce(minutes, F.lit(float("inf")))


def _max(m: Measurable, r: RuleSpec) -> Aggregates:
    return {_key("max", r.column_name): F.max(m.resolve(r.column_name, False))}


def _freshness_value(r: RuleSpec, a, as_of: Column | None, m: Measurable) -> Column:
    if as_of is None:
        raise RuleConfigError(f"freshness rule {r.rule_name!r} needs an as_of time")
    return minutes_between(a(_key("max", r.column_name)), as_of)


register_rule_type(RuleType("freshness", True, _max, _freshness_value))


def schema_difference(
    actual: T.StructType, expected: dict[str, str]
) -> tuple[list[str], list[str], list[str]]:
    """(missing, unexpected, mismatched) column names, each sorted; names compare exactly."""
    have = {f.name: canonical_type(f.dataType) for f in actual.fields}
    missing = sorted(n for n in expected if n not in have)
    unexpected = sorted(n for n in have if n not in expected)
    mismatched = sorted(n for n in expected if n in have and have[n] != expected[n])
    return missing, unexpected, mismatched


def _schema_value(r: RuleSpec, a, as_of, m: Measurable) -> Column:
    missing, unexpected, mismatched = schema_difference(m.schema, r.expected_schema or {})
    return F.lit(float(len(missing) + len(unexpected) + len(mismatched)))


register_rule_type(RuleType("schema", False, lambda m, r: {}, _schema_value, needs_schema=True))


# -- measuring ------------------------------------------------------------------------


def aggregate(
    df: DataFrame, by: list[str], plain: list[Column], distinct: list[Column], single_scan: bool = True
) -> DataFrame:
    """One aggregation of ``plain`` aggregates plus exact distinct counts.

    ``single_scan=True`` computes everything in one pass over the data (with
    two or more distinct counts Spark expands every row once per distinct
    column before aggregating). ``single_scan=False`` gives each distinct
    count its own branch that reads only its column and joins the
    (group-sized) results on the group keys, all in one job; on columnar files
    that reads the same bytes without the row expansion and was about twice
    as fast for an 11-column profile.
    """
    if single_scan or len(distinct) <= 1:
        return df.groupBy(*by).agg(*(plain + distinct)) if (plain or distinct) else df.groupBy(*by).count()
    base = df.groupBy(*by).agg(*plain) if plain else df.select(*by).distinct()
    if not by:
        # single-row results: joined on a constant key, each side one row
        base = base.withColumn("_one", F.lit(1))
    for d in distinct:
        if by:
            keys = [f"_key{i}" for i in range(len(by))]
            part = df.groupBy(*[F.col(b).alias(k) for b, k in zip(by, keys)]).agg(d)
            cond = [F.col(b).eqNullSafe(F.col(k)) for b, k in zip(by, keys)]
            base = base.join(part, cond, "left").drop(*keys)
        else:
            part = df.agg(d).withColumn("_one", F.lit(1))
            base = base.join(F.broadcast(part), "_one")
    return base.drop("_one") if not by else base


def check_rule_specs(m: Measurable, rules: list[RuleSpec]) -> None:
    """Configuration errors stop the job before any data is read."""
    known = sorted(_RULE_TYPES)
    for r in rules:
        rt = _RULE_TYPES.get(r.rule_type)
        if rt is None:
            raise RuleConfigError(f"rule {r.rule_name!r}: unknown rule type {r.rule_type!r}; known: {known}")
        if rt.needs_column:
            if not r.column_name:
                raise RuleConfigError(f"rule {r.rule_name!r} of type {r.rule_type!r} needs a column")
            if not m.has(r.column_name):
                raise RuleConfigError(f"rule {r.rule_name!r}: column {r.column_name!r} not found")
        if rt.needs_schema and r.expected_schema is None:
            raise RuleConfigError(f"rule {r.rule_name!r} of type schema needs an expected_schema")
        if r.rule_type == "freshness":
            t = m.type_of(r.column_name)
            if t is not None and not isinstance(t, (T.TimestampType, T.TimestampNTZType)):
                raise RuleConfigError(
                    f"freshness rule {r.rule_name!r}: column {r.column_name!r} is {t.simpleString()}, not a timestamp"
                )


def measure(
    m: Measurable,
    rules: list[RuleSpec],
    by: list[str] | None = None,
    as_of: Column | Callable[[], Column] | None = None,
    extra: dict[str, Column] | None = None,
    single_scan: bool = True,
) -> DataFrame:
    """Measure all ``rules`` in one aggregation (per ``by`` group if given).

    Returns ``by`` columns + rule_name, rule_type, rule_ord, value. ``as_of``
    may refer to ``by`` columns (e.g. the end of each load day). ``extra``
    aggregates are computed in the same scan and repeated on every row.
    """
    check_rule_specs(m, rules)
    by = by or []
    aggs: dict[str, Column] = {}
    for r in rules:
        for k, expr in _RULE_TYPES[r.rule_type].aggregates(m, r).items():
            aggs.setdefault(k, expr)
    aliases = {k: f"_a{i}" for i, k in enumerate(aggs)}
    plain = [expr.alias(aliases[k]) for k, expr in aggs.items() if not k.startswith("distinct:")]
    plain += [expr.alias(name) for name, expr in (extra or {}).items()]
    distinct = [expr.alias(aliases[k]) for k, expr in aggs.items() if k.startswith("distinct:")]
    if not plain and not distinct:
        plain = [F.count(F.lit(1)).alias("_a_rows_only")]
    grouped = aggregate(m.df, by, plain, distinct, single_scan)

    def a(key: str) -> Column:
        return F.col(aliases[key])

    as_of_col = as_of() if callable(as_of) else as_of
    entries = [
        F.struct(
            F.lit(r.rule_name).alias("rule_name"),
            F.lit(r.rule_type).alias("rule_type"),
            F.lit(r.rule_ord).cast("int").alias("rule_ord"),
            _RULE_TYPES[r.rule_type].value(r, a, as_of_col, m).cast("double").alias("value"),
        )
        for r in rules
    ]
    keep = [F.col(b) for b in by] + [F.col(name) for name in (extra or {})]
    return grouped.select(*keep, F.inline(F.array(*entries)))


def specs_from_rows(rows) -> list[RuleSpec]:
    """RuleSpecs from collected policy rows (the policy is configuration, a handful of rows)."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        out.append(
            RuleSpec(
                rule_name=d["rule_name"],
                rule_type=d["rule_type"],
                column_name=d.get("column_name"),
                expected_schema=dict(d["expected_schema"]) if d.get("expected_schema") is not None else None,
                rule_ord=d.get("rule_ord") or 0,
            )
        )
    return out


def document_measurable(df: DataFrame, doc_col: str = "doc") -> Measurable:
    """A document table: table columns plus fields of the JSON document.

    ``df`` must already carry the parsed document (see
    :func:`assayer.sources.documents.parse_documents`). A name that is a table
    column means that column; any other (dotted) name is a path in the
    document, absent or JSON null reading as NULL.
    """
    from assayer.sources.documents import PARSED, document_column

    table_cols = [c for c in df.columns if c not in (PARSED, "_doc_bad")]
    schema = df.schema

    def type_of(name: str) -> T.DataType | None:
        if name in table_cols:
            return schema[name].dataType
        return None

    return Measurable(
        df=df,
        schema=T.StructType([schema[c] for c in table_cols]),
        resolve=lambda name, exact=False: document_column(table_cols, name, exact),
        has=lambda name: True,
        type_of=type_of,
    )
