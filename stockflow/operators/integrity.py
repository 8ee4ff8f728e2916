"""Integrity rules over the declared tables.

Every check returns ``violations(table_name, rule, column_name, row_key)``: one
row per broken rule, never the offending value. ``row_key`` is the row's key
values as decimal text joined by '|'. Row-local rules (not-null, length, value
list, check and JSON) are evaluated in a single scan per table: each row yields an
array of the rules it breaks, which is compacted and exploded, so only violating
rows reach the final de-duplicating shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.expressions import ci_ai, ci_ai_in, row_key
from stockflow.functions.json_text import NOT_JSON, json_kind, surely_json
from stockflow.schemas import TABLES, TEXT_MAX_BYTES, TableSpec

VIOLATIONS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("row_key", T.StringType(), False),
])

ROW_RULES = ("not_null", "too_long", "enum", "check", "json")


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], VIOLATIONS_SCHEMA)


def _union(frames: list[DataFrame], df: DataFrame) -> DataFrame:
    if not frames:
        return _empty(df)
    return reduce(DataFrame.unionByName, frames)


def row_rule_conditions(spec: TableSpec, rules: tuple[str, ...] = ROW_RULES
                        ) -> list[tuple[str, str, Column]]:
    """(rule, column, broken) triples of the row-local rules of a table."""
    out: list[tuple[str, str, Column]] = []
    if "not_null" in rules:
        out += [("not_null", c, F.col(c).isNull()) for c in spec.required]
    if "too_long" in rules:
        out += [("too_long", c, F.char_length(c) > n) for c, n in spec.max_chars.items()]
        out += [("too_long", c, F.octet_length(c) > TEXT_MAX_BYTES) for c in spec.text_columns]
    if "enum" in rules:
        out += [("enum", c, F.col(c).isNotNull() & ~ci_ai_in(c, vals))
                for c, vals in spec.enums.items()]
    if "check" in rules:
        out += [("check", c, F.col(c) <= 0) for c in spec.positive]
        out += [("check", c, F.char_length(c) < n) for c, n in spec.min_chars.items()]
    return out


def _broken_json(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Texts that are not well-formed JSON; only those that the built-in parser refuses reach Python."""
    doubtful = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.coalesce(surely_json(c), F.lit(False)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))) for c in spec.json_columns]))
    return (df.select(row_key(*spec.key).alias("row_key"), F.inline(doubtful)).filter(json_kind("text") == NOT_JSON)
            .select(F.lit(spec.name).alias("table_name"), F.lit("json").alias("rule"), "column_name", "row_key"))


def row_violations(df: DataFrame, spec: TableSpec, rules: tuple[str, ...] = ROW_RULES
                   ) -> DataFrame:
    """Row-local violations of one table; all but JSON rules in one pass over its rows."""
    json_rows = [_broken_json(df, spec)] if "json" in rules and spec.json_columns else []
    conds = row_rule_conditions(spec, rules)
    if not conds:
        return _union(json_rows, df)
    hits = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, broken in conds]))
    found = (df.select(row_key(*spec.key).alias("row_key"), F.explode(hits).alias("v"))
             .select(F.lit(spec.name).alias("table_name"), F.col("v.rule").alias("rule"),
                     F.col("v.column_name").alias("column_name"), "row_key"))
    return _union([found, *json_rows], df)


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by two or more rows, and rows with a NULL key part.

    Counting is a partial aggregation, so a key repeated many times costs one
    combined row per map task rather than a skewed shuffle.
    """
    key_cols = list(spec.key)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    repeated = (df.select(*key_cols).filter(~any_null).groupBy(*key_cols).count()
                .filter(F.col("count") > 1))
    nulls = df.select(*key_cols).filter(any_null)
    return (repeated.select(*key_cols).unionByName(nulls)
            .select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                    F.lit(",".join(key_cols)).alias("column_name"),
                    row_key(*key_cols).alias("row_key")))


def check_unique(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows repeating a unique value of a lower-keyed row, ignoring case and accents."""
    (k,) = spec.key
    frames = []
    for col in spec.unique:
        vals = df.select(F.col(k).alias("_k"), ci_ai(col).alias("_v")).filter(
            F.col("_v").isNotNull() & F.col("_k").isNotNull())
        winners = vals.groupBy("_v").agg(F.min("_k").alias("_k0"))
        frames.append(
            vals.join(winners, "_v").filter(F.col("_k") != F.col("_k0"))
            .select(F.lit(spec.name).alias("table_name"), F.lit("unique").alias("rule"),
                    F.lit(col).alias("column_name"), row_key("_k").alias("row_key")))
    return _union(frames, df)


def check_foreign_keys(tables: dict[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Non-null references with no parent row; self-references included."""
    df = tables[spec.name]
    frames = []
    for fk in spec.foreign_keys:
        parent = tables[fk.parent].select(F.col(fk.parent_column).alias("_pk")).filter(
            F.col("_pk").isNotNull())
        child = df.select(row_key(*spec.key).alias("row_key"), F.col(fk.column).alias("_fk"))
        frames.append(
            child.filter(F.col("_fk").isNotNull())
            .join(parent, F.col("_fk") == F.col("_pk"), "left_anti")
            .select(F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                    F.lit(fk.column).alias("column_name"), "row_key"))
    return _union(frames, df)


def _over_tables(tables: dict[str, DataFrame], build) -> DataFrame:
    any_df = next(iter(tables.values()))
    frames = [build(name, TABLES[name]) for name in tables if name in TABLES]
    return _union([f for f in frames if f is not None], any_df).distinct()


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: row_violations(tables[n], s, ("not_null",)))


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: row_violations(tables[n], s, ("too_long",)))


def enum_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: row_violations(tables[n], s, ("enum",))
                        if s.enums else None)


def predicate_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: row_violations(tables[n], s, ("check",))
                        if (s.positive or s.min_chars) else None)


def json_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: row_violations(tables[n], s, ("json",))
                        if s.json_columns else None)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: check_primary_key(tables[n], s))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: check_unique(tables[n], s) if s.unique else None)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _over_tables(tables, lambda n, s: check_foreign_keys(tables, s)
                        if s.foreign_keys else None)


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken rule over all tables, each judged on the input as given.

    Row-local rules share one scan per table; keys, uniqueness and references
    add one aggregation or anti join each.
    """
    def build(name: str, spec: TableSpec) -> DataFrame:
        df = tables[name]
        parts = [row_violations(df, spec), check_primary_key(df, spec)]
        if spec.unique:
            parts.append(check_unique(df, spec))
        if spec.foreign_keys:
            parts.append(check_foreign_keys(tables, spec))
        return reduce(DataFrame.unionByName, parts)

    return _over_tables(tables, build)


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violations per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count("*").alias("violations"))
