"""Jobs that load tables and check their declared rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import access, integrity
from stockflow.plans.common import Tables, job_dir, store, store_many
from stockflow.schemas import TABLES
from stockflow.sources.tables import check_every_file, load_table, write_table

ALL_TABLES = list(TABLES)


def load_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every table under its declared schema and store a typed copy of each.

    Loading fails when a file lacks a declared column or stores an incompatible
    type. Returns one row per table with the number of rows read (repeats
    included), counted from the stored copies' Parquet footers.
    """
    out = job_dir(spark, "load_tables", source_dir, out_dir)
    counts = []
    for name in ALL_TABLES:
        check_every_file(spark, source_dir, name)
        df = load_table(spark, source_dir, name)
        write_table(df, f"{out}/{name}")
        copy = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        counts.append(copy.groupBy().agg(F.count("*").alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def _checked(spark: SparkSession, source_dir: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    return Tables(spark, source_dir).subset(names)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.not_null_violations(_checked(spark, source_dir))


def check_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.length_violations(_checked(spark, source_dir))


def check_enum(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.enum_violations(_checked(spark, source_dir,
                                              ["stock_movements", "stock_transfers"]))


def check_predicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.predicate_violations(
        _checked(spark, source_dir, ["stock_movements", "stock_transfers", "users"]))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.primary_key_violations(_checked(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.unique_violations(
        _checked(spark, source_dir, ["products", "categories", "staff_roles", "permissions",
                                     "users"]))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.foreign_key_violations(_checked(spark, source_dir))


def check_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.json_violations(_checked(spark, source_dir, ["audit_log"]))


def integrity_report(spark: SparkSession, source_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Nightly report: every broken rule of every table in one violations table.

    Writes the violations and a count per table and rule; returns the violations.
    """
    out = job_dir(spark, "integrity_report", source_dir, out_dir)
    violations = store(integrity.integrity_violations(_checked(spark, source_dir)),
                       f"{out}/violations")
    store(integrity.violation_counts(violations), f"{out}/counts")
    return violations


def register_users(spark: SparkSession, source_dir: str, out_dir: str | None = None
                   ) -> DataFrame:
    """Insert the users table as a batch: accept or refuse each row, with the reason.

    Writes the accepted users and the refused rows (id and reason) to a
    quarantine; passwords never leave the users table.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "register_users", source_dir, out_dir)
    verdicts = store(access.register_users(t["users"], t["staff_roles"]), f"{out}/verdicts")
    store_many([
        (t["users"].join(verdicts.filter(F.col("accepted")).select("user_id"), "user_id",
                         "left_semi"), f"{out}/users"),
        (verdicts.filter(~F.col("accepted")).select("user_id", "reason"), f"{out}/quarantine")])
    return verdicts


# --- reference SQL (DuckDB), spelled out from the declared specs ----------------------------

def _sql_key(spec, alias: str = "") -> str:
    parts = [f"coalesce(CAST({alias}{k} AS VARCHAR), '')" for k in spec.key]
    return f"concat_ws('|', {', '.join(parts)})"


def _sql_rows(spec, rule: str, column: str, where: str, alias: str = "") -> str:
    return (f"SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"{_sql_key(spec, alias)} AS row_key FROM {spec.name} {alias.rstrip('.')} "
            f"WHERE {where}")


def _union(parts: list[str]) -> str:
    return "\nUNION\n".join(parts)


def _not_null_sql() -> str:
    return _union([_sql_rows(s, "not_null", c, f"{c} IS NULL")
                   for s in TABLES.values() for c in s.required])


def _lengths_sql() -> str:
    parts = []
    for s in TABLES.values():
        parts += [_sql_rows(s, "too_long", c, f"length({c}) > {n}") for c, n in s.max_chars.items()]
        parts += [_sql_rows(s, "too_long", c, f"strlen({c}) > 65535") for c in s.text_columns]
    return _union(parts)


def _enum_sql() -> str:
    parts = []
    for s in TABLES.values():
        for c, values in s.enums.items():
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(_sql_rows(s, "enum", c, f"{c} IS NOT NULL AND "
                                                 f"lower(strip_accents({c})) NOT IN ({listed})"))
    return _union(parts)


def _predicates_sql() -> str:
    parts = []
    for s in TABLES.values():
        parts += [_sql_rows(s, "check", c, f"{c} <= 0") for c in s.positive]
        parts += [_sql_rows(s, "check", c, f"length({c}) < {n}") for c, n in s.min_chars.items()]
    return _union(parts)


def _primary_key_sql() -> str:
    parts = []
    for s in TABLES.values():
        cols = ", ".join(s.key)
        any_null = " OR ".join(f"{k} IS NULL" for k in s.key)
        all_set = " AND ".join(f"{k} IS NOT NULL" for k in s.key)
        parts.append(
            f"SELECT '{s.name}' AS table_name, 'primary_key' AS rule, '{','.join(s.key)}' AS "
            f"column_name, {_sql_key(s)} AS row_key FROM (SELECT {cols} FROM {s.name} "
            f"WHERE {all_set} GROUP BY {cols} HAVING COUNT(*) > 1 UNION ALL "
            f"SELECT {cols} FROM {s.name} WHERE {any_null})")
    return _union(parts)


def _unique_sql() -> str:
    parts = []
    for s in TABLES.values():
        (k,) = s.key if s.unique else ("",)
        for c in s.unique:
            parts.append(_sql_rows(
                s, "unique", c,
                f"a.{c} IS NOT NULL AND EXISTS (SELECT 1 FROM {s.name} b WHERE b.{c} IS NOT NULL "
                f"AND lower(strip_accents(b.{c})) = lower(strip_accents(a.{c})) AND b.{k} < a.{k})",
                alias="a."))
    return _union(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for s in TABLES.values():
        for fk in s.foreign_keys:
            parts.append(_sql_rows(
                s, "foreign_key", fk.column,
                f"{fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM "
                f"{fk.parent} WHERE {fk.parent_column} IS NOT NULL)"))
    return _union(parts)


def _json_sql() -> str:
    return _union([_sql_rows(s, "json", c, f"{c} IS NOT NULL AND NOT json_valid({c})")
                   for s in TABLES.values() for c in s.json_columns])


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_LENGTHS_SQL = _lengths_sql()
CHECK_ENUM_SQL = _enum_sql()
CHECK_PREDICATES_SQL = _predicates_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
CHECK_JSON_SQL = _json_sql()
INTEGRITY_REPORT_SQL = _union([CHECK_NOT_NULL_SQL, CHECK_LENGTHS_SQL, CHECK_ENUM_SQL,
                               CHECK_PREDICATES_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_UNIQUE_SQL,
                               CHECK_FOREIGN_KEYS_SQL, CHECK_JSON_SQL])

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS rows FROM {name}" for name in TABLES)

REGISTER_USERS_SQL = """WITH early AS (
  SELECT user_id, lower(strip_accents(usermail)) AS mail,
         CASE WHEN user_id IS NULL OR usermail IS NULL OR userpassword IS NULL
                   OR user_fullname IS NULL OR user_phone IS NULL OR user_roleid IS NULL
              THEN 'not_null'
              WHEN length(usermail) > 255 OR length(userpassword) > 255
                   OR length(user_fullname) > 100 OR length(user_phone) > 15 THEN 'too_long'
              WHEN length(userpassword) < 8 THEN 'password_too_short'
              WHEN user_roleid NOT IN (SELECT role_id FROM staff_roles) THEN 'foreign_key'
         END AS reason
  FROM users
), winners AS (
  SELECT mail, min(user_id) AS winner FROM early WHERE reason IS NULL GROUP BY mail)
SELECT e.user_id,
       coalesce(e.reason, CASE WHEN e.user_id <> w.winner THEN 'unique' END) IS NULL AS accepted,
       coalesce(e.reason, CASE WHEN e.user_id <> w.winner THEN 'unique' END) AS reason
FROM early e LEFT JOIN winners w USING (mail)"""
