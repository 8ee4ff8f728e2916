"""Jobs over the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import audit
from stockflow.plans.common import Tables, job_dir, store


def record_product_changes(spark: SparkSession, source_dir: str, before: DataFrame,
                           after: DataFrame, user_id: int = 1,
                           now: str = "2026-07-01 00:00:00", out_dir: str | None = None
                           ) -> DataFrame:
    """Audit entries for a change of the product table, appended with new audit ids.

    New ids continue above the current maximum of the stored audit log; the
    entries are written and returned without their ids.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "audit_changes", source_dir, out_dir)
    entries = audit.audit_changes(before, after, user_id, F.lit(now).cast("timestamp_ntz"))
    top = t["audit_log"].agg(F.max("audit_id")).first()[0] or 0
    numbered = audit.assign_ids(entries, "record_id", int(top), "audit_id")
    written = store(numbered.select("audit_id", "user_id", "action_type", "table_name",
                                    "record_id", "action_timestamp", "old_values", "new_values"),
                    f"{out}/new_entries")
    return written.select("record_id", "table_name", "action_type", "user_id",
                          "action_timestamp", "old_values", "new_values")


def audit_field_diffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_field_diffs(Tables(spark, source_dir)["audit_log"])


def audit_as_of(spark: SparkSession, source_dir: str, table_name: str = "products",
                as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    return audit.audit_as_of(Tables(spark, source_dir)["audit_log"], table_name,
                             F.lit(as_of).cast("timestamp_ntz"))


def audit_activity_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_activity_by_user(Tables(spark, source_dir)["audit_log"])


# --- reference SQL (DuckDB) --------------------------------------------------------------

AUDIT_AS_OF_SQL = """WITH e AS (
  SELECT DISTINCT * FROM audit_log
  WHERE table_name = 'products' AND action_timestamp <= TIMESTAMP '2026-01-01 00:00:00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id
                               ORDER BY action_timestamp DESC, audit_id DESC) AS k
  FROM e)
SELECT record_id, audit_id, action_timestamp, new_values AS image
FROM ranked WHERE k = 1 AND upper(action_type) <> 'DELETE'"""

AUDIT_ACTIVITY_BY_USER_SQL = """SELECT CAST(action_timestamp AS DATE) AS day, user_id, table_name,
       upper(action_type) AS action, COUNT(*)::BIGINT AS entries
FROM (SELECT DISTINCT * FROM audit_log WHERE action_timestamp IS NOT NULL)
GROUP BY ALL"""
