"""Jobs over users, roles and permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import access
from stockflow.plans.common import Tables, job_dir, store, store_many


def user_permissions(spark: SparkSession, source_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Every user with a granted role, its name and all its permission names; stored as a table."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "user_permissions", source_dir, out_dir)
    report = access.user_permissions(t["users"], t["staff_roles"], t["role_permissions"],
                                     t["permissions"])
    return store(report, f"{out}/report")


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return access.active_users(Tables(spark, source_dir)["users"])


def users_without_permissions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return access.users_without_permissions(t["users"], t["staff_roles"], t["role_permissions"])


def unauthorized_actions(spark: SparkSession, source_dir: str,
                         movement_permission: str = "ledger_post",
                         transfer_permission: str = "transfer_run") -> DataFrame:
    t = Tables(spark, source_dir)
    return access.unauthorized_actions(t["stock_movements"], t["stock_transfers"], t["users"],
                                       t["role_permissions"], t["permissions"],
                                       movement_permission, transfer_permission)


def purge_deleted_roles(spark: SparkSession, source_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Delete roles flagged deleted unless still assigned; write the remaining roles and grants."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "purge_deleted_roles", source_dir, out_dir)
    outcomes, roles, grants = access.purge_deleted_roles(t["staff_roles"], t["users"],
                                                        t["role_permissions"])
    written, _, _ = store_many([(outcomes, f"{out}/outcomes"), (roles, f"{out}/staff_roles"),
                                (grants, f"{out}/role_permissions")])
    return written


# --- reference SQL (DuckDB) --------------------------------------------------------------

USER_PERMISSIONS_SQL = """WITH per_role AS (
  SELECT g.role_id, string_agg(p.permission_name, ', ' ORDER BY p.permission_id) AS permissions
  FROM role_permissions g JOIN permissions p USING (permission_id) GROUP BY g.role_id)
SELECT u.user_id, u.usermail, r.role_name, pr.permissions
FROM users u JOIN staff_roles r ON r.role_id = u.user_roleid
JOIN per_role pr ON pr.role_id = r.role_id"""

ACTIVE_USERS_SQL = """SELECT user_id, usermail, user_roleid FROM users
WHERE coalesce(is_active, true) AND NOT coalesce(is_deleted, false)"""

USERS_WITHOUT_PERMISSIONS_SQL = """SELECT * FROM (
  SELECT user_id, user_roleid,
         CASE WHEN user_roleid IS NULL THEN 'no_role'
              WHEN user_roleid NOT IN (SELECT role_id FROM staff_roles) THEN 'unknown_role'
              WHEN user_roleid NOT IN (SELECT role_id FROM role_permissions) THEN 'no_grant'
         END AS reason
  FROM users) WHERE reason IS NOT NULL"""

UNAUTHORIZED_ACTIONS_SQL = """WITH holders AS (
  SELECT DISTINCT u.user_id, p.permission_name FROM users u
  JOIN role_permissions g ON g.role_id = u.user_roleid
  JOIN permissions p USING (permission_id))
SELECT DISTINCT 'movement' AS action, movement_id AS action_id, created_by FROM stock_movements m
WHERE NOT EXISTS (SELECT 1 FROM holders h WHERE h.user_id = m.created_by
                  AND h.permission_name = 'ledger_post')
UNION ALL
SELECT DISTINCT 'transfer', transfer_id, created_by FROM stock_transfers t
WHERE NOT EXISTS (SELECT 1 FROM holders h WHERE h.user_id = t.created_by
                  AND h.permission_name = 'transfer_run')"""

PURGE_DELETED_ROLES_SQL = """SELECT r.role_id,
       CASE WHEN r.role_id IN (SELECT user_roleid FROM users WHERE user_roleid IS NOT NULL)
            THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN r.role_id IN (SELECT user_roleid FROM users WHERE user_roleid IS NOT NULL) THEN 0
            ELSE (SELECT COUNT(*) FROM role_permissions g WHERE g.role_id = r.role_id) END::BIGINT
         AS grants_removed
FROM (SELECT DISTINCT role_id FROM staff_roles WHERE is_delete) r"""


def actions_by_inactive_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements and transfers created by inactive or soft-deleted users."""
    t = Tables(spark, source_dir)
    return access.actions_by_inactive_users(t["stock_movements"], t["stock_transfers"],
                                            t["users"])


ACTIONS_BY_INACTIVE_USERS_SQL = """WITH flagged AS (
  SELECT user_id AS created_by, coalesce(is_active, true) AS is_active,
         coalesce(is_deleted, false) AS is_deleted
  FROM users WHERE NOT coalesce(is_active, true) OR coalesce(is_deleted, false))
SELECT a.action, a.action_id, a.created_by, f.is_active, f.is_deleted
FROM (SELECT DISTINCT 'movement' AS action, movement_id AS action_id, created_by
      FROM stock_movements
      UNION ALL
      SELECT DISTINCT 'transfer', transfer_id, created_by FROM stock_transfers) a
JOIN flagged f USING (created_by)"""


def delete_permission(spark: SparkSession, source_dir: str, permission_id: int = 7,
                      out_dir: str | None = None) -> DataFrame:
    """Delete a permission with its grants and return the users who lose it.

    The remaining permissions and grants are written as new tables.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "delete_permission", source_dir, out_dir)
    store_many([(t[name].filter(F.col("permission_id") != permission_id), f"{out}/{name}")
                for name in ("permissions", "role_permissions")])
    return access.users_losing_permission(t["users"], t["role_permissions"], permission_id)


DELETE_PERMISSION_SQL = """
SELECT u.user_id, u.user_roleid AS role_id,
       (SELECT count(*) FROM role_permissions r WHERE r.role_id = u.user_roleid AND r.permission_id <> 7) AS permissions_left
FROM users u WHERE u.user_roleid IN (SELECT role_id FROM role_permissions WHERE permission_id = 7)
"""
