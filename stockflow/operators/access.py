"""Users, roles and permissions: reports, checks and guarded batch changes.

Role and permission tables are tiny next to users and the ledger, so per-role
results are computed first (one row per role) and then joined onto users or
actions; users and movements are never grouped for these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import ci_ai


def role_permission_lists(roles: DataFrame, grants: DataFrame, permissions: DataFrame
                          ) -> DataFrame:
    """Per role with at least one grant: its name and its permission names, in id order."""
    named = grants.join(permissions.select("permission_id", "permission_name"), "permission_id")
    lists = (named.groupBy("role_id")
             .agg(F.array_sort(F.collect_list(F.struct("permission_id", "permission_name")))
                  .alias("_p"))
             .select("role_id", F.array_join(F.col("_p.permission_name"), ", ")
                     .alias("permissions")))
    return roles.select("role_id", "role_name").join(lists, "role_id")


def user_permissions(users: DataFrame, roles: DataFrame, grants: DataFrame,
                     permissions: DataFrame) -> DataFrame:
    """Every user whose role reaches a permission, with all its permission names.

    Flags are ignored; users with no, unknown or grant-less roles are absent.
    """
    per_role = role_permission_lists(roles, grants, permissions)
    return (users.select("user_id", "usermail", F.col("user_roleid").alias("role_id"))
            .join(per_role, "role_id")
            .select("user_id", "usermail", "role_name", "permissions"))


def live_rows(df: DataFrame, active_col: str | None = "is_active",
              deleted_col: str | None = "is_deleted") -> DataFrame:
    """Rows that are active and not soft-deleted; a NULL flag counts as its default."""
    cond = F.lit(True)
    if active_col:
        cond = cond & F.coalesce(F.col(active_col), F.lit(True))
    if deleted_col:
        cond = cond & ~F.coalesce(F.col(deleted_col), F.lit(False))
    return df.filter(cond)


def active_users(users: DataFrame) -> DataFrame:
    return live_rows(users).select("user_id", "usermail", "user_roleid")


def users_without_permissions(users: DataFrame, roles: DataFrame, grants: DataFrame
                              ) -> DataFrame:
    """Users who can do nothing: no role, an unknown role, or a role without grants."""
    known = roles.select(F.col("role_id").alias("user_roleid"), F.lit(True).alias("_known")
                         ).dropDuplicates(["user_roleid"])
    granted = grants.select(F.col("role_id").alias("user_roleid")).distinct().withColumn(
        "_granted", F.lit(True))
    reason = (F.when(F.col("user_roleid").isNull(), "no_role")
              .when(F.col("_known").isNull(), "unknown_role")
              .when(F.col("_granted").isNull(), "no_grant"))
    return (users.select("user_id", "user_roleid")
            .join(known, "user_roleid", "left").join(granted, "user_roleid", "left")
            .select("user_id", "user_roleid", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def permission_holders(users: DataFrame, grants: DataFrame, permissions: DataFrame,
                       permission_name: str) -> DataFrame:
    """User ids whose role grants the named permission (exact name)."""
    perm = permissions.filter(F.col("permission_name") == permission_name).select("permission_id")
    roles = grants.join(perm, "permission_id", "left_semi").select(
        F.col("role_id").alias("user_roleid")).distinct()
    return users.join(roles, "user_roleid", "left_semi").select("user_id").distinct()


def unauthorized_actions(movements: DataFrame, transfers: DataFrame, users: DataFrame,
                         grants: DataFrame, permissions: DataFrame,
                         movement_permission: str = "ledger_post",
                         transfer_permission: str = "transfer_run") -> DataFrame:
    """Movements and transfers whose creator does not hold the permission the action needs.

    The holder sets are per user and small; the anti joins never group the ledger,
    and a creator behind many actions is handled by the planner's skew split.
    """
    mov_ok = permission_holders(users, grants, permissions, movement_permission)
    tr_ok = permission_holders(users, grants, permissions, transfer_permission)
    mov = (movements.select("movement_id", "created_by")
           .join(mov_ok.withColumnRenamed("user_id", "created_by"), "created_by", "left_anti")
           .select(F.lit("movement").alias("action"), F.col("movement_id").alias("action_id"),
                   "created_by"))
    tr = (transfers.select("transfer_id", "created_by")
          .join(tr_ok.withColumnRenamed("user_id", "created_by"), "created_by", "left_anti")
          .select(F.lit("transfer").alias("action"), F.col("transfer_id").alias("action_id"),
                  "created_by"))
    # Copies are equal, so only the few actions found need de-duplication.
    return mov.unionByName(tr).dropDuplicates(["action", "action_id"])


def purge_deleted_roles(roles: DataFrame, users: DataFrame, grants: DataFrame
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete roles flagged deleted unless a user still holds them; cascade their grants.

    Returns (outcomes, remaining roles, remaining grants).
    """
    doomed = roles.filter(F.coalesce(F.col("is_delete"), F.lit(False))).select("role_id").distinct()
    held = users.select(F.col("user_roleid").alias("role_id")).filter(
        F.col("role_id").isNotNull()).distinct()
    grant_counts = grants.groupBy("role_id").agg(F.count("*").alias("_grants"))
    outcomes = (doomed.join(held.withColumn("_held", F.lit(True)), "role_id", "left")
                .join(grant_counts, "role_id", "left")
                .select("role_id",
                        F.when(F.col("_held"), "blocked").otherwise("deleted").alias("outcome"),
                        F.when(F.col("_held"), F.lit(0).cast("bigint"))
                        .otherwise(F.coalesce("_grants", F.lit(0).cast("bigint")))
                        .alias("grants_removed")))
    deleted = outcomes.filter(F.col("outcome") == "deleted").select("role_id")
    return (outcomes, roles.join(deleted, "role_id", "left_anti"),
            grants.join(deleted, "role_id", "left_anti"))


def register_users(batch: DataFrame, roles: DataFrame) -> DataFrame:
    """Verdict per user of a batch inserted in user_id order into an empty table.

    Reasons, first failing: not_null, too_long, password_too_short, foreign_key,
    unique (mail equal, ignoring case and accents, to an accepted row with a lower
    id). Refused rows claim no mail, so a mail goes to the lowest id among rows
    passing the earlier rules: one aggregation and one join, no per-row replay.
    """
    required = ["user_id", "usermail", "userpassword", "user_fullname", "user_phone",
                "user_roleid"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    too_long = ((F.char_length("usermail") > 255) | (F.char_length("userpassword") > 255)
                | (F.char_length("user_fullname") > 100) | (F.char_length("user_phone") > 15))
    known = roles.select(F.col("role_id").alias("user_roleid")).distinct().withColumn(
        "_role", F.lit(True))
    df = batch.join(known, "user_roleid", "left")
    early = (F.when(any_null, "not_null").when(too_long, "too_long")
             .when(F.char_length("userpassword") < 8, "password_too_short")
             .when(F.col("_role").isNull(), "foreign_key"))
    df = df.select("user_id", ci_ai("usermail").alias("_mail"), early.alias("_early"))
    winners = (df.filter(F.col("_early").isNull()).groupBy("_mail")
               .agg(F.min("user_id").alias("_winner")))
    out = df.join(winners, "_mail", "left")
    reason = F.coalesce(F.col("_early"),
                        F.when(F.col("user_id") != F.col("_winner"), F.lit("unique")))
    return out.select("user_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def actions_by_inactive_users(movements: DataFrame, transfers: DataFrame, users: DataFrame
                              ) -> DataFrame:
    """Movements and transfers whose creator is inactive or soft-deleted (flag defaults apply).

    The set of such users is small and per user; the actions are joined to it, and only
    those found are de-duplicated by id.
    """
    flagged = users.select(
        F.col("user_id").alias("created_by"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.coalesce(F.col("is_deleted"), F.lit(False)).alias("is_deleted")).filter(
        ~F.col("is_active") | F.col("is_deleted"))
    mov = (movements.select(F.lit("movement").alias("action"),
                            F.col("movement_id").alias("action_id"), "created_by"))
    tr = (transfers.select(F.lit("transfer").alias("action"),
                           F.col("transfer_id").alias("action_id"), "created_by"))
    return (mov.unionByName(tr).join(flagged, "created_by")
            .dropDuplicates(["action", "action_id"])
            .select("action", "action_id", "created_by", "is_active", "is_deleted"))


def users_losing_permission(users: DataFrame, grants: DataFrame, permission_id: int) -> DataFrame:
    """Users whose role grants a permission, with the number of grants their role has besides."""
    left = grants.groupBy(F.col("role_id").alias("user_roleid")).agg(
        F.count_if(F.col("permission_id") == permission_id).alias("_held"),
        F.count_if(F.col("permission_id") != permission_id).alias("permissions_left"))
    return users.join(left.filter(F.col("_held") > 0), "user_roleid").select(
        "user_id", F.col("user_roleid").alias("role_id"), "permissions_left")
