"""Portal requests that the role rules should have refused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.rules import Rules

STATEMENT_KINDS = ("weekly_statements", "weekly_detail", "weekly_deductions", "monthly_statements", "monthly_deductions")
ADMIN_KINDS = ("employee_search", "impersonate")
SESSION_KINDS = ("impersonate", "logout")


def with_session(requests: DataFrame) -> DataFrame:
    """Add ``_session``: the actor's latest earlier impersonation or logout, null if none.

    An actor's requests are ordered within each day, and each day starts with what the earlier days
    ended on. So one task holds a day of a busy actor, not their whole history.
    """
    session = F.when(F.col("kind").isin(*SESSION_KINDS), F.struct("requested_at", "request_id", "kind", "employee_id"))
    rows = requests.withColumn("_who", F.lower("actor")).withColumn("_day", F.to_date("requested_at"))
    earlier_days = Window.partitionBy("_who").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("_who", "_day").agg(F.max(session).alias("_last")).select(
        "_who", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_carried")
    )
    same_day = Window.partitionBy("_who", "_day").orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(days, ["_who", "_day"]).withColumn(
        "_session", F.coalesce(F.last(session, ignorenulls=True).over(same_day), F.col("_carried"))
    )


def portal_access_breaches(requests: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Requests that break a role rule, with the first rule broken.

    ``unknown_actor``: nobody has that username. ``not_admin``: a search or impersonation by someone
    who isn't an administrator. ``other_employee``: a statement of another employee.
    ``not_impersonating``: an administrator's look at a statement of someone they weren't
    impersonating. Usernames match ignoring case.
    """
    named = accounts.where(F.col("username").isNotNull()).withColumn("_who", F.lower("username"))
    actors = named.groupBy("_who").agg(F.coalesce(F.max(F.col("role") == rules.admin_role), F.lit(False)).alias("_is_admin"))
    own = named.where(F.col("employee_id").isNotNull()).select("_who", "employee_id", F.lit(True).alias("_is_own")).distinct()
    impersonated = F.coalesce(
        (F.col("_session.kind") == "impersonate") & (F.col("_session.employee_id") == F.col("employee_id")), F.lit(False)
    )
    kind = F.col("kind")
    statement = kind.isin(*STATEMENT_KINDS) & F.col("_is_own").isNull()
    breach = (
        F.when(F.col("_is_admin").isNull(), "unknown_actor")
        .when(kind.isin(*ADMIN_KINDS) & ~F.col("_is_admin"), "not_admin")
        .when(statement & ~F.col("_is_admin"), "other_employee")
        .when(statement & ~impersonated, "not_impersonating")
    )
    return (
        with_session(requests)
        .join(actors, "_who", "left")
        .join(own, ["_who", "employee_id"], "left")
        .select("request_id", "requested_at", "kind", "actor", "employee_id", breach.alias("breach"))
        .where(F.col("breach").isNotNull())
    )
