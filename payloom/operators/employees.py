"""Employees: hires, terminations, accounts and administrator edits.

Employees are keyed by ``employee_id``, the identity document given at hire,
which never changes afterwards. ``hired_on`` is the feed date of the accepted
hire and decides existence; ``hire_date`` is the declared start, used for
display and as the start of the mandatory deduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.dates import at_midnight, is_blank, parse_date
from payloom.functions.frames import keep_first
from payloom.functions.text import name_key
from payloom.rules import CODE_DUPLICATE_OR_POSITION, CODE_INVALID, CODE_OK, Rules
from payloom.sources.catalog import Catalog

EDITABLE = ["name", "document_type", "document", "bank_account", "position"]

EMPLOYEE_COLUMNS = [
    "employee_id",
    "name",
    "position",
    "hourly_rate",
    "bank_account",
    "username",
    "hired_on",
    "hire_date",
    "document_type",
]


def hire_candidates(hire_survivors: DataFrame, catalog: Catalog) -> DataFrame:
    """Surviving hires with their catalog position and validity flags."""
    return (
        hire_survivors.withColumn("position_key", name_key(F.col("position")))
        .join(catalog.position_by_key, "position_key", "left")
        .withColumn("declared_date", parse_date(F.col("hire_date")))
        .withColumn("position_ok", F.col("catalog_position").isNotNull())
        .withColumn("date_ok", is_blank(F.col("hire_date")) | F.col("declared_date").isNotNull())
        .drop("position_key")
    )


def accepted_hires(candidates: DataFrame, rules: Rules) -> DataFrame:
    """The first valid hire per document, in (op_date, feed_file, pos) order.

    A hire with an unknown position or a malformed hire date is rejected and
    does not block a later one; once a document is accepted, every later hire
    of it is rejected, even after a termination.
    """
    valid = candidates.where(F.col("position_ok") & F.col("date_ok"))
    first = keep_first(
        valid,
        ["document"],
        ["op_date", "feed_file", "pos"],
        ["name", "catalog_position", "hourly_rate", "bank_account", "declared_date", "username", "password_digest"],
    )
    return first.select(
        F.col("document").alias("employee_id"),
        "name",
        F.col("catalog_position").alias("position"),
        "hourly_rate",
        "bank_account",
        "username",
        F.col("op_date").alias("hired_on"),
        F.coalesce(F.col("declared_date"), F.col("op_date")).alias("hire_date"),
        F.lit(rules.hire_document_type).alias("document_type"),
        "password_digest",
        "feed_file",
        "pos",
    )


def hire_codes(candidates: DataFrame, accepted: DataFrame) -> DataFrame:
    """Result code of every surviving hire: 0, 50004 or 50008."""
    winner = accepted.select(
        F.col("employee_id").alias("document"),
        F.struct(F.col("hired_on"), F.col("feed_file"), F.col("pos")).alias("_winner"),
    )
    this = F.struct(F.col("op_date"), F.col("feed_file"), F.col("pos"))
    code = (
        F.when(~F.col("position_ok"), F.lit(CODE_DUPLICATE_OR_POSITION))
        .when(F.col("_winner").isNotNull() & (F.col("_winner") < this), F.lit(CODE_DUPLICATE_OR_POSITION))
        .when(~F.col("date_ok"), F.lit(CODE_INVALID))
        .otherwise(F.lit(CODE_OK))
    )
    reason = (
        F.when(~F.col("position_ok"), F.lit("unknown position"))
        .when(F.col("_winner").isNotNull() & (F.col("_winner") < this), F.lit("document already on file"))
        .when(~F.col("date_ok"), F.lit("unreadable hire date"))
        .otherwise(F.lit("hired"))
    )
    return candidates.join(winner, "document", "left").select(
        "feed_file", "op_date", "pos", "document", code.alias("code"), reason.alias("reason")
    )


def terminate_employees(employees: DataFrame, termination_survivors: DataFrame) -> DataFrame:
    """Soft delete: the first surviving termination on or after the hire."""
    ends = (
        termination_survivors.select(F.col("document").alias("employee_id"), "op_date")
        .join(employees.select("employee_id", "hired_on"), "employee_id")
        .where(F.col("op_date") >= F.col("hired_on"))
        .groupBy("employee_id")
        .agg(F.min("op_date").alias("terminated_on"))
    )
    return employees.join(ends, "employee_id", "left")


def employee_accounts(employees: DataFrame, catalog: Catalog, rules: Rules) -> DataFrame:
    """Catalog administrator accounts plus one employee account per hire."""
    admins = catalog.accounts.select(
        "username", "credential_digest", F.col("role").cast("int").alias("role"), F.lit(None).cast("string").alias("employee_id")
    )
    staff = employees.select(
        "username",
        F.col("password_digest").alias("credential_digest"),
        F.lit(rules.employee_role).alias("role"),
        "employee_id",
    )
    return admins.unionByName(staff)


def hire_record(employees: DataFrame) -> Column:
    """The five editable fields as recorded at hire."""
    return F.struct(
        F.col("name").alias("name"),
        F.col("document_type").alias("document_type"),
        F.col("employee_id").alias("document"),
        F.col("bank_account").alias("bank_account"),
        F.col("position").alias("position"),
    )


def known_edits(employees: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits of accepted employees; edits of unknown ids are ignored."""
    return edits.join(employees.select("employee_id"), "employee_id", "left_semi")


def apply_employee_edits(employees: DataFrame, edits: DataFrame) -> DataFrame:
    """Current editable record per employee: the latest edit wins.

    The latest edit is the greatest ``(edited_at, edit_id)``; its values are
    taken as given, nulls included. Pay is never repriced by an edit.
    """
    latest = edits.groupBy("employee_id").agg(
        F.max(F.struct("edited_at", "edit_id", *EDITABLE)).alias("_latest")
    )
    joined = employees.join(latest, "employee_id", "left")
    has_edit = F.col("_latest").isNotNull()
    hired = {
        "name": F.col("name"),
        "document_type": F.col("document_type"),
        "document": F.col("employee_id"),
        "bank_account": F.col("bank_account"),
        "position": F.col("position"),
    }
    return joined.select(
        "employee_id",
        *[F.when(has_edit, F.col(f"_latest.{c}")).otherwise(hired[c]).alias(c) for c in EDITABLE],
    )


def employee_record_history(employees: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each employee's editable record with its validity.

    Version 0 holds the hire values from ``hired_on`` at midnight; each edit,
    in ``(edited_at, edit_id)`` order, opens the next version.
    """
    base = employees.select(
        "employee_id",
        F.lit(0).alias("version"),
        at_midnight(F.col("hired_on")).alias("valid_from"),
        F.lit(None).cast("bigint").alias("edit_id"),
        F.col("name"),
        F.col("document_type"),
        F.col("employee_id").alias("document"),
        F.col("bank_account"),
        F.col("position"),
    )
    by_employee = Window.partitionBy("employee_id").orderBy("edited_at", "edit_id")
    versions = edits.select(
        "employee_id",
        F.row_number().over(by_employee).alias("version"),
        F.col("edited_at").alias("valid_from"),
        "edit_id",
        *EDITABLE,
    )
    history = base.unionByName(versions)
    following = Window.partitionBy("employee_id").orderBy("version")
    return history.select(
        "employee_id",
        F.col("version").cast("int").alias("version"),
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        *EDITABLE,
    )
