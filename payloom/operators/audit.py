"""Outcomes of feed operations and the audit trail.

Every distinct feed operation gets exactly one outcome: accepted (0), rejected
with a code, or dropped (null code) when a first-wins survivor of the same
kind, day and document exists. Accepted operations become JSON audit events;
edits, sign-ins and portal requests add their own events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.dates import is_thursday, parse_date, text_iso_date, text_iso_instant
from payloom.functions.frames import keep_first, small
from payloom.functions.text import name_key
from payloom.operators.employees import EDITABLE, hire_codes, hire_record
from payloom.rules import (
    CODE_BAD_CREDENTIALS,
    CODE_INVALID,
    CODE_NOT_FOUND,
    CODE_OK,
    CODE_UNKNOWN_USER,
    EVENT_EDIT,
    EVENT_HIRE,
    EVENT_IMPERSONATION,
    EVENT_LOGIN_FAILED,
    EVENT_LOGIN_OK,
    EVENT_LOGOUT,
    EVENT_MONTHLY_VIEW,
    EVENT_PUNCH,
    EVENT_SEARCH,
    EVENT_SHIFT,
    EVENT_TERMINATION,
    EVENT_UNENROL,
    EVENT_ENROL,
    EVENT_WEEK_CLOSED,
    EVENT_WEEKLY_VIEW,
    KINDS,
)
from payloom.sources.catalog import Catalog

JSON_OPTIONS = {"ignoreNullFields": "false"}

EVENT_OF_KIND = {
    "hire": EVENT_HIRE,
    "termination": EVENT_TERMINATION,
    "enrol": EVENT_ENROL,
    "unenrol": EVENT_UNENROL,
    "shift": EVENT_SHIFT,
    "punch": EVENT_PUNCH,
}


def to_json(*fields: Column) -> Column:
    """A JSON object of the named fields, nulls written as null."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def first_admin(catalog: Catalog) -> str | None:
    """Username of the first administrator account, the actor of feed events.

    Read once from the fixed catalog document.
    """
    row = catalog.accounts.where(F.col("role") == 1).agg(F.min("username").alias("u")).first()
    return row["u"] if row else None


def _code(*rules: tuple[Column, int, str], default: tuple[int, str]) -> tuple[Column, Column]:
    """Ordered rules (condition, code, reason); the first that holds decides."""
    code = None
    reason = None
    for condition, value, text in rules:
        code = (F.when(condition, F.lit(value)) if code is None else code.when(condition, F.lit(value)))
        reason = (F.when(condition, F.lit(text)) if reason is None else reason.when(condition, F.lit(text)))
    return code.otherwise(F.lit(default[0])), reason.otherwise(F.lit(default[1]))


def _hired(survivors: DataFrame, employees: DataFrame) -> DataFrame:
    hires = employees.select(F.col("employee_id").alias("document"), F.col("hired_on").alias("_hired_on"))
    return survivors.join(hires, "document", "left").withColumn(
        "hired", F.coalesce(F.col("_hired_on") <= F.col("op_date"), F.lit(False))
    )


def resolved_survivors(plan) -> dict[str, DataFrame]:
    """Per kind: surviving operations with code, reason and audit payload.

    Columns: feed_file, op_date, pos, document, code, reason, payload.
    """
    catalog: Catalog = plan.catalog
    out: dict[str, DataFrame] = {}
    doc = F.col("document").alias("document")

    hires = plan.hire_candidates
    coded = hire_codes(hires, plan.accepted_hires).join(
        hires.select("feed_file", "op_date", "pos", "name", "catalog_position", "bank_account"),
        ["feed_file", "op_date", "pos"],
    )
    out["hire"] = coded.select(
        "feed_file", "op_date", "pos", "document", "code", "reason",
        to_json(F.col("name"), doc, F.col("catalog_position").alias("position"), F.col("bank_account")).alias("payload"),
    )

    terms = _hired(plan.survivors("termination"), plan.accepted_hires)
    code, reason = _code((~F.col("hired"), CODE_NOT_FOUND, "employee not hired by the feed date"), default=(CODE_OK, "terminated"))
    out["termination"] = terms.select("feed_file", "op_date", "pos", "document", code.alias("code"), reason.alias("reason"), to_json(doc).alias("payload"))

    enrols = plan.enrolments
    code, reason = _code(
        (~F.col("hired"), CODE_NOT_FOUND, "employee not hired by the feed date"),
        (~F.col("type_ok"), CODE_INVALID, "unknown deduction type"),
        (~F.col("amount_ok"), CODE_INVALID, "unreadable fixed amount"),
        default=(CODE_OK, "enrolled"),
    )
    out["enrol"] = enrols.select(
        "feed_file", "op_date", "pos", "document", code.alias("code"), reason.alias("reason"),
        to_json(
            doc,
            F.col("catalog_deduction_name").alias("deduction_name"),
            F.when(~F.col("is_percent"), F.col("fixed_amount")).alias("fixed_amount"),
        ).alias("payload"),
    )

    ends = plan.unenrolments
    code, reason = _code(
        (~F.col("hired"), CODE_NOT_FOUND, "employee not hired by the feed date"),
        (~F.col("type_ok"), CODE_INVALID, "unknown deduction type"),
        default=(CODE_OK, "enrolment ended"),
    )
    out["unenrol"] = ends.select(
        "feed_file", "op_date", "pos", "document", code.alias("code"), reason.alias("reason"),
        to_json(doc, F.col("catalog_deduction_name").alias("deduction_name")).alias("payload"),
    )

    sheets = plan.weekly_sheets.select(
        F.col("employee_id").alias("document"), F.col("week_start").alias("_week"), F.col("opened_on").alias("_opened_on")
    )
    shifts = (
        _hired(plan.survivors("shift"), plan.accepted_hires)
        .withColumn("_week", parse_date(F.col("week_start")))
        .withColumn("shift_key", name_key(F.col("shift_name")))
        .join(catalog.shift_by_key, "shift_key", "left")
        .join(sheets, ["document", "_week"], "left")
    )
    code, reason = _code(
        (~F.col("hired"), CODE_NOT_FOUND, "employee not hired by the feed date"),
        (F.col("_week").isNull(), CODE_INVALID, "unreadable week start"),
        (F.col("shift_type_id").isNull(), CODE_INVALID, "unknown shift"),
        (F.coalesce(F.col("_opened_on") > F.col("op_date"), F.lit(True)), CODE_INVALID, "no weekly sheet open for that week yet"),
        default=(CODE_OK, "shift assigned"),
    )
    out["shift"] = shifts.select(
        "feed_file", "op_date", "pos", "document", code.alias("code"), reason.alias("reason"),
        to_json(doc, F.col("catalog_shift_name").alias("shift_name"), text_iso_date(F.col("_week")).alias("week_start")).alias("payload"),
    )

    punches = _hired(plan.punch_status, plan.accepted_hires)
    code, reason = _code(
        (~F.col("hired"), CODE_NOT_FOUND, "employee not hired by the feed date"),
        (~F.col("times_ok"), CODE_INVALID, "unreadable clock times"),
        (~F.col("has_sheet"), CODE_INVALID, "no weekly sheet for the feed date"),
        (~F.col("has_shift"), CODE_INVALID, "no shift assigned for the week"),
        default=(CODE_OK, "attendance recorded"),
    )
    out["punch"] = punches.select(
        "feed_file", "op_date", "pos", "document", code.alias("code"), reason.alias("reason"),
        to_json(
            doc,
            text_iso_date(F.col("op_date")).alias("op_date"),
            text_iso_instant(F.col("clock_in_ts")).alias("clock_in"),
            text_iso_instant(F.col("clock_out_ts")).alias("clock_out"),
        ).alias("payload"),
    )
    return out


def operation_outcomes(plan) -> DataFrame:
    """One outcome per distinct operation: kind, key, document, code, reason.

    Dropped operations (a later one of the same kind, day and document, or a
    shift dated on another day than a Thursday) have a null code. The reason
    carries the catalog description of a non-zero code.
    """
    resolved = resolved_survivors(plan)
    descriptions = small(
        keep_first(plan.catalog.error_codes, ["code"], [], ["description"])
    )
    parts = []
    for kind in KINDS:
        decided = resolved[kind].select(
            "feed_file", "op_date", "pos", F.col("code").alias("_code"), F.col("reason").alias("_reason")
        )
        ops = plan.distinct_ops(kind).select("feed_file", "op_date", "pos", "document")
        joined = ops.join(decided, ["feed_file", "op_date", "pos"], "left")
        not_first = F.col("document").isNotNull() & F.col("_code").isNull()
        off_day = ~is_thursday(F.col("op_date")) if kind == "shift" else F.lit(False)
        code = (
            F.when(not_first | off_day, F.lit(None).cast("int"))
            .when(F.col("document").isNull(), F.lit(CODE_INVALID))
            .otherwise(F.col("_code"))
        )
        reason = (
            F.when(not_first, F.lit("dropped: an earlier operation of this kind, day and document counts"))
            .when(off_day, F.lit("dropped: shift assignments count only on Thursdays"))
            .when(F.col("document").isNull(), F.lit("missing document"))
            .otherwise(F.col("_reason"))
        )
        parts.append(joined.select(F.lit(kind).alias("kind"), "feed_file", "op_date", "pos", "document", code.alias("code"), reason.alias("reason")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    described = out.join(descriptions, "code", "left")
    return described.select(
        "kind",
        "feed_file",
        "op_date",
        "pos",
        "document",
        "code",
        F.when((F.col("code") != 0) & F.col("description").isNotNull(), F.concat_ws(": ", F.col("description"), F.col("reason")))
        .otherwise(F.col("reason"))
        .alias("reason"),
    )


def operation_audit(plan) -> DataFrame:
    """One JSON event per accepted operation and one per feed Thursday close."""
    actor = first_admin(plan.catalog)
    resolved = resolved_survivors(plan)
    parts = []
    for kind in KINDS:
        accepted = resolved[kind].where(F.col("code") == CODE_OK)
        if kind == "shift":
            accepted = accepted.where(is_thursday(F.col("op_date")))
        parts.append(
            accepted.select(
                F.lit(EVENT_OF_KIND[kind]).alias("event_type_id"),
                "op_date",
                "feed_file",
                "pos",
                "document",
                F.lit(actor).cast("string").alias("actor"),
                "payload",
            )
        )
    closes = plan.dates.where(is_thursday(F.col("op_date"))).select(
        F.lit(EVENT_WEEK_CLOSED).alias("event_type_id"),
        "op_date",
        F.lit(None).cast("string").alias("feed_file"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("document"),
        F.lit(actor).cast("string").alias("actor"),
        to_json(text_iso_date(F.col("op_date")).alias("close_date")).alias("payload"),
    )
    out = closes
    for part in parts:
        out = out.unionByName(part)
    return out


def employee_edit_audit(plan) -> DataFrame:
    """Event 8 per edit of a known employee, with before and after images."""
    hires = plan.accepted_hires.select("employee_id", hire_record(plan.accepted_hires).alias("_hire"))
    after = F.struct(*[F.col(c).alias(c) for c in EDITABLE])
    edits = plan.edits.withColumn("_after", after).join(hires, "employee_id")
    previous = Window.partitionBy("employee_id").orderBy("edited_at", "edit_id")
    before = F.coalesce(F.lag("_after").over(previous), F.col("_hire"))
    return edits.select(
        "edit_id",
        "employee_id",
        F.lit(EVENT_EDIT).alias("event_type_id"),
        "actor",
        "ip",
        "edited_at",
        F.to_json(F.struct(before.alias("before"), F.col("_after").alias("after")), JSON_OPTIONS).alias("payload"),
    )


def classify_login_attempts(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Label sign-in attempts: unknown user 50001, mismatch 50002, success 0.

    Accounts are reduced to one row per lower-cased username with the set of
    their credential digests before the join, so the lookup side stays small
    per key.
    """
    by_user = accounts.where(F.col("username").isNotNull()).groupBy(F.lower("username").alias("_user")).agg(
        F.collect_set("credential_digest").alias("_digests")
    )
    joined = attempts.join(by_user, F.lower(attempts["username"]) == by_user["_user"], "left")
    matches = F.coalesce(F.array_contains(F.col("_digests"), F.col("credential_digest")), F.lit(False))
    code = (
        F.when(F.col("_user").isNull(), F.lit(CODE_UNKNOWN_USER))
        .when(matches, F.lit(CODE_OK))
        .otherwise(F.lit(CODE_BAD_CREDENTIALS))
    )
    event = F.when(code == CODE_OK, F.lit(EVENT_LOGIN_OK)).when(code == CODE_BAD_CREDENTIALS, F.lit(EVENT_LOGIN_FAILED))
    who = F.coalesce(F.col("username"), F.lit("(no username)"))
    payload = (
        F.when(code == CODE_OK, F.concat(who, F.lit(": signed in")))
        .when(code == CODE_BAD_CREDENTIALS, F.concat(who, F.lit(": sign-in failed, credentials do not match")))
        .otherwise(F.concat(who, F.lit(": sign-in failed, unknown user")))
    )
    return joined.select(
        "attempt_id",
        "username",
        "attempted_at",
        "ip",
        code.alias("code"),
        event.cast("int").alias("event_type_id"),
        payload.alias("payload"),
    )


VIEW_EVENTS = {
    "weekly_statements": EVENT_WEEKLY_VIEW,
    "weekly_detail": EVENT_WEEKLY_VIEW,
    "weekly_deductions": EVENT_WEEKLY_VIEW,
    "monthly_statements": EVENT_MONTHLY_VIEW,
    "monthly_deductions": EVENT_MONTHLY_VIEW,
    "logout": EVENT_LOGOUT,
    "employee_search": EVENT_SEARCH,
    "impersonate": EVENT_IMPERSONATION,
}


def access_audit(requests: DataFrame, spans: DataFrame, months: DataFrame) -> DataFrame:
    """Audit events of portal requests.

    Statement lists log the employee's statement span of that grain; weekly
    drill-downs log the week from ``period_start``; monthly drill-downs log the
    pay month starting on ``period_start``. Searches with an empty filter are
    not logged.
    """
    kind = F.col("kind")
    kept = requests.where(~((kind == "employee_search") & (F.col("name_filter").isNull() | (F.col("name_filter") == ""))))
    grain = F.when(kind == "weekly_statements", F.lit("weekly")).when(kind == "monthly_statements", F.lit("monthly"))
    span = spans.select(
        F.col("employee_id").alias("_span_employee"), F.col("grain").alias("_span_grain"), "first_start", "last_end"
    )
    m = small(months.select(F.col("month_start").alias("_month_start"), F.col("month_end").alias("_month_end")))
    joined = (
        kept.withColumn("_grain", grain)
        .join(span, (F.col("employee_id") == F.col("_span_employee")) & (F.col("_grain") == F.col("_span_grain")), "left")
        .join(m, (kind == "monthly_deductions") & (F.col("period_start") == F.col("_month_start")), "left")
    )
    start = (
        F.when(kind.isin("weekly_statements", "monthly_statements"), F.col("first_start"))
        .when(kind.isin("weekly_detail", "weekly_deductions", "monthly_deductions"), F.col("period_start"))
    )
    end = (
        F.when(kind.isin("weekly_statements", "monthly_statements"), F.col("last_end"))
        .when(kind.isin("weekly_detail", "weekly_deductions"), F.date_add("period_start", 6))
        .when(kind == "monthly_deductions", F.col("_month_end"))
    )
    view_json = to_json(
        F.col("employee_id").alias("employee"),
        text_iso_date(start).alias("start"),
        text_iso_date(end).alias("end"),
    )
    event = None
    for name, event_id in VIEW_EVENTS.items():
        event = F.when(kind == name, F.lit(event_id)) if event is None else event.when(kind == name, F.lit(event_id))
    payload = (
        F.when(kind == "logout", F.lit(""))
        .when(kind == "employee_search", F.col("name_filter"))
        .when(kind == "impersonate", F.col("employee_id"))
        .otherwise(view_json)
    )
    return joined.select(
        "request_id",
        event.cast("int").alias("event_type_id"),
        "actor",
        "ip",
        "requested_at",
        payload.alias("payload"),
    )


def build_audit_trail(
    operations: DataFrame, edits: DataFrame | None, logins: DataFrame | None, access: DataFrame | None
) -> DataFrame:
    """All audit events in one table with their source and row identity.

    Parts that are not available (no edit, sign-in or portal table) are left out.
    """
    ops = operations.select(
        F.lit("operations").alias("source"),
        F.when(
            F.col("feed_file").isNull(), text_iso_date(F.col("op_date"))
        ).otherwise(F.concat_ws(":", F.col("feed_file"), text_iso_date(F.col("op_date")), F.col("pos").cast("string"))).alias("source_id"),
        "event_type_id",
        "actor",
        F.col("op_date").cast("timestamp_ntz").alias("event_time"),
        "payload",
    )
    ed = None if edits is None else edits.select(
        F.lit("edits").alias("source"),
        F.col("edit_id").cast("string").alias("source_id"),
        "event_type_id",
        "actor",
        F.col("edited_at").alias("event_time"),
        "payload",
    )
    lg = None if logins is None else logins.where(F.col("event_type_id").isNotNull()).select(
        F.lit("logins").alias("source"),
        F.col("attempt_id").cast("string").alias("source_id"),
        "event_type_id",
        F.col("username").alias("actor"),
        F.col("attempted_at").alias("event_time"),
        "payload",
    )
    ac = None if access is None else access.select(
        F.lit("access").alias("source"),
        F.col("request_id").cast("string").alias("source_id"),
        "event_type_id",
        "actor",
        F.col("requested_at").alias("event_time"),
        "payload",
    )
    out = ops
    for part in (ed, lg, ac):
        if part is not None:
            out = out.unionByName(part)
    return out
