"""Audit events: JSON payload shapes, event ids and sign-in codes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from oracle import assert_same_rows
from payloom.plans import jobs, payroll_sql

PAYLOAD_KEYS = {
    6: {"name", "document", "position", "bank_account"},
    10: {"document"},
    14: {"close_date"},
    18: {"document", "deduction_name", "fixed_amount"},
    19: {"document", "deduction_name"},
    22: {"document", "op_date", "clock_in", "clock_out"},
    23: {"document", "shift_name", "week_start"},
}


def test_operation_payloads(spark, sf0001):
    events = jobs.operation_audit(spark, sf0001)
    seen = {}
    for row in events.groupBy("event_type_id").agg(F.first("payload").alias("p"), F.count(F.lit(1)).alias("n")).collect():
        seen[row["event_type_id"]] = row["n"]
        assert set(json.loads(row["p"])) == PAYLOAD_KEYS[row["event_type_id"]]
    accepted = jobs.operation_outcomes(spark, sf0001).where(F.col("code") == 0).count()
    closes = jobs.pay_weeks(spark, sf0001).count()
    assert sum(seen.values()) == accepted + closes
    assert events.where(F.col("actor").isNull()).count() == 0


def test_edit_payloads_chain(spark, sf0001):
    rows = jobs.employee_edit_audit(spark, sf0001).orderBy("employee_id", "edited_at", "edit_id").collect()
    previous = {}
    for row in rows:
        payload = json.loads(row["payload"])
        assert set(payload) == {"before", "after"}
        if row["employee_id"] in previous:
            assert payload["before"] == previous[row["employee_id"]]
        previous[row["employee_id"]] = payload["after"]


def test_login_codes_match_sql(spark, sf0001):
    codes = jobs.classify_login_attempts(spark, sf0001).select("attempt_id", "code", "event_type_id")
    sql = payroll_sql.PAYROLL_CTES + """,
    u AS (SELECT username, credential_digest FROM accounts
          UNION ALL SELECT username, password_digest FROM emp),
    graded AS (
      SELECT a.attempt_id,
        CASE WHEN NOT EXISTS (SELECT 1 FROM u WHERE lower(u.username) = lower(a.username)) THEN 50001
             WHEN EXISTS (SELECT 1 FROM u WHERE lower(u.username) = lower(a.username)
                          AND u.credential_digest = a.credential_digest) THEN 0
             ELSE 50002 END AS code
      FROM login_attempts a)
    SELECT attempt_id, code, CASE code WHEN 0 THEN 1 WHEN 50002 THEN 2 END AS event_type_id FROM graded
    """
    assert_same_rows(codes, sql, sf0001)


def test_access_events(spark, sf0001):
    events = jobs.access_audit(spark, sf0001)
    kinds = dict(
        (r["kind"], r["n"])
        for r in spark.read.parquet(f"{sf0001}/portal_requests.parquet")
        .where(~((F.col("kind") == "employee_search") & F.coalesce(F.col("name_filter"), F.lit("")).__eq__("")))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert events.count() == sum(kinds.values())
    for row in events.where(F.col("event_type_id").isin(20, 21)).limit(50).collect():
        assert set(json.loads(row["payload"])) == {"employee", "start", "end"}
