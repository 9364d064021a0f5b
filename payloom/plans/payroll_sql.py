"""The payroll rules restated as plain SQL, used to test the Spark plans.

This is an independent, row-at-a-time-minded formulation (correlated
subqueries, ``row_number`` per document, ``BETWEEN`` range joins) written for
DuckDB over views named like the input tables. It is meant for small inputs in
tests; the Spark plans in :mod:`payloom.plans.payroll` are the engine.

Weekday numbers here are ISO (Monday 1 .. Sunday 7): Thursday is 4, Friday 5.
"""

from __future__ import annotations

# Common table expressions deriving every payroll table from the inputs.
PAYROLL_CTES = r"""
WITH
dates AS (SELECT DISTINCT op_date FROM feed_days WHERE op_date IS NOT NULL),
positions AS (SELECT e.name, e.hourly_rate FROM (SELECT unnest(positions) AS e FROM payroll_catalog) WHERE e IS NOT NULL),
shift_types AS (SELECT e.id, e.name, e.start_minute, e.end_minute FROM (SELECT unnest(shift_types) AS e FROM payroll_catalog) WHERE e IS NOT NULL),
holidays AS (SELECT e.id, e.name, e.holiday_date FROM (SELECT unnest(holidays) AS e FROM payroll_catalog) WHERE e IS NOT NULL),
movement_types AS (SELECT e.id, e.name, e.action FROM (SELECT unnest(movement_types) AS e FROM payroll_catalog) WHERE e IS NOT NULL),
deduction_types AS (SELECT e.id, e.name, e.is_mandatory, e.is_percent, e.rate, e.movement_name FROM (SELECT unnest(deduction_types) AS e FROM payroll_catalog) WHERE e IS NOT NULL),
accounts AS (SELECT e.username, e.credential_digest, e.role FROM (SELECT unnest(accounts) AS e FROM payroll_catalog) WHERE e IS NOT NULL),
ded_types AS (
  SELECT d.id AS deduction_type_id, d.name, d.is_mandatory, d.is_percent, d.rate,
         (SELECT min(m.id) FROM movement_types m
           WHERE lower(rtrim(m.name)) = lower(rtrim(d.movement_name))) AS movement_id
  FROM deduction_types d),
pos_lookup AS (
  SELECT lower(rtrim(name)) AS k, min(name) AS cpos, min(hourly_rate) AS rate
  FROM positions WHERE coalesce(rtrim(name), '') <> '' GROUP BY 1),
shift_lookup AS (
  SELECT s.* FROM shift_types s
  WHERE s.id = (SELECT min(id) FROM shift_types t WHERE lower(rtrim(t.name)) = lower(rtrim(s.name)))),
ded_lookup AS (
  SELECT d.* FROM ded_types d
  WHERE d.deduction_type_id = (SELECT min(deduction_type_id) FROM ded_types t WHERE lower(rtrim(t.name)) = lower(rtrim(d.name)))),
hire_d AS (SELECT DISTINCT * FROM hire_ops),
termination_d AS (SELECT DISTINCT * FROM termination_ops),
enrol_d AS (SELECT DISTINCT * FROM enrol_ops),
unenrol_d AS (SELECT DISTINCT * FROM unenrol_ops),
shift_d AS (SELECT DISTINCT * FROM shift_ops),
punch_d AS (SELECT DISTINCT * FROM punch_ops),
hire_s AS (SELECT * FROM hire_d WHERE document IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY op_date, document ORDER BY feed_file, pos) = 1),
termination_s AS (SELECT * FROM termination_d WHERE document IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY op_date, document ORDER BY feed_file, pos) = 1),
enrol_s AS (SELECT * FROM enrol_d WHERE document IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY op_date, document ORDER BY feed_file, pos) = 1),
unenrol_s AS (SELECT * FROM unenrol_d WHERE document IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY op_date, document ORDER BY feed_file, pos) = 1),
shift_s AS (SELECT * FROM shift_d WHERE document IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY op_date, document ORDER BY feed_file, pos) = 1),
punch_s AS (SELECT * FROM punch_d WHERE document IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY op_date, document ORDER BY feed_file, pos) = 1),
hire_c AS (
  SELECT h.*, p.cpos, p.rate,
    CASE WHEN regexp_full_match(h.hire_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(h.hire_date, '%Y-%m-%d') AS DATE) END AS hd,
    (h.hire_date IS NULL OR h.hire_date = ''
     OR (regexp_full_match(h.hire_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(h.hire_date, '%Y-%m-%d') IS NOT NULL)) AS date_ok
  FROM hire_s h LEFT JOIN pos_lookup p ON p.k = lower(rtrim(h.position))),
emp AS (
  SELECT document AS employee_id, name, cpos AS position, rate AS hourly_rate, bank_account, username,
         op_date AS hired_on, coalesce(hd, op_date) AS hire_date, 'Cedula' AS document_type,
         password_digest, feed_file, pos
  FROM hire_c WHERE cpos IS NOT NULL AND date_ok
  QUALIFY row_number() OVER (PARTITION BY document ORDER BY op_date, feed_file, pos) = 1),
empt AS (
  SELECT e.*, (SELECT min(t.op_date) FROM termination_s t
               WHERE t.document = e.employee_id AND t.op_date >= e.hired_on) AS terminated_on
  FROM emp e),
weeks AS (
  SELECT op_date + 1 AS week_start, op_date + 7 AS week_end, op_date AS opened_on,
         (op_date + 7) IN (SELECT op_date FROM dates) AS is_closed
  FROM dates WHERE isodow(op_date) = 4),
months AS (
  SELECT month_start, month_end, week_count FROM (
    SELECT week_start AS month_start,
           last_day(week_start) - CAST((isodow(last_day(week_start)) + 3) % 7 AS INTEGER) AS month_end,
           CAST((date_diff('day', week_start, last_day(week_start) - CAST((isodow(last_day(week_start)) + 3) % 7 AS INTEGER)) + 1) // 7 AS INTEGER) AS week_count
    FROM weeks
    WHERE day(week_start) <= 7 OR week_start = (SELECT min(week_start) FROM weeks))
  WHERE week_count > 0),
week_month AS (
  SELECT w.*, m.month_start, m.month_end, m.week_count
  FROM weeks w LEFT JOIN months m ON w.week_start BETWEEN m.month_start AND m.month_end),
msheets AS (
  SELECT e.employee_id, m.month_start
  FROM empt e JOIN months m
    ON e.hired_on <= m.month_start - 1 AND (e.terminated_on IS NULL OR e.terminated_on > m.month_start - 1)),
wsheets AS (
  SELECT e.employee_id, w.week_start, w.week_end, w.opened_on, w.is_closed, w.week_count,
         ms.month_start, e.hourly_rate
  FROM empt e JOIN week_month w
    ON e.hired_on <= w.opened_on AND (e.terminated_on IS NULL OR e.terminated_on > w.opened_on)
  LEFT JOIN msheets ms ON ms.employee_id = e.employee_id AND ms.month_start = w.month_start),
ashift AS (
  SELECT s.document AS employee_id, ws.week_start, st.id AS shift_type_id, st.start_minute, st.end_minute
  FROM shift_s s
  JOIN shift_lookup st ON lower(rtrim(st.name)) = lower(rtrim(s.shift_name))
  JOIN wsheets ws ON ws.employee_id = s.document
   AND regexp_full_match(s.week_start, '\d{4}-\d{2}-\d{2}')
   AND ws.week_start = CAST(try_strptime(s.week_start, '%Y-%m-%d') AS DATE)
  WHERE isodow(s.op_date) = 4 AND ws.week_start = s.op_date + 1),
punch_p AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(p.clock_in, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(replace(p.clock_in, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS cin,
    CASE WHEN regexp_full_match(p.clock_out, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(replace(p.clock_out, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS cout,
    p.op_date - CAST((isodow(p.op_date) + 2) % 7 AS INTEGER) AS week_start
  FROM punch_s p),
att AS (
  SELECT p.document AS employee_id, p.op_date, p.week_start, p.cin AS clock_in, p.cout AS clock_out,
         ws.hourly_rate, a.shift_type_id, a.end_minute
  FROM punch_p p
  JOIN empt e ON e.employee_id = p.document AND e.hired_on <= p.op_date
  JOIN wsheets ws ON ws.employee_id = p.document AND ws.week_start = p.week_start
  JOIN ashift a ON a.employee_id = p.document AND a.week_start = p.week_start
  WHERE p.cin IS NOT NULL AND p.cout IS NOT NULL),
att_end AS (
  SELECT *, CASE WHEN se0 <= clock_in THEN se0 + INTERVAL 1 DAY ELSE se0 END AS shift_end
  FROM (SELECT *, CAST(CAST(clock_in AS DATE) AS TIMESTAMP) + end_minute * INTERVAL 1 MINUTE AS se0 FROM att)),
hrs AS (
  SELECT employee_id, op_date, week_start, clock_in, clock_out, hourly_rate, shift_type_id, end_minute, shift_end,
    CAST(floor(date_diff('minute', clock_in, least(clock_out, shift_end)) / 60) AS INTEGER) AS ordinary_hours,
    clock_out > shift_end AS has_overtime,
    CASE WHEN clock_out > shift_end THEN CAST(floor(date_diff('minute', shift_end, clock_out) / 60) AS INTEGER) END AS overtime_hours,
    (clock_out > shift_end) AND (isodow(shift_end) = 7
      OR CAST(shift_end AS DATE) IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)) AS is_double
  FROM att_end),
earn AS (
  SELECT employee_id, op_date, week_start, 1 AS movement_type, ordinary_hours AS hours,
         CAST(ordinary_hours * hourly_rate AS DECIMAL(19,4)) AS amount
  FROM hrs
  UNION ALL
  SELECT employee_id, op_date, week_start, CASE WHEN is_double THEN 3 ELSE 2 END, overtime_hours,
         CAST(overtime_hours * hourly_rate * CASE WHEN is_double THEN 2.0 ELSE 1.5 END AS DECIMAL(19,4))
  FROM hrs WHERE has_overtime),
gross AS (
  SELECT ws.*, coalesce((SELECT sum(x.amount) FROM earn x
                         WHERE x.employee_id = ws.employee_id AND x.week_start = ws.week_start), 0) AS gross
  FROM wsheets ws),
mand AS (
  SELECT e.employee_id, d.deduction_type_id, e.hire_date AS valid_from, CAST(NULL AS VARCHAR) AS feed_file,
         CAST(NULL AS INTEGER) AS pos, TRUE AS is_percent, d.rate, CAST(NULL AS DECIMAL(19,4)) AS monthly_amount
  FROM emp e, ded_types d WHERE d.is_mandatory AND d.is_percent),
enr AS (
  SELECT s.document AS employee_id, d.deduction_type_id, s.op_date AS valid_from, s.feed_file, s.pos, d.is_percent,
         CASE WHEN d.is_percent THEN d.rate END AS rate,
         CASE WHEN NOT d.is_percent THEN CAST(s.fixed_amount AS DECIMAL(19,4)) END AS monthly_amount
  FROM enrol_s s
  JOIN emp e ON e.employee_id = s.document AND e.hired_on <= s.op_date
  JOIN ded_lookup d ON lower(rtrim(d.name)) = lower(rtrim(s.deduction_name))
  WHERE d.is_percent OR regexp_full_match(s.fixed_amount, '-?\d+(\.\d+)?')),
ends AS (
  SELECT s.document AS employee_id, d.deduction_type_id, s.op_date AS end_date
  FROM unenrol_s s
  JOIN emp e ON e.employee_id = s.document AND e.hired_on <= s.op_date
  JOIN ded_lookup d ON lower(rtrim(d.name)) = lower(rtrim(s.deduction_name))),
intervals AS (
  SELECT i.*, (SELECT min(x.end_date) FROM ends x
               WHERE x.employee_id = i.employee_id AND x.deduction_type_id = i.deduction_type_id
                 AND x.end_date >= i.valid_from) AS valid_to
  FROM (SELECT * FROM mand UNION ALL SELECT * FROM enr) i),
chg AS (
  SELECT ws.employee_id, ws.week_start, ws.week_end, ws.week_count, ws.month_start,
         i.deduction_type_id, i.is_percent, i.rate, i.monthly_amount,
         i.valid_from, i.feed_file, i.pos
  FROM wsheets ws JOIN intervals i
    ON i.employee_id = ws.employee_id AND i.valid_from <= ws.week_end
   AND (i.valid_to IS NULL OR i.valid_to >= ws.week_end)
  WHERE ws.is_closed
  QUALIFY row_number() OVER (PARTITION BY ws.employee_id, ws.week_start, i.deduction_type_id
                             ORDER BY i.valid_from, i.feed_file IS NOT NULL, i.feed_file, i.pos) = 1),
pct AS (
  SELECT c.employee_id, c.week_start, c.deduction_type_id, CAST(g.gross * c.rate AS DECIMAL(19,4)) AS amount,
         c.week_end, c.month_start
  FROM chg c JOIN gross g ON g.employee_id = c.employee_id AND g.week_start = c.week_start
  WHERE c.is_percent),
fix AS (
  SELECT employee_id, week_start, deduction_type_id,
         CAST(CAST((CAST(monthly_amount * 10000 AS HUGEINT) // coalesce(week_count, 4)) AS DECIMAL(38,0))
              * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) AS amount,
         week_end, month_start
  FROM chg WHERE NOT is_percent),
ledger AS (
  SELECT l.employee_id, l.week_start, l.deduction_type_id,
         (SELECT min(movement_id) FROM ded_types t WHERE t.deduction_type_id = l.deduction_type_id) AS movement_id,
         l.week_end AS line_date, l.amount, l.month_start
  FROM (SELECT * FROM pct UNION ALL SELECT * FROM fix) l),
closed AS (
  SELECT g.employee_id, g.week_start, g.week_end, CAST(g.gross AS DECIMAL(19,4)) AS gross,
    CAST(CASE WHEN g.is_closed THEN coalesce((SELECT sum(l.amount) FROM ledger l
          WHERE l.employee_id = g.employee_id AND l.week_start = g.week_start), 0) ELSE 0 END AS DECIMAL(19,4)) AS deductions,
    g.is_closed, g.month_start
  FROM gross g),
closed_net AS (
  SELECT employee_id, week_start, week_end, gross, deductions,
         CAST(CASE WHEN is_closed THEN gross - deductions ELSE 0 END AS DECIMAL(19,4)) AS net, is_closed, month_start
  FROM closed),
mdeds AS (
  SELECT employee_id, month_start, deduction_type_id, CAST(sum(amount) AS DECIMAL(19,4)) AS amount
  FROM ledger WHERE month_start IS NOT NULL GROUP BY 1, 2, 3),
mtotals AS (
  SELECT m.employee_id, m.month_start,
    CAST(coalesce((SELECT sum(c.gross) FROM closed_net c WHERE c.employee_id = m.employee_id
                   AND c.month_start = m.month_start AND c.is_closed), 0) AS DECIMAL(19,4)) AS gross,
    CAST(coalesce((SELECT sum(c.deductions) FROM closed_net c WHERE c.employee_id = m.employee_id
                   AND c.month_start = m.month_start AND c.is_closed), 0) AS DECIMAL(19,4)) AS deductions,
    CAST(coalesce((SELECT sum(c.net) FROM closed_net c WHERE c.employee_id = m.employee_id
                   AND c.month_start = m.month_start AND c.is_closed), 0) AS DECIMAL(19,4)) AS net
  FROM msheets m)
"""

HIRE_EMPLOYEES_SQL = PAYROLL_CTES + """
SELECT employee_id, name, position, hourly_rate, bank_account, username, hired_on, hire_date, document_type FROM emp
"""

TERMINATE_EMPLOYEES_SQL = PAYROLL_CTES + """
SELECT employee_id, hired_on, terminated_on FROM empt
"""

PAY_WEEKS_SQL = PAYROLL_CTES + """
SELECT week_start, week_end, opened_on, is_closed FROM weeks
"""

PAY_MONTHS_SQL = PAYROLL_CTES + """
SELECT month_start, month_end, week_count FROM months
"""

ASSIGN_WEEKS_TO_MONTHS_SQL = PAYROLL_CTES + """
SELECT week_start, month_start FROM week_month
"""

OPEN_MONTHLY_SHEETS_SQL = PAYROLL_CTES + """
SELECT employee_id, month_start FROM msheets
"""

OPEN_WEEKLY_SHEETS_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, month_start FROM wsheets
"""

ASSIGN_SHIFTS_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, shift_type_id, start_minute, end_minute FROM ashift
"""

RESOLVE_ATTENDANCE_SQL = PAYROLL_CTES + """
SELECT employee_id, op_date, week_start, clock_in, clock_out, hourly_rate, shift_type_id, end_minute FROM att
"""

PUNCH_HOURS_SQL = PAYROLL_CTES + """
SELECT employee_id, op_date, shift_end, ordinary_hours, has_overtime, overtime_hours, is_double FROM hrs
"""

EARNINGS_LEDGER_SQL = PAYROLL_CTES + """
SELECT employee_id, op_date, week_start, movement_type, hours, amount FROM earn
"""

RUNNING_BALANCE_SQL = PAYROLL_CTES + """
SELECT employee_id, op_date, movement_type,
       CAST(sum(amount) OVER (PARTITION BY employee_id, week_start ORDER BY op_date, movement_type
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(19,4)) AS balance
FROM earn
"""

WEEKLY_GROSS_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, CAST(gross AS DECIMAL(19,4)) AS gross FROM gross
"""

ENROL_MANDATORY_SQL = PAYROLL_CTES + """
SELECT employee_id, deduction_type_id, valid_from, rate FROM mand
"""

ENROLMENT_INTERVALS_SQL = PAYROLL_CTES + """
SELECT employee_id, deduction_type_id, valid_from, feed_file, pos, is_percent, rate, monthly_amount, valid_to
FROM intervals
"""

PERCENT_DEDUCTIONS_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, deduction_type_id, amount FROM pct
"""

FIXED_DEDUCTIONS_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, deduction_type_id, amount FROM fix
"""

DEDUCTION_LEDGER_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, deduction_type_id, movement_id, line_date, amount FROM ledger
"""

CLOSE_WEEKS_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, week_end, gross, deductions, net, is_closed FROM closed_net
"""

MONTHLY_DEDUCTIONS_SQL = PAYROLL_CTES + """
SELECT employee_id, month_start, deduction_type_id, amount FROM mdeds
"""

MONTHLY_TOTALS_SQL = PAYROLL_CTES + """
SELECT employee_id, month_start, gross, deductions, net FROM mtotals
"""

# Outcome codes and the ingested operation list, appended to PAYROLL_CTES.
OUTCOME_CTES = r""",
all_ops AS (
  SELECT 'hire' AS kind, feed_file, op_date, pos, document,
         (hire_date IS NULL OR hire_date = '' OR (regexp_full_match(hire_date, '\d{4}-\d{2}-\d{2}')
          AND try_strptime(hire_date, '%Y-%m-%d') IS NOT NULL)) AS parse_ok FROM hire_d
  UNION ALL SELECT 'termination', feed_file, op_date, pos, document, TRUE FROM termination_d
  UNION ALL SELECT 'enrol', feed_file, op_date, pos, document,
         (fixed_amount IS NULL OR fixed_amount = '' OR regexp_full_match(fixed_amount, '-?\d+(\.\d+)?')) FROM enrol_d
  UNION ALL SELECT 'unenrol', feed_file, op_date, pos, document, TRUE FROM unenrol_d
  UNION ALL SELECT 'shift', feed_file, op_date, pos, document,
         (regexp_full_match(week_start, '\d{4}-\d{2}-\d{2}') AND try_strptime(week_start, '%Y-%m-%d') IS NOT NULL) FROM shift_d
  UNION ALL SELECT 'punch', feed_file, op_date, pos, document,
         coalesce(regexp_full_match(clock_in, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
           AND try_strptime(replace(clock_in, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
           AND regexp_full_match(clock_out, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
           AND try_strptime(replace(clock_out, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE) FROM punch_d),
survivor_codes AS (
  SELECT 'hire' AS kind, h.feed_file, h.op_date, h.pos,
    CASE WHEN h.cpos IS NULL THEN 50004
         WHEN EXISTS (SELECT 1 FROM emp e WHERE e.employee_id = h.document AND e.hired_on < h.op_date) THEN 50004
         WHEN NOT h.date_ok THEN 50008 ELSE 0 END AS code
  FROM hire_c h
  UNION ALL
  SELECT 'termination', t.feed_file, t.op_date, t.pos,
    CASE WHEN NOT EXISTS (SELECT 1 FROM emp e WHERE e.employee_id = t.document AND e.hired_on <= t.op_date) THEN 50012 ELSE 0 END
  FROM termination_s t
  UNION ALL
  SELECT 'enrol', s.feed_file, s.op_date, s.pos,
    CASE WHEN NOT EXISTS (SELECT 1 FROM emp e WHERE e.employee_id = s.document AND e.hired_on <= s.op_date) THEN 50012
         WHEN d.deduction_type_id IS NULL THEN 50008
         WHEN NOT d.is_percent AND NOT coalesce(regexp_full_match(s.fixed_amount, '-?\d+(\.\d+)?'), FALSE) THEN 50008
         ELSE 0 END
  FROM enrol_s s LEFT JOIN ded_lookup d ON lower(rtrim(d.name)) = lower(rtrim(s.deduction_name))
  UNION ALL
  SELECT 'unenrol', s.feed_file, s.op_date, s.pos,
    CASE WHEN NOT EXISTS (SELECT 1 FROM emp e WHERE e.employee_id = s.document AND e.hired_on <= s.op_date) THEN 50012
         WHEN d.deduction_type_id IS NULL THEN 50008 ELSE 0 END
  FROM unenrol_s s LEFT JOIN ded_lookup d ON lower(rtrim(d.name)) = lower(rtrim(s.deduction_name))
  UNION ALL
  SELECT 'shift', s.feed_file, s.op_date, s.pos,
    CASE WHEN NOT EXISTS (SELECT 1 FROM emp e WHERE e.employee_id = s.document AND e.hired_on <= s.op_date) THEN 50012
         WHEN NOT (regexp_full_match(s.week_start, '\d{4}-\d{2}-\d{2}') AND try_strptime(s.week_start, '%Y-%m-%d') IS NOT NULL) THEN 50008
         WHEN NOT EXISTS (SELECT 1 FROM shift_lookup st WHERE lower(rtrim(st.name)) = lower(rtrim(s.shift_name))) THEN 50008
         WHEN NOT EXISTS (SELECT 1 FROM wsheets ws WHERE ws.employee_id = s.document
                          AND ws.week_start = CAST(try_strptime(s.week_start, '%Y-%m-%d') AS DATE)
                          AND ws.week_start <= s.op_date + 1) THEN 50008
         ELSE 0 END
  FROM shift_s s
  UNION ALL
  SELECT 'punch', p.feed_file, p.op_date, p.pos,
    CASE WHEN NOT EXISTS (SELECT 1 FROM emp e WHERE e.employee_id = p.document AND e.hired_on <= p.op_date) THEN 50012
         WHEN p.cin IS NULL OR p.cout IS NULL THEN 50008
         WHEN NOT EXISTS (SELECT 1 FROM wsheets ws WHERE ws.employee_id = p.document AND ws.week_start = p.week_start) THEN 50008
         WHEN NOT EXISTS (SELECT 1 FROM ashift a WHERE a.employee_id = p.document AND a.week_start = p.week_start) THEN 50008
         ELSE 0 END
  FROM punch_p p),
ingested AS (
  SELECT o.kind, o.feed_file, o.op_date, o.pos, o.document, (c.code IS NOT NULL) AS is_first, o.parse_ok
  FROM all_ops o LEFT JOIN survivor_codes c
    ON c.kind = o.kind AND c.feed_file = o.feed_file AND c.op_date = o.op_date AND c.pos = o.pos),
outcomes AS (
  SELECT o.kind, o.feed_file, o.op_date, o.pos, o.document,
    CASE WHEN o.document IS NOT NULL AND c.code IS NULL THEN NULL
         WHEN o.kind = 'shift' AND isodow(o.op_date) <> 4 THEN NULL
         WHEN o.document IS NULL THEN 50008
         ELSE c.code END AS code
  FROM all_ops o LEFT JOIN survivor_codes c
    ON c.kind = o.kind AND c.feed_file = o.feed_file AND c.op_date = o.op_date AND c.pos = o.pos)
"""

WITH_OUTCOMES = PAYROLL_CTES + OUTCOME_CTES

LOAD_CATALOG_SQL = PAYROLL_CTES + """
SELECT 'positions' AS catalog, name AS entry_key, name, CAST(NULL AS INTEGER) AS movement_id FROM positions
UNION ALL SELECT 'shift_types', CAST(id AS VARCHAR), name, NULL FROM shift_types
UNION ALL SELECT 'holidays', CAST(id AS VARCHAR), name, NULL FROM holidays
UNION ALL SELECT 'event_types', CAST(e.id AS VARCHAR), e.name, NULL
  FROM (SELECT unnest(event_types) AS e FROM payroll_catalog) WHERE e IS NOT NULL
UNION ALL SELECT 'movement_types', CAST(id AS VARCHAR), name, NULL FROM movement_types
UNION ALL SELECT 'deduction_types', CAST(deduction_type_id AS VARCHAR), name, movement_id FROM ded_types
UNION ALL SELECT 'accounts', username, username, NULL FROM accounts
UNION ALL SELECT 'error_codes', CAST(e.code AS VARCHAR), e.description, NULL
  FROM (SELECT unnest(error_codes) AS e FROM payroll_catalog) WHERE e IS NOT NULL
"""

RESOLVE_DEDUCTION_TYPES_SQL = PAYROLL_CTES + """
SELECT deduction_type_id, name, is_mandatory, is_percent, rate, movement_id FROM ded_types
"""

OPERATION_DATES_SQL = PAYROLL_CTES + """
SELECT op_date, isodow(op_date) = 4 AS is_close_day FROM dates
"""

FIRST_OPERATION_PER_DAY_SQL = PAYROLL_CTES + """
SELECT 'hire' AS kind, op_date, document, feed_file, pos FROM hire_s
UNION ALL SELECT 'termination', op_date, document, feed_file, pos FROM termination_s
UNION ALL SELECT 'enrol', op_date, document, feed_file, pos FROM enrol_s
UNION ALL SELECT 'unenrol', op_date, document, feed_file, pos FROM unenrol_s
UNION ALL SELECT 'shift', op_date, document, feed_file, pos FROM shift_s
UNION ALL SELECT 'punch', op_date, document, feed_file, pos FROM punch_s
"""

INGEST_OPERATION_FEED_SQL = WITH_OUTCOMES + """
SELECT kind, feed_file, op_date, pos, document, is_first, parse_ok FROM ingested
"""

EMPLOYEE_ACCOUNTS_SQL = PAYROLL_CTES + """
SELECT username, credential_digest, role, CAST(NULL AS VARCHAR) AS employee_id FROM accounts
UNION ALL SELECT username, password_digest, 2, employee_id FROM emp
"""

PAY_MONTHS_CONTIGUOUS_SQL = PAYROLL_CTES + """
SELECT week_start, CAST(date_trunc('month', week_end) AS DATE) AS month_start,
       CAST((date_diff('day', date_trunc('month', week_end), last_day(week_end))
             - CAST((isodow(last_day(week_end)) + 3) % 7 AS INTEGER)
             - CAST((4 - isodow(date_trunc('month', week_end)) + 7) % 7 AS INTEGER)) // 7 + 1 AS INTEGER) AS week_count
FROM weeks
"""

# Current editable record: the latest edit wins, else the hire values.
EDIT_CTES = r""",
known_edits AS (SELECT * FROM employee_edits WHERE employee_id IN (SELECT employee_id FROM emp)),
latest_edit AS (SELECT * FROM known_edits
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY edited_at DESC, edit_id DESC) = 1),
records AS (
  SELECT e.employee_id,
    CASE WHEN l.edit_id IS NULL THEN e.name ELSE l.name END AS name,
    CASE WHEN l.edit_id IS NULL THEN e.document_type ELSE l.document_type END AS document_type,
    CASE WHEN l.edit_id IS NULL THEN e.employee_id ELSE l.document END AS document,
    CASE WHEN l.edit_id IS NULL THEN e.bank_account ELSE l.bank_account END AS bank_account,
    CASE WHEN l.edit_id IS NULL THEN e.position ELSE l.position END AS position
  FROM emp e LEFT JOIN latest_edit l ON l.employee_id = e.employee_id)
"""

WITH_EDITS = PAYROLL_CTES + EDIT_CTES

APPLY_EMPLOYEE_EDITS_SQL = WITH_EDITS + """
SELECT employee_id, name, document_type, document, bank_account, position FROM records
"""

EMPLOYEE_PROFILES_SQL = WITH_EDITS + """
SELECT r.employee_id, r.name, r.document_type, r.document, r.bank_account, r.position,
       e.hire_date, e.hired_on, e.terminated_on, e.terminated_on IS NULL AS is_active
FROM records r JOIN empt e USING (employee_id)
"""

LIST_EMPLOYEES_SQL = WITH_EDITS + """
SELECT r.employee_id, r.name, r.position FROM records r JOIN empt e USING (employee_id)
WHERE e.terminated_on IS NULL
"""

LIST_POSITIONS_SQL = PAYROLL_CTES + """
SELECT name, hourly_rate FROM positions
"""

ACCOUNT_DIRECTORY_SQL = WITH_EDITS + """
SELECT a.username, a.role, a.employee_id, r.name AS employee_name
FROM (SELECT username, role, CAST(NULL AS VARCHAR) AS employee_id FROM accounts
      UNION ALL SELECT username, 2, employee_id FROM emp) a
LEFT JOIN records r ON r.employee_id = a.employee_id
"""

EMPLOYEE_RECORD_HISTORY_SQL = PAYROLL_CTES + """
SELECT employee_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY employee_id ORDER BY version) AS valid_to,
       name, document_type, document, bank_account, position
FROM (
  SELECT employee_id, 0 AS version, CAST(hired_on AS TIMESTAMP) AS valid_from, name, document_type,
         employee_id AS document, bank_account, position FROM emp
  UNION ALL
  SELECT x.employee_id, row_number() OVER (PARTITION BY x.employee_id ORDER BY x.edited_at, x.edit_id),
         x.edited_at, x.name, x.document_type, x.document, x.bank_account, x.position
  FROM employee_edits x WHERE x.employee_id IN (SELECT employee_id FROM emp))
"""

WEEKLY_STATEMENTS_SQL = PAYROLL_CTES + """
SELECT c.employee_id, c.week_start, strftime(c.week_start, '%d/%m/%Y') AS week_start_text,
       strftime(c.week_end, '%d/%m/%Y') AS week_end_text, c.gross, c.deductions, c.net,
       CAST(coalesce((SELECT sum(hours) FROM earn x WHERE x.employee_id = c.employee_id AND x.week_start = c.week_start AND x.movement_type = 1), 0) AS BIGINT) AS ordinary_hours,
       CAST(coalesce((SELECT sum(hours) FROM earn x WHERE x.employee_id = c.employee_id AND x.week_start = c.week_start AND x.movement_type = 2), 0) AS BIGINT) AS overtime_hours,
       CAST(coalesce((SELECT sum(hours) FROM earn x WHERE x.employee_id = c.employee_id AND x.week_start = c.week_start AND x.movement_type = 3), 0) AS BIGINT) AS double_hours
FROM closed_net c
"""

WEEKLY_EARNINGS_DETAIL_SQL = PAYROLL_CTES + """
SELECT x.employee_id, x.week_start, x.op_date, x.movement_type, strftime(x.op_date, '%d/%m/%Y') AS line_date,
       strftime(a.clock_in, '%H:%M:%S') AS clock_in_time, strftime(a.clock_out, '%H:%M:%S') AS clock_out_time,
       m.name AS movement_name, x.hours, x.amount
FROM earn x
JOIN (SELECT id, min(name) AS name FROM movement_types WHERE action = 'C' GROUP BY id) m ON m.id = x.movement_type
JOIN att a ON a.employee_id = x.employee_id AND a.op_date = x.op_date
"""

WEEKLY_DEDUCTION_DETAIL_SQL = PAYROLL_CTES + """
SELECT l.employee_id, l.week_start, l.deduction_type_id, d.name AS deduction_name,
       CASE WHEN d.is_percent THEN CAST(CAST(d.rate * 100 AS DECIMAL(10,4)) AS VARCHAR) END AS percent_text, l.amount
FROM ledger l JOIN ded_types d ON d.deduction_type_id = l.deduction_type_id
WHERE l.movement_id IN (5, 6, 7, 8)
"""

MONTHLY_STATEMENTS_SQL = PAYROLL_CTES + """
SELECT t.employee_id, t.month_start, strftime(t.month_start, '%d/%m/%Y') AS month_start_text,
       strftime(m.month_end, '%d/%m/%Y') AS month_end_text, t.gross, t.deductions, t.net
FROM mtotals t LEFT JOIN months m ON m.month_start = t.month_start
"""

MONTHLY_DEDUCTION_DETAIL_SQL = PAYROLL_CTES + """
SELECT x.employee_id, x.month_start, x.deduction_type_id, d.name AS deduction_name,
       CASE WHEN d.is_percent THEN CAST(CAST(d.rate * 100 AS DECIMAL(10,4)) AS VARCHAR) END AS percent_text, x.amount
FROM mdeds x JOIN ded_types d ON d.deduction_type_id = x.deduction_type_id
"""

STATEMENT_SPAN_SQL = PAYROLL_CTES + """
SELECT employee_id, 'weekly' AS grain, min(week_start) AS first_start, max(week_end) AS last_end
FROM wsheets GROUP BY employee_id
UNION ALL
SELECT s.employee_id, 'monthly', min(s.month_start), max(m.month_end)
FROM msheets s JOIN months m ON m.month_start = s.month_start GROUP BY s.employee_id
"""

YEAR_TO_DATE_PAY_SQL = PAYROLL_CTES + """
SELECT c.employee_id, c.week_start,
  CAST((SELECT sum(p.gross) FROM closed_net p WHERE p.employee_id = c.employee_id AND p.is_closed
        AND year(p.week_end) = year(c.week_end) AND p.week_start <= c.week_start) AS DECIMAL(19,4)) AS ytd_gross,
  CAST((SELECT sum(p.deductions) FROM closed_net p WHERE p.employee_id = c.employee_id AND p.is_closed
        AND year(p.week_end) = year(c.week_end) AND p.week_start <= c.week_start) AS DECIMAL(19,4)) AS ytd_deductions,
  CAST((SELECT sum(p.net) FROM closed_net p WHERE p.employee_id = c.employee_id AND p.is_closed
        AND year(p.week_end) = year(c.week_end) AND p.week_start <= c.week_start) AS DECIMAL(19,4)) AS ytd_net
FROM closed_net c WHERE c.is_closed
"""

HEADCOUNT_BY_WEEK_SQL = PAYROLL_CTES + """
SELECT w.week_start, e.position, count(*) AS employees,
       count(*) FILTER (WHERE e.terminated_on BETWEEN w.week_start AND w.week_end) AS terminations
FROM wsheets w JOIN empt e USING (employee_id) GROUP BY 1, 2
"""

DEDUCTION_REMITTANCE_BY_MONTH_SQL = PAYROLL_CTES + """
SELECT deduction_type_id, CAST(date_trunc('month', line_date) AS DATE) AS month, min(movement_id) AS movement_id,
       count(DISTINCT employee_id) AS employees, count(*) AS lines, CAST(sum(amount) AS DECIMAL(19,4)) AS amount
FROM ledger GROUP BY 1, 2
"""

ENROLMENT_CENSUS_BY_WEEK_SQL = PAYROLL_CTES + """
SELECT w.week_start, i.deduction_type_id, count(DISTINCT i.employee_id) AS employees
FROM weeks w JOIN intervals i
  ON i.valid_from <= w.week_end AND (i.valid_to IS NULL OR i.valid_to >= w.week_end)
GROUP BY 1, 2
"""

PAID_AFTER_TERMINATION_SQL = PAYROLL_CTES + """
SELECT x.employee_id, x.op_date, x.movement_type, e.terminated_on, x.amount
FROM earn x JOIN empt e USING (employee_id) WHERE e.terminated_on < x.op_date
"""

TOP_OVERTIME_EMPLOYEES_SQL = PAYROLL_CTES + """
SELECT month, CAST(rank AS INTEGER) AS rank, employee_id, overtime_hours FROM (
  SELECT month, employee_id, overtime_hours,
         row_number() OVER (PARTITION BY month ORDER BY overtime_hours DESC, employee_id) AS rank
  FROM (SELECT CAST(date_trunc('month', op_date) AS DATE) AS month, employee_id, CAST(sum(hours) AS BIGINT) AS overtime_hours
        FROM earn WHERE movement_type IN (2, 3) GROUP BY 1, 2)
  WHERE overtime_hours > 0)
WHERE rank <= 10
"""

BANK_PAYMENT_FILE_SQL = WITH_EDITS + """
SELECT c.employee_id, c.week_start, r.bank_account, c.week_end AS pay_date, c.net AS amount
FROM closed_net c LEFT JOIN records r USING (employee_id) WHERE c.is_closed AND c.net > 0
"""

FAILED_LOGINS_BY_IP_DAY_SQL = PAYROLL_CTES + """
SELECT a.ip, CAST(a.attempted_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM (SELECT username, credential_digest FROM accounts
                        UNION ALL SELECT username, password_digest FROM emp) u
         WHERE lower(u.username) = lower(a.username) AND u.credential_digest = a.credential_digest)) AS failures,
       count(DISTINCT a.username) AS usernames
FROM login_attempts a GROUP BY 1, 2
"""

PORTAL_USAGE_DAILY_SQL = """
SELECT CAST(requested_at AS DATE) AS day, kind, count(*) AS requests, count(DISTINCT actor) AS actors
FROM portal_requests GROUP BY 1, 2
"""

PUNCH_ANOMALIES_SQL = PAYROLL_CTES + """
SELECT employee_id, op_date, clock_out < clock_in AS reversed,
       date_diff('second', clock_in, clock_out) > 16 * 3600 AS long_span,
       CAST(clock_in AS DATE) <> op_date AS off_day
FROM att
WHERE clock_out < clock_in OR date_diff('second', clock_in, clock_out) > 16 * 3600 OR CAST(clock_in AS DATE) <> op_date
"""

SHIFT_ASSIGNMENT_GAPS_SQL = PAYROLL_CTES + """
SELECT w.employee_id, w.week_start,
       (SELECT count(*) FROM punch_s p WHERE p.document = w.employee_id
          AND p.op_date BETWEEN w.week_start AND w.week_start + 6) AS punches
FROM wsheets w
WHERE NOT EXISTS (SELECT 1 FROM ashift a WHERE a.employee_id = w.employee_id AND a.week_start = w.week_start)
"""

LABOUR_COST_BY_POSITION_MONTH_SQL = PAYROLL_CTES + """
SELECT position, month, ordinary_amount, overtime_amount, double_amount,
       CAST(ordinary_amount + overtime_amount + double_amount AS DECIMAL(19,4)) AS total_amount, employees
FROM (
  SELECT e.position, CAST(date_trunc('month', x.op_date) AS DATE) AS month,
    CAST(coalesce(sum(x.amount) FILTER (WHERE x.movement_type = 1), 0) AS DECIMAL(19,4)) AS ordinary_amount,
    CAST(coalesce(sum(x.amount) FILTER (WHERE x.movement_type = 2), 0) AS DECIMAL(19,4)) AS overtime_amount,
    CAST(coalesce(sum(x.amount) FILTER (WHERE x.movement_type = 3), 0) AS DECIMAL(19,4)) AS double_amount,
    count(DISTINCT x.employee_id) AS employees
  FROM earn x JOIN emp e USING (employee_id) GROUP BY 1, 2)
"""

OVERTIME_BY_SHIFT_WEEK_SQL = PAYROLL_CTES + """
SELECT week_start, shift_type_id, punches, ordinary_hours, overtime_hours, double_hours,
       CASE WHEN ordinary_hours + overtime_hours + double_hours <> 0
            THEN (overtime_hours + double_hours) / (ordinary_hours + overtime_hours + double_hours) END AS overtime_share
FROM (
  SELECT week_start, shift_type_id, count(*) AS punches, CAST(sum(ordinary_hours) AS BIGINT) AS ordinary_hours,
    CAST(sum(CASE WHEN NOT is_double THEN coalesce(overtime_hours, 0) ELSE 0 END) AS BIGINT) AS overtime_hours,
    CAST(sum(CASE WHEN is_double THEN coalesce(overtime_hours, 0) ELSE 0 END) AS BIGINT) AS double_hours
  FROM hrs GROUP BY 1, 2)
"""

DOUBLE_TIME_BY_DATE_SQL = PAYROLL_CTES + """
SELECT CAST(h.shift_end AS DATE) AS shift_end_date,
       CAST(h.shift_end AS DATE) IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) AS is_holiday,
       isodow(h.shift_end) = 7 AS is_sunday, count(*) AS lines, CAST(sum(x.hours) AS BIGINT) AS hours,
       CAST(sum(x.amount) AS DECIMAL(19,4)) AS amount
FROM earn x JOIN hrs h ON h.employee_id = x.employee_id AND h.op_date = x.op_date
WHERE x.movement_type = 3 GROUP BY 1, 2, 3
"""

NEGATIVE_NET_WEEKS_SQL = PAYROLL_CTES + """
SELECT employee_id, week_start, gross, deductions, net FROM closed_net WHERE is_closed AND net < 0
"""

LATE_PUNCH_REPORT_SQL = WITH_OUTCOMES + """
SELECT p.feed_file, p.op_date, p.pos, p.document, CAST(p.cin AS DATE) AS clock_date,
       CAST(date_diff('day', CAST(p.cin AS DATE), p.op_date) AS INTEGER) AS days_late, o.code
FROM (SELECT d.*, CASE WHEN regexp_full_match(d.clock_in, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
                       THEN try_strptime(replace(d.clock_in, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS cin
      FROM punch_d d) p
LEFT JOIN outcomes o ON o.kind = 'punch' AND o.feed_file = p.feed_file AND o.op_date = p.op_date AND o.pos = p.pos
WHERE p.cin IS NOT NULL AND p.op_date > CAST(p.cin AS DATE)
"""

OUTCOME_COUNTS_BY_DAY_SQL = WITH_OUTCOMES + """
SELECT kind, op_date, code, count(*) AS operations FROM outcomes GROUP BY 1, 2, 3
"""

REPEATED_FEED_ROWS_SQL = """
SELECT kind, feed_file, op_date, pos, count(*) AS copies FROM (
  SELECT 'hire' AS kind, feed_file, op_date, pos FROM hire_ops
  UNION ALL SELECT 'termination', feed_file, op_date, pos FROM termination_ops
  UNION ALL SELECT 'enrol', feed_file, op_date, pos FROM enrol_ops
  UNION ALL SELECT 'unenrol', feed_file, op_date, pos FROM unenrol_ops
  UNION ALL SELECT 'shift', feed_file, op_date, pos FROM shift_ops
  UNION ALL SELECT 'punch', feed_file, op_date, pos FROM punch_ops)
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

SHEETS_WITHOUT_PUNCHES_SQL = PAYROLL_CTES + """
SELECT c.employee_id, c.week_start, c.is_closed, c.deductions,
       EXISTS (SELECT 1 FROM ashift a WHERE a.employee_id = c.employee_id AND a.week_start = c.week_start) AS has_shift
FROM closed_net c
WHERE NOT EXISTS (SELECT 1 FROM earn x WHERE x.employee_id = c.employee_id AND x.week_start = c.week_start)
"""

EARNINGS_LEDGER_KEEP_ALL_SQL = PAYROLL_CTES.replace(
    "punch_s AS (SELECT * FROM punch_d WHERE document IS NOT NULL\n  QUALIFY row_number() OVER (PARTITION BY op_date, document ORDER BY feed_file, pos) = 1)",
    "punch_s AS (SELECT * FROM punch_d WHERE document IS NOT NULL)",
).replace(
    "SELECT p.document AS employee_id, p.op_date, p.week_start,",
    "SELECT p.document AS employee_id, p.op_date, p.feed_file, p.pos, p.week_start,",
).replace(
    "SELECT employee_id, op_date, week_start, clock_in, clock_out, hourly_rate, shift_type_id, end_minute, shift_end,",
    "SELECT employee_id, op_date, feed_file, pos, week_start, clock_in, clock_out, hourly_rate, shift_type_id, end_minute, shift_end,",
) + """
SELECT employee_id, op_date, feed_file, pos, week_start, 1 AS movement_type, ordinary_hours AS hours,
       CAST(ordinary_hours * hourly_rate AS DECIMAL(19,4)) AS amount
FROM hrs
UNION ALL
SELECT employee_id, op_date, feed_file, pos, week_start, CASE WHEN is_double THEN 3 ELSE 2 END, overtime_hours,
       CAST(overtime_hours * hourly_rate * CASE WHEN is_double THEN 2.0 ELSE 1.5 END AS DECIMAL(19,4))
FROM hrs WHERE has_overtime
"""

DEDUCTION_HISTORY_BY_EMPLOYEE_SQL = PAYROLL_CTES + """
SELECT i.employee_id, i.deduction_type_id, i.valid_from, i.feed_file, i.pos, i.valid_to,
       count(l.amount) AS weeks_charged, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(19,4)) AS amount_charged,
       min(l.week_start) AS first_week, max(l.week_start) AS last_week
FROM intervals i
LEFT JOIN chg c ON c.employee_id = i.employee_id AND c.deduction_type_id = i.deduction_type_id
  AND c.valid_from = i.valid_from AND c.feed_file IS NOT DISTINCT FROM i.feed_file AND c.pos IS NOT DISTINCT FROM i.pos
LEFT JOIN ledger l ON l.employee_id = c.employee_id AND l.week_start = c.week_start AND l.deduction_type_id = c.deduction_type_id
GROUP BY i.employee_id, i.deduction_type_id, i.valid_from, i.feed_file, i.pos, i.valid_to
"""

HOURS_BY_EMPLOYEE_MONTH_SQL = PAYROLL_CTES + """
SELECT employee_id, CAST(date_trunc('month', op_date) AS DATE) AS month,
  CAST(coalesce(sum(hours) FILTER (WHERE movement_type = 1), 0) AS BIGINT) AS ordinary_hours,
  CAST(coalesce(sum(hours) FILTER (WHERE movement_type = 2), 0) AS BIGINT) AS overtime_hours,
  CAST(coalesce(sum(hours) FILTER (WHERE movement_type = 3), 0) AS BIGINT) AS double_hours,
  CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 1), 0) AS DECIMAL(19,4)) AS ordinary_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 2), 0) AS DECIMAL(19,4)) AS overtime_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 3), 0) AS DECIMAL(19,4)) AS double_amount,
  CAST(sum(amount) AS DECIMAL(19,4)) AS total_amount
FROM earn GROUP BY 1, 2
"""

PAY_MONTH_HOURS_BY_EMPLOYEE_SQL = PAYROLL_CTES + """
SELECT e.employee_id, s.month_start,
  CAST(coalesce(sum(hours) FILTER (WHERE movement_type = 1), 0) AS BIGINT) AS ordinary_hours,
  CAST(coalesce(sum(hours) FILTER (WHERE movement_type = 2), 0) AS BIGINT) AS overtime_hours,
  CAST(coalesce(sum(hours) FILTER (WHERE movement_type = 3), 0) AS BIGINT) AS double_hours,
  CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 1), 0) AS DECIMAL(19,4)) AS ordinary_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 2), 0) AS DECIMAL(19,4)) AS overtime_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE movement_type = 3), 0) AS DECIMAL(19,4)) AS double_amount,
  CAST(sum(amount) AS DECIMAL(19,4)) AS total_amount
FROM earn e JOIN (SELECT employee_id, week_start, month_start FROM wsheets) s
  ON s.employee_id = e.employee_id AND s.week_start = e.week_start
GROUP BY 1, 2
"""

PAYROLL_JOURNAL_SQL = PAYROLL_CTES + """,
posted AS (
  SELECT employee_id, week_start, 'earning' AS entry, movement_type AS type_id, amount AS debit, 0 AS credit FROM earn
  UNION ALL SELECT employee_id, week_start, 'deduction', deduction_type_id, 0, amount FROM ledger
  UNION ALL SELECT employee_id, week_start, 'net_pay', NULL, 0, net FROM closed_net)
SELECT c.week_end AS posting_date, m.position, p.entry, CAST(p.type_id AS INTEGER) AS type_id,
       CAST(sum(p.debit) AS DECIMAL(19,4)) AS debit, CAST(sum(p.credit) AS DECIMAL(19,4)) AS credit
FROM posted p
JOIN closed_net c ON c.employee_id = p.employee_id AND c.week_start = p.week_start AND c.is_closed
JOIN emp m ON m.employee_id = p.employee_id
GROUP BY 1, 2, 3, 4
"""

PORTAL_ACCESS_BREACHES_SQL = PAYROLL_CTES + """,
holders AS (
  SELECT lower(username) AS who, role, CAST(NULL AS VARCHAR) AS employee_id FROM accounts
  UNION ALL SELECT lower(username), 2, employee_id FROM emp),
asked AS (
  SELECT *, last_value(CASE WHEN kind = 'impersonate' THEN 'as ' || coalesce(employee_id, '') WHEN kind = 'logout' THEN 'out' END IGNORE NULLS)
    OVER (PARTITION BY lower(actor) ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS session
  FROM portal_requests),
judged AS (
  SELECT request_id, requested_at, kind, actor, employee_id,
    CASE WHEN lower(actor) NOT IN (SELECT who FROM holders WHERE who IS NOT NULL) THEN 'unknown_actor'
         WHEN kind = 'logout' THEN NULL
         WHEN kind IN ('employee_search', 'impersonate')
           THEN CASE WHEN lower(actor) NOT IN (SELECT who FROM holders WHERE role = 1 AND who IS NOT NULL) THEN 'not_admin' END
         WHEN EXISTS (SELECT 1 FROM holders h WHERE h.who = lower(a.actor) AND h.employee_id = a.employee_id) THEN NULL
         WHEN lower(actor) NOT IN (SELECT who FROM holders WHERE role = 1 AND who IS NOT NULL) THEN 'other_employee'
         WHEN coalesce(session = 'as ' || employee_id, FALSE) THEN NULL
         ELSE 'not_impersonating' END AS breach
  FROM asked a)
SELECT request_id, requested_at, kind, actor, employee_id, breach FROM judged WHERE breach IS NOT NULL
"""
