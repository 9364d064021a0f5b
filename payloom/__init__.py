"""payloom: payroll and time-and-attendance analytics on Apache Spark.

The engine turns a payroll catalog and a dated operation feed (hires,
terminations, deduction enrolments and ends, weekly shift assignments and
clock punches) into employees, a Friday-to-Thursday pay calendar, weekly and
monthly sheets, an earnings ledger, a deduction ledger, closed weeks, monthly
totals, statements and an audit trail.

Every step is a set-based DataFrame transformation over all employees and
periods at once; see :class:`payloom.plans.payroll.PayrollPlan` for the wiring
and :mod:`payloom.plans.jobs` for one runnable job per report or table.
"""

from payloom.rules import Rules

__all__ = ["Rules"]
