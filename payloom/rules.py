"""Business constants of the payroll engine, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Constants that decide how pay is computed.

    ``calendar`` selects how pay weeks map to pay months:

    * ``"first_friday"``: a month runs from the Friday that is day 1 to 7 of a
      calendar month (or the very first pay week) to that calendar month's last
      Thursday; weeks straddling two months belong to none.
    * ``"contiguous"``: every week belongs to the calendar month of its closing
      Thursday, so months hold four or five weeks.
    """

    calendar: str = "first_friday"
    # Credit movement types: ordinary hours, normal overtime, double overtime.
    ordinary_movement: int = 1
    overtime_movement: int = 2
    double_movement: int = 3
    # Pay multipliers of those three movement types.
    ordinary_multiplier: Decimal = Decimal("1")
    overtime_multiplier: Decimal = Decimal("1.5")
    double_multiplier: Decimal = Decimal("2")
    # Weeks per month assumed for a fixed deduction when a week has no pay month.
    default_weeks_per_month: int = 4
    # Document type given to every hire.
    hire_document_type: str = "Cedula"
    # Role of employee accounts created at hire.
    employee_role: int = 2
    # Role of administrator accounts.
    admin_role: int = 1

    def __post_init__(self) -> None:
        if self.calendar not in ("first_friday", "contiguous"):
            raise ValueError(f"unknown calendar mode {self.calendar!r}")


# Result codes raised by operations: accepted, unknown user, credential
# mismatch, duplicate employee or unknown position, invalid data, employee not
# found.
CODE_OK = 0
CODE_UNKNOWN_USER = 50001
CODE_BAD_CREDENTIALS = 50002
CODE_DUPLICATE_OR_POSITION = 50004
CODE_INVALID = 50008
CODE_NOT_FOUND = 50012

# Audit event type ids: login success, login failure, logout, employee hired,
# employee edited, employee terminated, employee search, week closed,
# impersonation, deduction enrolled, deduction ended, weekly statements
# viewed, monthly statements viewed, attendance recorded, shift assigned.
EVENT_LOGIN_OK = 1
EVENT_LOGIN_FAILED = 2
EVENT_LOGOUT = 4
EVENT_HIRE = 6
EVENT_EDIT = 8
EVENT_TERMINATION = 10
EVENT_SEARCH = 11
EVENT_WEEK_CLOSED = 14
EVENT_IMPERSONATION = 15
EVENT_ENROL = 18
EVENT_UNENROL = 19
EVENT_WEEKLY_VIEW = 20
EVENT_MONTHLY_VIEW = 21
EVENT_PUNCH = 22
EVENT_SHIFT = 23

# The six operation kinds of the feed, in the order a feed day applies them.
KINDS = ("hire", "termination", "enrol", "unenrol", "shift", "punch")
