"""Labels used by the business rules. Matching is exact, including case and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email statuses in their typical lifecycle order.
EMAIL_STATUSES = ("Sent", "Delivered", "Opened", "Clicked", "Bounced", "Unsubscribed")

# Call record types that count towards attainment.
CALL_TYPES = ("Planned", "Actual")


def is_sent() -> Column:
    """Return true for email send events."""
    return F.expr("activity_status = 'Sent'")


def is_delivered() -> Column:
    """Return true for email delivery events."""
    return F.expr("activity_status = 'Delivered'")


def is_opened() -> Column:
    """Return true for email open events."""
    return F.expr("activity_status = 'Opened'")


def is_unsubscribed() -> Column:
    """Return true for email unsubscribe events."""
    return F.expr("activity_status = 'Unsubscribed'")


def is_planned_call() -> Column:
    """Return true for records of planned calls."""
    return F.expr("record_type = 'Planned'")


def is_actual_call() -> Column:
    """Return true for records of completed calls."""
    return F.expr("record_type = 'Actual'")


def is_active() -> Column:
    """Return true for canonical roster records with Active status."""
    return F.expr("status = 'Active'")


def is_delete() -> Column:
    """Return true if an update or restatement is a delete. A null flag is treated as an upsert."""
    return F.expr("is_removed IS TRUE")
