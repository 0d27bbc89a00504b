"""Column-level building blocks: dates, text, hashing and JSON typing.

All of them return Spark ``Column`` expressions, so they run inside the JVM
and inside whole-stage code generation where Spark supports it.
"""

from vitae.functions.dates import (
    calendar_months,
    calendar_tenure_label,
    day_count_label,
    iso_day,
    is_iso_shaped,
    job_day,
    next_month_day,
    period_of,
)
from vitae.functions.hashing import minhash_value, minhash_signature
from vitae.functions.text import strip_unicode, words

__all__ = [
    "calendar_months",
    "calendar_tenure_label",
    "day_count_label",
    "iso_day",
    "is_iso_shaped",
    "job_day",
    "next_month_day",
    "period_of",
    "minhash_value",
    "minhash_signature",
    "strip_unicode",
    "words",
]
