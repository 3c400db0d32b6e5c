"""Label rules and scalar column expressions."""

from crashlens.functions import labels
from crashlens.functions.labels import lenient_int, normal_form, strip_ws, utc_date, utc_month

__all__ = ["labels", "lenient_int", "normal_form", "strip_ws", "utc_date", "utc_month"]
