"""Offence categories of free-text charges.

Charges are keyed in as free text: short upper-case phrases, their lower-
and mixed-case forms, padding, non-ASCII dashes and spaces, and long
narratives that start with the charge and go on to describe the crash. The
whole text is normalised (upper case, any run of white space or dashes
collapsed) and matched against ordered keyword rules; the first rule that
matches gives the category. Rules are regular expressions evaluated by
Spark, so categorising stays inside generated code.

Narratives mention words such as SPEED while describing the crash, so a
rule is tried on the leading charge phrase (the text before ' - ') first,
and on the whole text only when the phrase matches no rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offence categories and the keyword patterns that select them, in order.
CHARGE_RULES: tuple[tuple[str, str], ...] = (
    ("ALCOHOL OR DRUGS", r"\b(DWI|DUI|INTOXICATED|INTOXICATION|ALCOHOL|DRUNK|OPEN CONTAINER|UNDER THE INFLUENCE)\b"),
    ("LEAVING THE SCENE", r"\b(LEAVING THE SCENE|LEAVE THE SCENE|FAIL TO STOP AND GIVE|FAILED TO STOP AND GIVE|HIT AND RUN)\b"),
    ("SPEEDING", r"SPEED"),
    ("INSURANCE", r"\b(INSURANCE|FINANCIAL RESPONSIBILITY)\b"),
    ("LICENCE", r"\b(LICENSE|LICENCE|UNLICENSED)\b"),
    ("RIGHT OF WAY", r"\b(YIELD|RIGHT OF WAY)\b"),
    ("SIGNALS AND SIGNS", r"\b(RED LIGHT|STOP SIGN|SIGNAL|DISREGARD)"),
    ("UNSAFE MANOEUVRE", r"\b(LANE|FOLLOWING TOO CLOSELY|BACKING|PASSING|TURN)\b"),
    ("RECKLESS DRIVING", r"\b(RECKLESS|RACING)\b"),
    ("SEAT BELT", r"\b(SEAT BELT|SEATBELT|CHILD SAFETY|CHILD RESTRAINT)\b"),
    ("REGISTRATION", r"\b(REGISTRATION|INSPECTION|PLATE)\b"),
)

OTHER = "OTHER"
MISSING = "MISSING"


def normalise_charge(c: str | Column = "CHARGE") -> Column:
    """Upper case, non-breaking spaces and dashes of any kind turned into
    plain ones, runs of white space collapsed, ends trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.upper(col)
    t = F.regexp_replace(t, "[‐-―−]", "-")
    t = F.regexp_replace(t, r"[\s ]+", " ")
    return F.trim(t)


def _categorise(text: Column) -> Column:
    out = None
    for name, pattern in CHARGE_RULES:
        out = F.when(text.rlike(pattern), F.lit(name)) if out is None else out.when(text.rlike(pattern), F.lit(name))
    return out


def charge_category(c: str | Column = "CHARGE") -> Column:
    """Offence category of a charge text; 'MISSING' for NULL or blank text,
    'OTHER' when no rule matches."""
    text = normalise_charge(c)
    phrase = F.trim(F.split(text, " - ", 2)[0])
    return (
        F.when(text.isNull() | (text == ""), F.lit(MISSING))
        .otherwise(F.coalesce(_categorise(phrase), _categorise(text), F.lit(OTHER)))
    )
