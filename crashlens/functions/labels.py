"""Label rules and scalar expressions over crash records.

Everything here returns a :class:`pyspark.sql.Column`, so the rules run
inside Spark's generated code and reach the Parquet scan as pushed filters
where Spark can push them. Labels are compared exactly unless a function
says otherwise: ``MALE``, ``Male`` and ``MALE `` are three different values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels that stand for a missing value in the category columns.
MISSING_LABELS = ("NA", "UNKNOWN", "NOT REPORTED")

# Licence types that do not show a known licence.
UNKNOWN_LICENCE = ("NA", "UNKNOWN")

# Licence types that count as a valid driving licence.
VALID_LICENCE = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.", "OCCUPATIONAL")

# Person types that drive their unit.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")

# Damage-scale labels counted as heavy damage (above level four).
HIGH_DAMAGE = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Damaged-property labels meaning that no property was damaged.
NO_PROPERTY_DAMAGE = ("NONE", "NONE1")

INSURED = "PROOF OF LIABILITY INSURANCE"

_WS = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_(c), _WS, "")


def normal_form(c: str | Column) -> Column:
    """Trimmed, upper-cased form of a label; inner spaces are kept."""
    return F.upper(strip_ws(c))


def lenient_int(c: str | Column) -> Column:
    """Read text as a 32-bit integer the lenient way, NULL when it is not one.

    After trimming white space, an optional sign, digits and an optional
    fraction give the integer part ('98' is 98, '9.5' is 9, '5.' is 5, '.' is
    0, '-7' is -7) provided at least one digit or point is present. Anything
    else ('TX', '1e2', '0x1F', '1_0', '+', empty) and values outside the
    32-bit range give NULL. This is the reading an ANSI-off integer cast
    gives, built from ANSI-safe expressions so it never raises.
    """
    t = strip_ws(c)
    numeric = t.rlike(r"^[+-]?[0-9]*([.][0-9]*)?$") & t.rlike(r"[0-9.]")
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    return F.when(numeric, F.concat(sign, F.lit("0"), digits).try_cast("int"))


def is_male(c: str | Column = "PRSN_GNDR_ID") -> Column:
    return col_(c) == "MALE"


def is_motorcycle(c: str | Column = "VEH_BODY_STYL_ID") -> Column:
    """Body style text contains MOTORCYCLE, case-sensitive; so 'POLICE
    MOTORCYCLE' matches and 'Motorcycle' does not."""
    return col_(c).contains("MOTORCYCLE")


def is_licensed(c: str | Column = "DRVR_LIC_TYPE_ID") -> Column:
    """Licence type is known: not NULL and not 'NA' or 'UNKNOWN'. Any other
    label passes, 'UNLICENSED' and 'OTHERS' included."""
    return col_(c).isNotNull() & ~col_(c).isin(*UNKNOWN_LICENCE)


def has_valid_licence(c: str | Column = "DRVR_LIC_TYPE_ID") -> Column:
    return col_(c).isin(*VALID_LICENCE)


def is_driver(c: str | Column = "PRSN_TYPE_ID") -> Column:
    return col_(c).isin(*DRIVER_TYPES)


def killed_driver_no_airbag() -> Column:
    """A driver (exactly 'DRIVER'; motorcycle drivers have no airbag) who was
    killed, with a positive death counter, and whose airbag did not deploy."""
    return (
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        & (F.col("DEATH_CNT") > 0)
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )


def with_casualty() -> Column:
    """The unit has an injury or a death credited; a NULL counter is false."""
    return (F.col("TOT_INJRY_CNT") > 0) | (F.col("DEATH_CNT") > 0)


def casualties() -> Column:
    """Injured plus killed persons credited to a unit, NULL counting 0."""
    return F.coalesce(F.col("TOT_INJRY_CNT"), F.lit(0)) + F.coalesce(F.col("DEATH_CNT"), F.lit(0))


def severe_damage_report_rule() -> Column:
    """Heavy damage on scale 1, or heavy damage on scale 2 with liability
    insurance: the insurance test binds to the second scale only."""
    return F.col("VEH_DMAG_SCL_1_ID").isin(*HIGH_DAMAGE) | (
        F.col("VEH_DMAG_SCL_2_ID").isin(*HIGH_DAMAGE) & (F.col("FIN_RESP_TYPE_ID") == INSURED)
    )


def insured_severe_damage() -> Column:
    """Heavy damage on either scale, and liability insurance shown."""
    return (
        F.col("VEH_DMAG_SCL_1_ID").isin(*HIGH_DAMAGE) | F.col("VEH_DMAG_SCL_2_ID").isin(*HIGH_DAMAGE)
    ) & (F.col("FIN_RESP_TYPE_ID") == INSURED)


def no_property_damage(c: str | Column = "DAMAGED_PROPERTY") -> Column:
    return col_(c).isin(*NO_PROPERTY_DAMAGE)


def real_property_damage(c: str | Column = "DAMAGED_PROPERTY") -> Column:
    """A damages entry that reports damaged property."""
    return col_(c).isNotNull() & ~col_(c).isin(*NO_PROPERTY_DAMAGE)


def mentions_speed(c: str | Column = "CHARGE") -> Column:
    """Charge text contains 'SPEED', case-sensitive, anywhere in the text."""
    return col_(c).contains("SPEED")


def alcohol_result(c: str | Column = "PRSN_ALC_RSLT_ID") -> Column:
    """Normalised alcohol test result ('POSITIVE', 'NEGATIVE', other)."""
    return F.upper(F.trim(col_(c)))


def is_missing_label(c: str | Column) -> Column:
    return col_(c).isin(*MISSING_LABELS)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
