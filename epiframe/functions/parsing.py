"""Column expressions that turn raw feed and reference-file text into typed values.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``, so the
work stays inside the JVM and whole-stage code generation. Invalid text becomes null
instead of raising, which lets the validation jobs attach a reject reason to the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiframe.functions.columns import ColumnOrName, as_column

# A report date: four-digit year, month and day of one or two digits, separated by slashes.
REPORT_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
REPORT_DATE_FORMAT = "yyyy/M/d"
# Age labels only matter through their runs of ASCII digits.
DIGIT_RUN_PATTERN = r"[0-9]+"
# Band suffix used when an age label carries a single number, such as "A80+".
OPEN_BAND_SUFFIX = "80_pl"
# Group id given to a line whose age label has no usable band.
UNKNOWN_GROUP_ID = "-1"
# District codes of the capital's boroughs, merged into the capital's own district.
CAPITAL_DISTRICT = 11000
CAPITAL_BOROUGH_RANGE = (11000, 11999)


def int_text(col: ColumnOrName) -> Column:
    """Read integer text as a 32-bit integer; anything else gives null.

    Accepted: an optional sign and ASCII digits, with blanks around them. Rejected
    (null): empty text, decimals such as ``1.0``, words, non-ASCII digits and values
    outside the signed 32-bit range. This is exactly what a strict ``try_cast`` to
    ``int`` accepts, so no pattern match is needed.
    """
    return as_column(col).try_cast("int")


def is_int_text(col: ColumnOrName) -> Column:
    """True when ``col`` is integer text in the sense of :func:`int_text`."""
    return int_text(col).isNotNull()


def parse_report_date(col: ColumnOrName) -> Column:
    """Date spelt by the first ten characters of the text, or null.

    The prefix must be exactly ``yyyy/M/d`` (month and day may be unpadded) and name a
    real calendar date; the time part after it is ignored. Other layouts such as
    ``2020-04-14`` or ``14.04.2020``, impossible days and empty text give null.
    """
    head = F.substring(as_column(col), 1, 10)
    return F.when(head.rlike(REPORT_DATE_PATTERN), F.try_to_date(head, REPORT_DATE_FORMAT))


def age_digit_runs(age_group: ColumnOrName) -> Column:
    """The maximal runs of ASCII digits in an age label, as an array of text."""
    return F.regexp_extract_all(as_column(age_group), F.lit(DIGIT_RUN_PATTERN), 0)


def group_id_from_runs(sex: ColumnOrName, age_group: ColumnOrName, runs: ColumnOrName) -> Column:
    """Group id from the sex letter and the digit runs of the age label.

    Split from :func:`derive_group_id` so that a projection can compute the runs once
    and refer to them three times.
    """
    sex_c, age_c, runs_c = as_column(sex), as_column(age_group), as_column(runs)
    n_runs = F.size(runs_c)
    return (
        F.when(sex_c.isNull() | age_c.isNull(), F.lit(None).cast("string"))
        .when(n_runs == 2, F.concat(F.lower(sex_c), F.get(runs_c, 0), F.lit("_"), F.get(runs_c, 1)))
        .when(n_runs == 1, F.concat(F.lower(sex_c), F.lit(OPEN_BAND_SUFFIX)))
        .otherwise(F.lit(UNKNOWN_GROUP_ID))
    )


def derive_group_id(sex: ColumnOrName, age_group: ColumnOrName) -> Column:
    """Demographic group id from the sex letter and the age label.

    The id is the lower-cased sex followed by the band read from the label's runs of
    ASCII digits: two runs give ``first_second`` as written, a single run gives the
    open top band ``80_pl``, and any other label makes the whole id ``-1``. A null sex
    or label gives null. Whether the id names a real group is checked elsewhere.
    """
    return group_id_from_runs(sex, age_group, age_digit_runs(age_group))


def merge_district_range(
    district: ColumnOrName,
    low: int = CAPITAL_BOROUGH_RANGE[0],
    high: int = CAPITAL_BOROUGH_RANGE[1],
    into: int = CAPITAL_DISTRICT,
) -> Column:
    """Map integer district ids in ``[low, high]`` to ``into``; others pass unchanged."""
    d = as_column(district)
    return F.when(d.between(low, high), F.lit(into)).otherwise(d)


def positive_or_zero(col: ColumnOrName) -> Column:
    """A count above zero, else 0 (corrections and zeros are not netted)."""
    c = as_column(col)
    return F.when(c > 0, c).otherwise(F.lit(0)).cast("int")


def positive_or_null(col: ColumnOrName) -> Column:
    """A count above zero, else null: the value of an optional measure record."""
    c = as_column(col)
    return F.when(c > 0, c)


def null_to_zero(col: ColumnOrName) -> Column:
    """Count a missing measure as zero."""
    return F.coalesce(as_column(col), F.lit(0))


def share_ratio(part: ColumnOrName, whole: ColumnOrName, offset: int = 0) -> Column:
    """``part / (whole + offset)`` as a double, null when the denominator is zero."""
    denominator = as_column(whole).cast("double") + F.lit(float(offset))
    return F.try_divide(as_column(part).cast("double"), denominator)
