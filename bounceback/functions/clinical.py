"""Row-level clinical rules for the readmission study."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bounceback.functions.integers import flag
from bounceback.functions.times import whole_days

READMISSION_WINDOW_DAYS = 30
POLYPHARMACY_MINIMUM = 5
DECISION_THRESHOLD = 0.5
DAYS_PER_YEAR = 365.25

_SATURDAY = 5


def readmission_flag(
    days_to_next: Column, window: int = READMISSION_WINDOW_DAYS
) -> Column:
    """Flag readmissions 1 to ``window`` whole days after discharge; same-day readmissions are 0."""
    return flag(days_to_next.between(1, window))


def age_in_years(birthdate: Column, moment: Column) -> Column:
    """Return the age at ``moment``, computed as whole days since birth divided by 365.25."""
    return whole_days(birthdate, moment) / F.lit(DAYS_PER_YEAR)


def weekend_flag(moment: Column) -> Column:
    """Return 1 for Saturday or Sunday, and 0 for other days or a null timestamp."""
    return flag(F.weekday(moment) >= _SATURDAY)


def polypharmacy_flag(
    medications: Column, minimum: int = POLYPHARMACY_MINIMUM
) -> Column:
    """Return 1 if the medication count is at least ``minimum``, else 0. Nulls propagate."""
    return (medications >= minimum).cast("int")


def threshold_predict(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return the predicted label: 1 (readmission) if ``score`` is at or above ``threshold``."""
    return (score >= threshold).cast("int")
