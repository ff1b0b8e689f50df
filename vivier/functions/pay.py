"""Parse pay from France Travail's free-text salary descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statutory paid hours per month for full-time work in France.
HOURS_PER_MONTH = 151.67

_AMOUNT_PATTERN = r"([0-9]+(?:[.,][0-9]+)?) Euros"
_PAY_PATTERN = (
    rf"\A(Mensuel|Annuel|Horaire) de {_AMOUNT_PATTERN}(?: à {_AMOUNT_PATTERN})?"
)


def parse_pay_period(text: Column | str) -> Column:
    """Extract the pay period (Mensuel, Annuel or Horaire), or null if the text has no amount."""
    return F.nullif(F.regexp_extract(text, _PAY_PATTERN, 1), F.lit(""))


def parse_pay_amounts(text: Column | str) -> tuple[Column, Column]:
    """Extract both amounts of a pay range, each null if missing. Supports decimal commas."""
    first, second = (
        F.translate(F.regexp_extract(text, _PAY_PATTERN, group), ",", ".")
        for group in (2, 3)
    )
    return first.try_cast("double"), second.try_cast("double")


def to_monthly_amount(amount: Column, period: Column) -> Column:
    """Convert an amount per ``period`` to a monthly amount."""
    return (
        F.when(period == "Annuel", amount / 12)
        .when(period == "Horaire", amount * HOURS_PER_MONTH)
        .otherwise(amount)
    )
