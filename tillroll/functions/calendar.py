"""Calendar labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the monthly store report shows them.
SPANISH_MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# English month names, January to December.
ENGLISH_MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English weekday names, Monday first.
ENGLISH_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_name(month: Column, names: list[str]) -> Column:
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), month.cast("int"))


def weekday_number(d: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def weekday_name(d: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(n) for n in ENGLISH_WEEKDAYS]), weekday_number(d))
