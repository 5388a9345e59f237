"""Exact money arithmetic and deterministic keyed pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column) -> Column:
    """Round to cents, half-up on the exact decimal value."""
    return F.round(c, 2).cast(MONEY)


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """amount / divisor of two decimals in cents, half-up on the exact quotient; null for a divisor of 0.

    Decimal division rounds to a few places first, which lifts quotients just below
    half a cent; whole-number division of exact terms does not.
    """
    size, by = F.abs(amount), F.nullif(F.abs(divisor), F.lit(0))
    cents = F.call_function("div", F.lit(200) * size + by, F.lit(2) * by)
    signed = F.when((amount < 0) != (divisor < 0), -cents).otherwise(cents)
    return (signed * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY)


def keyed_uniform(seed: int, field: str, key: Column, low: int, high: int) -> Column:
    """A whole number in [low, high] that depends only on (seed, field, key).

    Reruns and any partitioning of the input give the same value, which makes
    back-filled attributes reproducible without a driver-side random sequence.
    """
    span = high - low + 1
    h = F.xxhash64(F.lit(seed), F.lit(field), key.cast("string"))
    return (F.lit(low).cast("bigint") + F.pmod(h, F.lit(span).cast("bigint"))).cast("bigint")


def keyed_choice(seed: int, field: str, key: Column, options: list[str]) -> Column:
    """One of `options`, chosen by a keyed hash as in keyed_uniform."""
    idx = keyed_uniform(seed, field, key, 1, len(options)).cast("int")
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)


def as_double(c: Column) -> Column:
    return c.cast("double")
