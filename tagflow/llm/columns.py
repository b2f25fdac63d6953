"""Column expressions that the built-in functions lack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with `value` computed once, also where body uses it inside a
    function that runs for every element of an array."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def running_totals(values: Column, doublings: int = 24) -> Column:
    """Totals up to and including each element of an array of up to
    2**doublings numbers. Each step adds the totals of twice as many elements,
    so a long array takes n log n steps instead of n**2."""

    def step(distance: int) -> Callable[[Column], Column]:
        return lambda a: F.when(F.size(a) > distance, F.transform(a, lambda x, i: x + F.coalesce(F.get(a, i - distance), F.lit(0)))).otherwise(a)

    for k in range(doublings):
        values = let(values, step(1 << k))
    return values
