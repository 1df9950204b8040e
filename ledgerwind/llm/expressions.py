"""Building blocks for work on arrays and spans that stays inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    A plain column would be inlined by the optimizer, and then computed again for every element of an array.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, kind: str = "long") -> Column:
    """The sum of an array; zero if it is empty."""
    return F.aggregate(
        values, F.lit(0).cast(kind), lambda so_far, value: so_far + value
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, by doubling strides: appending one by one would take quadratic time."""

    def with_earlier(so_far: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            so_far,
            lambda value, at: F.when(
                at >= stride, combine(F.get(so_far, at - stride), value)
            ).otherwise(value),
        )

    def scan(bound: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(bound) + 1).cast("int")),
            bound,
            with_earlier,
        )

    return let(values, scan)


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
