"""Array expressions evaluated entirely in the JVM."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    expr,
    from_json,
    lit,
    zip_with,
)

MAX_UNROLLED_LENGTH = 32


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, summing left to right in double precision.

    The sum is unrolled for short vectors so that whole-stage code generation still applies.
    """
    if 0 < length <= MAX_UNROLLED_LENGTH:
        return expr(
            " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
        )
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a zero-based ``index`` as an array of length ``size``."""
    zero = lit(0.0)
    return concat(
        array_repeat(zero, index), array(lit(1.0)), array_repeat(zero, size - 1 - index)
    )


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(
        lit(json.dumps(values)), f"array<{element_type}>", {"mode": "FAILFAST"}
    )
