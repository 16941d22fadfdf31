"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates a common subexpression in every conditional branch that references it, which
    multiplies the cost of parsing or regex matching. A lambda argument is evaluated only once.
    """
    return transform(array(value), lambda x: body(x))[0]
