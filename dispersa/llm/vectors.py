"""Vector columns as whole numbers, so that sums over them are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components beyond this many steps count as this many.  Sums of squared
#: differences then fit in 64 bits for vectors of up to 2,000 components.
MOST_STEPS = 1 << 25


def complete(vector: Column) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def whole_steps(vector: Column, steps: float) -> Column:
    """Each component as a number of whole steps, of which ``steps`` make one."""
    def count(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * F.lit(float(steps))), F.lit(MOST_STEPS)), F.lit(-MOST_STEPS)).cast("int")

    return F.transform(vector, count)
