"""Vector arithmetic on array columns, in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_vector(vector: Column) -> Column:
    """L2-normalize a vector and cast it to floats. A zero vector stays zero."""

    def normalize(squared_norm: Column) -> Column:
        normalized = F.transform(vector, lambda x: x / F.sqrt(squared_norm))
        return (
            F.when(squared_norm > 0, normalized).otherwise(vector).cast("array<float>")
        )

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x, normalize
    )


def has_direction(vector: Column) -> Column:
    """Check whether the vector is non-null and has a nonzero element."""
    return F.coalesce(
        (F.array_max(vector) > 0) | (F.array_min(vector) < 0), F.lit(False)
    )
