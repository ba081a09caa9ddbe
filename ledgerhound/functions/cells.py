"""Order-preserving buckets that split a global sort into per-bucket sorts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, log1p, signum

BUCKETS_PER_LOG_UNIT = 256
_MAX_BUCKET = 2**15 - 1


def magnitude_bucket(value: Column) -> Column:
    """Return a 16-bit log-scale bucket id that is non-decreasing in `value` and needs no data scan.

    Each bucket has a relative width of about 0.4%. Only magnitudes above 1e55 are clamped to the outermost buckets.
    """
    double_value = value.cast("double")
    log_magnitude = least(
        log1p(F.abs(double_value)) * BUCKETS_PER_LOG_UNIT, lit(_MAX_BUCKET)
    )
    return (signum(double_value) * log_magnitude).cast("short")
