"""Statistics over arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, size, sort_array, transform


def abs_quantile(values: Column, quantile: float) -> Column:
    """Return a quantile of the absolute values, a scale estimate that is robust to outliers."""
    sorted_magnitudes = sort_array(transform(values, lambda value: F.abs(value)))
    return get(sorted_magnitudes, (size(values) * quantile).cast("int"))
