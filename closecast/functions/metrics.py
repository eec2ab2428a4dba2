"""Aggregate metrics over prediction errors. Null errors are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, sqrt


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Compute the root mean squared error, bounded below by the MAE to guard against rounding error."""
    return greatest(sqrt(avg(error * error)), mae(error))


def sqrt_rmse(error: Column) -> Column:
    """Compute the square root of the RMSE, for comparison with scorecards that report this value as their RMSE."""
    return sqrt(rmse(error))


def mae_and_rmse(error: Column, prefix: str = "") -> list[Column]:
    """Return the aggregate columns `<prefix>mae` and `<prefix>rmse`."""
    return [mae(error).alias(f"{prefix}mae"), rmse(error).alias(f"{prefix}rmse")]
