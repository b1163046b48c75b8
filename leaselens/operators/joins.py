"""Join helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension table is shipped to every executor.  A MAC
# prefix registry has tens of thousands of rows; a device table does not fit.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count is one small job over a dimension table.  Above the bound the
    plain DataFrame is returned and the join shuffles (or adaptive execution
    broadcasts it anyway if its runtime size is below the threshold).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
