"""Running errors that leave the stream together with each scored record.

Spark's state store keeps three numbers for each partition of the topic: how
many records it has scored, and the sums of their squared and absolute errors.
So the errors carry on after a restart, and one record reaches the next system
with the errors up to it, without a second pass over what is stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.config import ship_by_value

ship_by_value(__name__)

COLUMNS = "partition int, offset long, row_id long, sales double, prediction double"
FIGURES = "n long, mse double, mae double"
STATE = "n long, squared double, absolute double"


def follow(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the running figures to the records of one partition. They pass
    through in Arrow batches; only the three sums are kept."""
    n, squared, absolute = state.get if state.exists else (0, 0.0, 0.0)
    for rows in batches:
        error = (rows["prediction"] - rows["sales"]).to_numpy()
        count = n + np.arange(1, len(rows) + 1)
        squares, sizes = (np.cumsum(np.append(start, each))[1:] for start, each in ((squared, error**2), (absolute, abs(error))))
        yield rows.assign(n=count, mse=squares / count, mae=sizes / count)
        if len(rows):
            n, squared, absolute = int(count[-1]), float(squares[-1]), float(sizes[-1])
    state.update((n, squared, absolute))


def with_running_errors(scored: DataFrame) -> DataFrame:
    """A stream of scored records, each with ``n``, its number within its
    partition, and the ``mse`` and ``mae`` of that partition's first n records.

    Records are numbered as they arrive. Within a micro-batch that need not be
    the order of their offsets; ``metrics.running_errors`` gives that order on
    stored records. Records without sales or without a finite error are left
    out. A partition is followed by one task, as it is read by one."""
    usable = scored.where(F.abs(F.col("prediction") - F.col("sales")) < float("inf"))
    rows = usable.select(*[c.split()[0] for c in COLUMNS.split(", ")])
    return rows.groupBy("partition").applyInPandasWithState(follow, f"{COLUMNS}, {FIGURES}", STATE, "append", GroupStateTimeout.NoTimeout)
