"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config


def checked_broadcast(small: DataFrame, size_probe: DataFrame | None = None,
                      cfg: Config = DEFAULT, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Broadcast ``small`` only when its size is known to be small.

    ``max_rows``, when given, is a proven upper bound on its rows (derived from counts
    already taken or from the configuration) and decides without running a job.
    Otherwise its rows (or those of ``size_probe``, a cheap input whose row count
    bounds it) are counted. Beyond ``cfg.broadcast_row_limit`` the caller's join stays
    a shuffle join. Only small inputs and stored tables are probed, so the count is
    cheap. Returns the frame and the decision.
    """
    if max_rows is not None:
        rows = max_rows
    else:
        rows = (small if size_probe is None else size_probe).count()
    if rows <= cfg.broadcast_row_limit:
        return F.broadcast(small), True
    return small, False
