"""Collect aggregate metrics during a write, without an extra pass over the data."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

MAX_WAIT_SECONDS = 60


class Observer:
    """Computes SQL ``aggregates`` over ``rows`` as they are written.

    ``rows`` must be passed directly to the writer. Spark counts each task of a job's final stage exactly once,
    regardless of retries, but may rerun and double-count an earlier stage when an executor is lost.
    """

    def __init__(self, rows: DataFrame, aggregates: Sequence[str]) -> None:
        self._aggregates = aggregates
        self._observation = Observation()
        agg_exprs = (
            F.expr(sql).alias(f"_{index}") for index, sql in enumerate(aggregates)
        )
        self.rows = rows.observe(self._observation, *agg_exprs) if aggregates else rows

    def results(self, stored: DataFrame) -> dict:
        """Return the value of each aggregate, recomputing them from ``stored`` if Spark has not reported them."""
        if not self._aggregates:
            return {}
        values = (
            self._observation.get.values()
            if self._has_arrived()
            else stored.selectExpr(*self._aggregates).first()
        )
        return dict(zip(self._aggregates, values))

    def _has_arrived(self) -> bool:
        """Wait up to ``MAX_WAIT_SECONDS`` for the observed metrics and return whether they were reported.

        Metrics are delivered by a listener event, which a busy driver may drop. A plan that turns out to be
        empty reports none.
        """
        deadline = time.monotonic() + MAX_WAIT_SECONDS
        future = self._observation._jo.future()
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(0.005)
        return future.isCompleted() and self._observation._jo.getRow().length() > 0
