"""Fault-injection drill that exercises the similarity stream's worst-case crash recovery on real storage."""

import numpy as np
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from postkin.sources.folders import Folder
from postkin.sources.similarity_store import SimilarityStore
from postkin.streaming.job import run_available_now
from postkin.streaming.replay import Replay
from postkin.streaming.similarity import VectorSimilarity


class InjectedFailure(Exception):
    """Simulates a crash by aborting a micro-batch before Spark commits it."""


class _FaultInjectingStore(SimilarityStore):
    """Fails between the first batch's two writes, then again after the retry completes both."""

    n_stops = 0

    def write_posts(self, batch: DataFrame, load_id: int) -> None:
        if self.n_stops == 0:
            self._stop("between the two writes")
        super().write_posts(batch, load_id)
        if self.n_stops == 1:
            self._stop("after a finished batch")

    def _stop(self, failure_point: str) -> None:
        self.n_stops += 1
        raise InjectedFailure(failure_point)


def run_recovery_drill(
    vectors: Replay, folder: Folder, planes: np.ndarray, n_batches: int = 2
) -> int:
    """Stream the vectors into a new store, restarting after each injected failure. Return the failure count.

    Both failures are injected into each of the first `n_batches` batches that contain posts. The default covers
    both an empty store and one with existing data.
    """
    store = _FaultInjectingStore(folder, planes)
    n_failures = 0
    while vectors.deliver_next():
        while _run_until_failure(store, vectors):
            n_failures += 1
        if n_failures < 2 * n_batches:
            store = _FaultInjectingStore(folder, planes)
    return n_failures


def _run_until_failure(store: _FaultInjectingStore, vectors: Replay) -> bool:
    """Restart the stream and return whether an injected failure terminated it."""
    n_failures_before = store.n_stops
    try:
        run_available_now(VectorSimilarity(store).writer(vectors.stream()))
    except StreamingQueryException:
        if store.n_stops == n_failures_before:
            raise
    return store.n_stops > n_failures_before
