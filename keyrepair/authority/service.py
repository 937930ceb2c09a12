"""Query a live profile service from the executors, with rate limiting and resumable progress."""

from __future__ import annotations

import logging
import math
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.lookups import ANSWER_SCHEMA
from keyrepair.authority.pacing import TokenBucket
from keyrepair.errors import IncompleteLookupsError, raise_if_not_empty
from keyrepair.mapping import KeySide
from keyrepair.scaling.ordering import with_global_row_number
from keyrepair.scaling.scratch import materialize
from keyrepair.sources.tables import Table, parquet_compression_options

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a kind ("name" or "uuid") and a key, and returns the matching (uuid, name) profiles.
# It must raise when a request fails: an empty result means that there is no such profile.
# It raises ``ThrottledError`` to make the caller reduce its request rate.
LookupService = Callable[[str, str], Sequence[tuple[str, str | None]]]


@dataclass(frozen=True)
class RetryPolicy:
    """Per-connection retry settings. The backoff delay doubles after each failed attempt."""

    attempts: int = 5
    first_pause_seconds: float = 0.2
    # Throttled requests don't count toward ``attempts``; they have this separate per-key limit.
    throttled_attempts: int = 20
    # This many consecutive failed keys suggest an outage, so the connection pauses for a cooldown.
    rest_after_keys: int = 10
    rest_seconds: float = 5


@dataclass(frozen=True)
class _Connection:
    """Looks up the keys of one partition, one request at a time."""

    service: LookupService
    kind: str
    retry: RetryPolicy
    per_second: float

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        consecutive_failures = 0
        rate_limiter = TokenBucket(self.per_second)
        for batch in batches:
            answers = []
            for key in batch["key_value"]:
                if consecutive_failures == self.retry.rest_after_keys:
                    time.sleep(self.retry.rest_seconds)
                    consecutive_failures = 0
                profiles = self._ask(key, rate_limiter)
                consecutive_failures = (
                    consecutive_failures + 1 if profiles is None else 0
                )
                if profiles is not None:
                    unique_profile = profiles[0] if len(profiles) == 1 else (None, None)
                    answers.append((key, len(profiles), *unique_profile))
            if answers:
                yield pd.DataFrame(answers, columns=ANSWER_SCHEMA.names)

    def _ask(
        self, key: str, rate_limiter: TokenBucket
    ) -> Sequence[tuple[str, str | None]] | None:
        failure_count = throttle_count = 0
        while (
            failure_count < self.retry.attempts
            and throttle_count < self.retry.throttled_attempts
        ):
            if failure_count:
                time.sleep(self.retry.first_pause_seconds * 2 ** (failure_count - 1))
            rate_limiter.take()
            try:
                profiles = self.service(self.kind, key)
            except Exception as error:
                last_error = error
                # Duck-type: the pickled and installed ``ThrottledError`` may be distinct classes.
                if (retry_after := getattr(error, "retry_after_seconds", None)) is None:
                    failure_count += 1
                else:
                    throttle_count += 1
                    rate_limiter.slow_down(
                        retry_after or self.retry.first_pause_seconds
                    )
            else:
                rate_limiter.speed_up()
                return profiles
        logging.getLogger(__name__).warning(
            "no answer for %s %r: %r", self.kind, key, last_error
        )
        return None


@dataclass(frozen=True)
class ServiceAuthority:
    """Resolves lookups through a caller-supplied service.

    Keys are processed in batches (waves), each persisted before the next starts, so an interruption
    loses at most one batch. A batch runs as ``connections`` tasks that split ``requests_per_second``
    equally, retries included. As long as speculative execution is off, no time window exceeds that
    rate by more than one request per connection.

    Every key is attempted. A key that exhausts its retries gets no answer and is recorded as a
    failure; on restart, it is queued after the keys with fewer failures.
    """

    service: LookupService
    connections: int = 8
    keys_per_wave: int = 100_000
    retry: RetryPolicy = RetryPolicy()
    requests_per_second: float = math.inf

    is_live = True

    def __post_init__(self) -> None:
        if not self.requests_per_second > 0:
            raise ValueError("the rate must be above zero")

    def version(self) -> str:
        return "live"

    def answer(
        self, side: KeySide, keys_df: DataFrame, answers_table: Table
    ) -> DataFrame:
        is_resumed = answers_table.exists()
        succeeded = [
            self.ask(side, batch_df, answers_table)
            for batch_df in self.pending_waves(keys_df, answers_table)
        ]
        if not all(succeeded):
            raise_if_not_empty(
                _pending(keys_df, answers_table),
                IncompleteLookupsError,
                f"{side.kind} lookups failed",
            )
        # Filter only when resuming, since only an earlier run can have saved answers for other keys.
        return (
            answers_table.read().join(keys_df, "key_value", "left_semi")
            if is_resumed
            else answers_table.read()
        )

    def pending_waves(
        self, keys_df: DataFrame, answers_table: Table
    ) -> Iterator[DataFrame]:
        """Yield the keys that have no saved answer, split into at least one batch.

        Batches and connections get contiguous key ranges, so that the service reads each part
        of its index once.
        """
        pending_df = _pending(keys_df, answers_table)
        sort_cols = [F.lower("key_value"), "key_value"]
        if get_failures_table(answers_table).exists():
            failure_counts_df = (
                get_failures_table(answers_table).read().groupBy("key_value").count()
            )
            pending_df = pending_df.join(failure_counts_df, "key_value", "left").fillna(
                {"count": 0}
            )
            sort_cols.insert(0, "count")
        numbered_df = with_global_row_number(pending_df, sort_cols, "place").select(
            "place", "key_value"
        )
        queue = materialize(
            numbered_df, parquet_compression_options(keys_df.sparkSession)
        )
        for offset in range(0, max(1, queue.size), self.keys_per_wave):
            yield queue.rows.where(
                F.col("place").between(offset + 1, offset + self.keys_per_wave)
            )

    def ask(self, side: KeySide, batch_df: DataFrame, answers_table: Table) -> bool:
        """Look up one batch of keys and save the answers and failures. Return True if none failed."""
        partitioned_df = batch_df.repartitionByRange(
            self.connections, "place"
        ).sortWithinPartitions("place")
        rate_per_connection = self.requests_per_second / self.connections
        connection = _Connection(
            self.service, side.kind, self.retry, rate_per_connection
        )
        answers_df = answers_table.append(
            partitioned_df.mapInPandas(connection, ANSWER_SCHEMA)
        )
        failed_df = batch_df.select("key_value").join(
            answers_df, "key_value", "left_anti"
        )
        if failed_df.isEmpty():
            return True
        get_failures_table(answers_table).append(failed_df)
        return False


def get_failures_table(answers_table: Table) -> Table:
    """Return the failure log for ``answers_table``, with one ``key_value`` row per failed lookup."""
    return Table(answers_table.folder / "failures")


def _pending(keys_df: DataFrame, answers_table: Table) -> DataFrame:
    return (
        keys_df.join(answers_table.read(), "key_value", "left_anti")
        if answers_table.exists()
        else keys_df
    )
