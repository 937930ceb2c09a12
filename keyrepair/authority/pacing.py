"""Request rate limiting, with temporary backoff when the service throttles."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fractions of the full rate: the backoff floor, and the increase after each successful request.
MIN_RATE_FRACTION = 1 / 64
RATE_RECOVERY_FRACTION = 1 / 128


class ThrottledError(Exception):
    """Raised when a service rejects a request because of rate limiting."""

    def __init__(self, retry_after_seconds: float = 0):
        super().__init__(retry_after_seconds)
        self.retry_after_seconds = retry_after_seconds


@dataclass
class TokenBucket:
    """Rate limiter allowing ``per_second`` requests, and up to ``burst`` at once after idling.

    The bucket starts empty, so a task that takes over from another causes no extra burst.
    The rate is halved on throttling and recovers additively (AIMD), which lets independent
    buckets converge on equal shares of the service's capacity.
    """

    per_second: float
    burst: int = 1
    clock: Callable[[], float] = time.monotonic
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        self._share = 1.0
        # Available tokens are derived from the time elapsed since this timestamp.
        self._empty_at = self.clock()

    def take(self) -> None:
        """Block until a token is available, then consume it."""
        interval = 1 / (self.per_second * self._share)
        if (wait_seconds := self._empty_at + interval - self.clock()) > 0:
            self.sleep(wait_seconds)
        self._empty_at = (
            max(self._empty_at, self.clock() - self.burst * interval) + interval
        )

    def slow_down(self, pause_seconds: float) -> None:
        self._share = max(MIN_RATE_FRACTION, self._share / 2)
        self._empty_at = self.clock() + pause_seconds

    def speed_up(self) -> None:
        self._share = min(1.0, self._share + RATE_RECOVERY_FRACTION)
