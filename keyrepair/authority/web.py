"""HTTP client for the profile service, implementing ``LookupService``."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark import cloudpickle

from keyrepair.authority.pacing import ThrottledError

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_NO_CONTENT = 204
HTTP_TOO_MANY_REQUESTS = 429


@dataclass(frozen=True)
class HttpProfileService:
    """GETs ``uuid_url``, with the key substituted for ``{uuid}``, or POSTs a name to ``name_url``."""

    uuid_url: str
    name_url: str
    timeout_seconds: float = 10
    send: Callable = urlopen

    def __call__(self, kind: str, key: str) -> list[tuple[str, str]]:
        if kind == "uuid":
            request = Request(self.uuid_url.format(uuid=quote(key, safe="")))
        else:
            headers = {"Content-Type": "application/json"}
            request = Request(self.name_url, json.dumps([key]).encode(), headers)
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                if response.status == HTTP_NO_CONTENT:
                    return []
                body = json.load(response)
        except HTTPError as error:
            if error.code == HTTP_TOO_MANY_REQUESTS or "Retry-After" in error.headers:
                raise ThrottledError(
                    _parse_retry_after(error.headers.get("Retry-After", ""))
                ) from error
            raise
        profiles = [body] if kind == "uuid" else body
        if not isinstance(profiles, list) or not all(map(_is_profile, profiles)):
            raise ValueError(
                f"the answer about {kind} {key!r} holds something other than profiles"
            )
        return [(profile["id"], profile["name"]) for profile in profiles]


def _parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header (seconds or an HTTP date) into seconds, or 0 if it is invalid."""
    if retry_after.isdecimal():
        return float(retry_after)
    try:
        return max(
            0, (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds()
        )
    except (TypeError, ValueError):
        return 0


def _is_profile(value: object) -> bool:
    return isinstance(value, dict) and all(
        isinstance(value.get(field), str) for field in ("id", "name")
    )
