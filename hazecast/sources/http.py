"""The HTTP client that tasks use to reach the feeds and the search cluster."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

# Statuses that say "try again later". No status at all means a timeout or a broken connection.
TRANSIENT_STATUSES = frozenset({None, 429, 500, 502, 503, 504})
MAX_BACKOFF_SECONDS = 30.0


class HttpResponse(NamedTuple):
    status: int | None
    body: str | None


Transport = Callable[[Request, float], HttpResponse]


def send_over_network(request: Request, timeout_seconds: float) -> HttpResponse:
    try:
        response = urlopen(request, timeout=timeout_seconds)
    except HTTPError as refusal:
        response = refusal
    with response:
        return HttpResponse(response.status, response.read().decode("utf-8", "replace"))


@dataclass(frozen=True)
class HttpClient:
    """Sends requests through a replaceable `transport`, with a timeout and growing pauses between tries."""

    timeout_seconds: float = 30.0
    retries: int = 0
    first_pause_seconds: float = 0.5
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = send_over_network

    def attempts(self) -> Iterator[int]:
        """Count the allowed tries from 0, pausing before each retry."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(
                    min(
                        self.first_pause_seconds * 2 ** (attempt - 1),
                        MAX_BACKOFF_SECONDS,
                    )
                )
            yield attempt

    def send_once(
        self,
        method: str,
        url: str,
        body: str = "",
        media_type: str = "application/json",
    ) -> HttpResponse:
        """Send one request. A failure to get an answer is an answer without a status."""
        headers = (
            {**self.headers, "Content-Type": media_type} if body else dict(self.headers)
        )
        request = Request(url, body.encode() or None, headers, method=method)
        try:
            return self.transport(request, self.timeout_seconds)
        except (OSError, HTTPException):
            return HttpResponse(None, None)

    def send(self, method: str, url: str, body: str = "") -> HttpResponse:
        """Repeat a request while it fails for a passing reason, and return the last answer."""
        for _ in self.attempts():
            answer = self.send_once(method, url, body)
            if answer.status not in TRANSIENT_STATUSES:
                break
        return answer
