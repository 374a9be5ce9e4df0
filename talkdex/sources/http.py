"""The fetcher interface and its HTTP implementation."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import urljoin

from talkdex import __version__

# Spark cannot hold a single value of 2 GiB or more.
MAX_BODY_BYTES = 2_000_000_000

_READ_BYTES = 1 << 16


class HttpResponse(NamedTuple):
    """The response to a single request. ``redirect_url`` is absolute."""

    status: int
    body: bytes | None = None
    content_type: str | None = None
    redirect_url: str | None = None


# A fetcher makes one request without following redirects, and raises if it gets no response.
Fetcher = Callable[[str], HttpResponse]


class HttpFetcher:
    """Fetch URLs over a pooled session with a socket timeout, total timeout and body size limit."""

    def __init__(
        self,
        socket_timeout_s: float = 30.0,
        time_limit_s: float = 900.0,
        max_body_bytes: int = MAX_BODY_BYTES,
    ):
        try:
            import requests
        except ImportError as error:
            raise RuntimeError("HttpFetcher needs the requests package") from error
        self.session = requests.Session()
        self.session.headers["User-Agent"] = f"talkdex/{__version__}"
        self._silence_limit_s = socket_timeout_s
        self._time_limit_s = time_limit_s
        self._max_body_bytes = max_body_bytes

    def __call__(self, url: str) -> HttpResponse:
        deadline = time.monotonic() + self._time_limit_s
        options = {
            "allow_redirects": False,
            "stream": True,
            "timeout": self._silence_limit_s,
        }
        with self.session.get(url, **options) as response:
            # The session has already consumed a redirect's body. For other responses, read1 returns
            # whatever bytes are available, so a slow response cannot block the deadline check.
            body = bytearray(response.content if response.is_redirect else b"")
            while block := response.raw.read1(_READ_BYTES, decode_content=True):
                body += block
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"no whole answer within {self._time_limit_s:g} s"
                    )
                if len(body) > self._max_body_bytes:
                    raise ValueError(
                        f"the body is larger than {self._max_body_bytes} bytes"
                    )
        location = response.headers.get("Location")
        return HttpResponse(
            status=response.status_code,
            body=bytes(body),
            content_type=response.headers.get("Content-Type"),
            redirect_url=urljoin(url, location) if location else None,
        )
