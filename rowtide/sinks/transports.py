"""Transports for sending requests: an HTTP client, and stubs that make no network calls."""

import base64
import http.client
from abc import ABC, abstractmethod
from contextlib import ExitStack
from typing import Any, NamedTuple
from urllib.parse import SplitResult, unquote_to_bytes, urljoin, urlsplit

from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10


class Request(NamedTuple):
    """A POST request. ``try_no`` is the 1-based attempt number; ``context`` holds the ``context`` column, if any."""

    url: str
    headers: dict[str, str]
    body: str
    try_no: int = 1
    context: Any = None


class Response(NamedTuple):
    """The HTTP ``status``, or None and an ``error`` if no response was received. Stubs also set ``recorded``."""

    status: int | None
    error: str | None = None
    recorded: Request | None = None


class Transport(ABC):
    """Sends POST requests. Each task and lane uses its own copy, so a transport must be picklable."""

    @abstractmethod
    def post(self, request: Request) -> Response:
        """Send one request. Network and server errors are returned in the response rather than raised."""

    def close(self) -> None:
        """Release any resources opened by ``post``. Called when a task ends."""


class HttpTransport(Transport):
    """Sends requests over HTTP or HTTPS, reusing one connection per origin.

    A ``user:password@`` in the URL is sent as basic authentication. Redirects are followed by posting the same
    body again; credentials are forwarded only to the same origin (scheme, host and port).
    """

    def __init__(self, timeout_seconds: float = 30.0):
        self.timeout_seconds = timeout_seconds
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def post(self, request: Request) -> Response:
        try:
            url = urlsplit(request.url)
            auth_by_origin = {_origin(url): _basic_auth_header(url)}
            for _ in range(_MAX_REDIRECTS + 1):
                headers = request.headers | (
                    _basic_auth_header(url) or auth_by_origin.get(_origin(url), {})
                )
                response = self._exchange(url, request.body, headers)
                if response.status not in _REDIRECT_STATUSES or not (
                    location := response.getheader("Location")
                ):
                    return Response(response.status)
                url = urlsplit(urljoin(url.geturl(), location))
            return Response(response.status, "too many redirects")
        except (OSError, ValueError, http.client.HTTPException) as error:
            return Response(None, f"{type(error).__name__}: {error}")

    def close(self) -> None:
        while self._connections:
            self._connections.popitem()[1].close()

    def _exchange(
        self, url: SplitResult, body: str, headers: dict[str, str]
    ) -> http.client.HTTPResponse:
        connection = self._connection(*_origin(url))
        with ExitStack() as on_failure:
            on_failure.callback(connection.close)
            target = (url.path or "/") + (f"?{url.query}" if url.query else "")
            connection.request("POST", target, body.encode(), headers)
            response = connection.getresponse()
            response.read()
            on_failure.pop_all()
        return response

    def _connection(self, scheme: str, host: str) -> http.client.HTTPConnection:
        if (scheme, host) not in self._connections:
            if scheme not in ("http", "https"):
                raise ValueError(f"cannot post to a {scheme!r} URL")
            connection_cls = (
                http.client.HTTPSConnection
                if scheme == "https"
                else http.client.HTTPConnection
            )
            self._connections[scheme, host] = connection_cls(
                host, timeout=self.timeout_seconds
            )
        return self._connections[scheme, host]


class RecordingTransport(Transport):
    """Dry-run stub that records every request and returns 200. Requests are stored with the delivery receipts."""

    def post(self, request: Request) -> Response:
        return Response(200, recorded=request)


class ScriptedTransport(Transport):
    """Stub that records every request and returns the statuses in its ``context``, one per attempt, then 200."""

    def post(self, request: Request) -> Response:
        statuses = request.context or []
        return Response(
            statuses[request.try_no - 1] if request.try_no <= len(statuses) else 200,
            recorded=request,
        )


def _origin(url: SplitResult) -> tuple[str, str]:
    return url.scheme, url.netloc.rpartition("@")[2]


def _basic_auth_header(url: SplitResult) -> dict[str, str]:
    if url.username is None:
        return {}
    credentials = b":".join(
        unquote_to_bytes(part or "") for part in (url.username, url.password)
    )
    return {"Authorization": f"Basic {base64.b64encode(credentials).decode()}"}
