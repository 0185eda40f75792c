"""Fake transports for tests."""

from pathlib import Path

from pyspark import TaskContext

from rowtide.sinks.posting import IDEMPOTENCY_KEY_HEADER
from rowtide.sinks.transports import Response, Transport
from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


class RecordingTransport(Transport):
    """Transport that appends each request's idempotency key to a file in the order received.

    A request with ``fatal_key`` fails the task on its first attempt to simulate executor loss.
    Requests to ``dead_url`` simulate an unresponsive endpoint.
    """

    def __init__(self, path, fatal_key=None, dead_url=None):
        self.path = Path(path)
        self.fatal_key = fatal_key
        self.dead_url = dead_url
        self.path.touch()

    def post(self, request):
        key = request.headers[IDEMPOTENCY_KEY_HEADER]
        if key == self.fatal_key and TaskContext.get().attemptNumber() == 0:
            raise SystemError("executor lost")
        with self.path.open("a") as request_log:
            request_log.write(f"{key}\n")
        return (
            Response(None, "no answer")
            if request.url == self.dead_url
            else Response(200, recorded=request)
        )

    def keys(self):
        return self.path.read_text().split()
