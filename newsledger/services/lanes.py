"""Making one task's calls side by side, in processes that can be stopped.

A thread cannot be stopped, so an overdue call would go on loading the service beside the one that takes its
place. A lane is therefore a forked process, and it is gone before the next call is made in its stead.
"""

import json
import multiprocessing
import time
from collections.abc import Iterable, Iterator
from multiprocessing.connection import Connection, wait

from newsledger.limits import Limits
from newsledger.services.base import Caller

# A request, when its call began in microseconds since 1970, the seconds that it took, and its reply as JSON.
CallResult = tuple[dict, int, float, bytes]

_TIMEOUT_REPLY = b'{"timed_out": true}'
_CRASH_REPLY = b'{"error_message": "the calling process died"}'


def call_sequentially(
    requests: Iterable[dict], call: Caller, limits: Limits
) -> Iterator[CallResult]:
    """Make the calls one after another in the task itself, for a service that answers without waiting."""
    for request in requests:
        requested_at = time.time_ns() // 1_000
        began = time.monotonic()
        reply = _execute_call(call, request, limits)
        yield request, requested_at, time.monotonic() - began, reply


def call_concurrently(
    requests: Iterable[dict], call: Caller, limits: Limits, n_lanes: int
) -> Iterator[CallResult]:
    """Make up to ``n_lanes`` calls at once. A request is taken only at the moment when its call can begin."""
    requests = iter(requests)
    lanes = [_CallWorker(call, limits) for _ in range(n_lanes)]
    try:
        while True:
            for lane, request in zip(
                [lane for lane in lanes if lane.request is None], requests
            ):
                lane.begin(request)
            busy = [lane for lane in lanes if lane.request is not None]
            if not busy:
                return
            ready = wait(
                [lane.pipe for lane in busy],
                max(0, min(lane.seconds_left for lane in busy)),
            )
            yield from [
                lane.end()
                for lane in busy
                if lane.pipe in ready or lane.seconds_left <= 0
            ]
    finally:
        for lane in lanes:
            lane.stop()


class _CallWorker:
    """Makes one call at a time. Its process starts with the first call, and anew after it had to be stopped."""

    def __init__(self, call: Caller, limits: Limits):
        self._call = call
        self._limits = limits
        self._process = None
        self.request: dict | None = None

    @property
    def seconds_left(self) -> float:
        return self._began + self._limits.item_seconds - time.monotonic()

    def begin(self, request: dict) -> None:
        if self._process is None or not self._process.is_alive():
            self.pipe, far_end = multiprocessing.Pipe()
            self._process = multiprocessing.get_context("fork").Process(
                target=self._serve, args=(far_end,)
            )
            self._process.start()
            far_end.close()
        self.request, self._requested_at, self._began = (
            request,
            time.time_ns() // 1_000,
            time.monotonic(),
        )
        self.pipe.send(request)

    def end(self) -> CallResult:
        """The outcome of a call that has returned, died or used up its time."""
        request, self.request = self.request, None
        took = time.monotonic() - self._began
        reply = _TIMEOUT_REPLY
        try:
            if self.pipe.poll():
                return request, self._requested_at, *self.pipe.recv()
        except (EOFError, OSError):
            reply = _CRASH_REPLY
        self.stop()
        return request, self._requested_at, took, reply

    def stop(self) -> None:
        if self._process is not None:
            self._process.kill()
            self._process.join()
            self.pipe.close()
            self._process = None

    def _serve(self, pipe: Connection) -> None:
        """Answer requests until the task's end of the pipe closes."""
        self.pipe.close()
        while True:
            try:
                request = pipe.recv()
            except EOFError:
                return
            ((*_, took, reply),) = call_sequentially(
                [request], self._call, self._limits
            )
            pipe.send((took, reply))


def _execute_call(call: Caller, request: dict, limits: Limits) -> bytes:
    try:
        reply = call(request, limits)
        return (reply if isinstance(reply, str) else json.dumps(reply)).encode()
    except TimeoutError:
        return _TIMEOUT_REPLY
    except (Exception, SystemExit) as error:
        return json.dumps({"error_message": str(error)}).encode()
