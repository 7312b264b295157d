"""A fake search service that returns synthetic responses and logs every call to a file."""

import json
import sys
import time
from pathlib import Path

from pyspark import cloudpickle

from newsledger.services.base import FunctionService, build_text_reply

cloudpickle.register_pickle_by_value(sys.modules[__package__])


def news_about(request) -> dict:
    return build_text_reply(f"News on {request['core_feature_id']}")


class RecordingService(FunctionService):
    """Service that responds with ``handler(request)``. Executors write the call log and the test reads it."""

    def __init__(
        self, log_path: Path, handler=news_about, calls_per_wave: int | None = 1_000
    ):
        def call_and_record(request, limits):
            start_time = time.time()
            try:
                return handler(request)
            finally:
                with log_path.open("a") as file:
                    file.write(
                        json.dumps(
                            {
                                **request,
                                **vars(limits),
                                "began": start_time,
                                "ended": time.time(),
                            }
                        )
                        + "\n"
                    )

        super().__init__(call_and_record, calls_per_wave)
        self._notes = log_path
        log_path.touch()

    def calls(self) -> list[dict]:
        return [json.loads(line) for line in self._notes.read_text().splitlines()]

    def asked_ids(self) -> list[int]:
        return sorted(call["core_feature_id"] for call in self.calls())
