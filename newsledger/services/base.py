"""Search service interface used by the refresh job."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from newsledger.limits import Limits
from newsledger.schemas import BIGINT, BLOCKS_TYPE, TEXT, USAGE_SCHEMA, schema

# Schema of a reply, returned as a dict or JSON string. All fields are optional. A service can report a failure
# by setting ``error_message`` or raising. ``seconds`` overrides the measured duration for recorded responses.
REPLY_SCHEMA = schema(
    response_id=BIGINT,
    blocks=BLOCKS_TYPE,
    call_usage=USAGE_SCHEMA,
    error_message=TEXT,
    seconds=DoubleType(),
)

# Column added in ``prepare`` by services that simulate time: the call's offset from the start of the run, in
# microseconds. When present, the run timeout is checked against this offset instead of wall-clock time.
STARTS_AFTER = "starts_after"

Caller = Callable[[Mapping[str, Any], Limits], Mapping[str, Any] | str]


def build_text_reply(text: str) -> dict:
    """Build a service reply containing a single text block."""
    return {"blocks": [{"type": "text", "text": text}]}


class SearchService(ABC):
    """Base class for search services that handle one feature per request."""

    # Responses are checkpointed after roughly this many calls, which limits the paid calls repeated after an
    # interruption or executor loss. Use None for services whose calls are free.
    calls_per_wave: int | None = 1_000
    # Whether calls block. Blocking calls run concurrently in separate processes that can be terminated.
    waits: bool = True

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Add any columns the calls require to ``requests_df``, without adding or dropping rows."""
        return requests_df

    def complete(self, answers_df: DataFrame, prepared_df: DataFrame) -> DataFrame:
        """Resolve references in the replies to the requests in ``prepared_df``, preserving the rows of ``answers_df``."""
        return answers_df

    @abstractmethod
    def caller(self) -> Caller:
        """Return the function that makes one call. It is sent to the executors and may run in multiple processes.

        The function receives the request (task_id, run_id, core_feature_id, attempt, prompt and any columns added
        by ``prepare``) and the limits. Calls that exceed ``limits.item_seconds`` are terminated.
        """


class FunctionService(SearchService):
    """Adapter that wraps a callable as a search service."""

    def __init__(
        self, call_fn: Caller, calls_per_wave: int | None = SearchService.calls_per_wave
    ):
        self._call = call_fn
        self.calls_per_wave = calls_per_wave

    def caller(self) -> Caller:
        return self._call
