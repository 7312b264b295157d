"""HTTP client for the JSON messages API of a hosted language model with a web search tool."""

import json
import os
import secrets
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from newsledger.limits import Limits
from newsledger.services.base import Caller, SearchService

API_KEY_ENV_VAR = "NEWSLEDGER_SEARCH_KEY"
CONF_PREFIX = "spark.newsledger.search."
_REQUIRED_CONF_KEYS = ("endpoint", "model", "toolType")
_CHUNK_BYTES = 65_536

Transport = Callable[[str, Mapping[str, str], bytes, float], bytes]


def post(url: str, headers: Mapping[str, str], body: bytes, seconds: float) -> bytes:
    """POST a request and return the response body. Raise ``TimeoutError`` if the server hangs or streams too slowly."""
    request = urllib.request.Request(url, body, method="POST")
    for name, value in headers.items():
        # Avoid leaking the API key to another host on a redirect.
        request.add_unredirected_header(name, value)
    deadline, chunks = time.monotonic() + seconds, []
    try:
        with urllib.request.urlopen(request, timeout=seconds) as response:
            while chunk := response.read1(_CHUNK_BYTES):
                chunks.append(chunk)
                if time.monotonic() > deadline:
                    raise TimeoutError(url)
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise TimeoutError(url) from error
        raise
    return b"".join(chunks)


@dataclass(frozen=True)
class HttpSearchService(SearchService):
    """Live search client. ``tool_type`` identifies the web search tool; ``headers`` holds any extra HTTP headers.

    The API key is read from the environment variable ``key_variable`` by the process making the call. It is never
    included in a serialized task, a query plan or a stored row.
    """

    endpoint: str
    model: str
    tool_type: str
    headers: Mapping[str, str] = field(default_factory=dict)
    key_variable: str = API_KEY_ENV_VAR
    key_header: str = "x-api-key"
    transport: Transport = post

    def __post_init__(self):
        if not self.endpoint.startswith("https://"):
            raise ValueError(
                "the search service's endpoint must use https, since the key is sent to it"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HttpSearchService":
        """Create a client from the session's ``spark.newsledger.search.*`` settings."""
        settings = _get_settings_by_prefix(spark.conf.getAll, CONF_PREFIX)
        missing_keys = [
            CONF_PREFIX + name for name in _REQUIRED_CONF_KEYS if not settings.get(name)
        ]
        if missing_keys:
            raise ValueError(
                f"the search service is not configured; set {', '.join(missing_keys)}"
            )
        return cls(
            *(settings[name] for name in _REQUIRED_CONF_KEYS),
            headers=_get_settings_by_prefix(settings, "header."),
        )

    def caller(self) -> Caller:
        return self.ask

    def ask(self, request: Mapping[str, Any], limits: Limits) -> dict:
        """Send one request with the search and token limits, and return the parsed response."""
        api_key = os.environ.get(self.key_variable, "").strip()
        if not api_key or not api_key.isprintable():
            raise PermissionError(
                f"the environment variable {self.key_variable} holds no key"
            )
        body = {
            "model": self.model,
            "max_tokens": limits.output_tokens,
            "tools": [
                {
                    "type": self.tool_type,
                    "name": "web_search",
                    "max_uses": limits.searches,
                }
            ],
            "messages": [{"role": "user", "content": request["prompt"]}],
        }
        headers = {
            "content-type": "application/json",
            **self.headers,
            self.key_header: api_key,
        }
        response = json.loads(
            self.transport(
                self.endpoint, headers, json.dumps(body).encode(), limits.item_seconds
            )
        )
        return {
            "response_id": secrets.randbits(63),
            "blocks": _parse_blocks(response.get("content") or []),
            "call_usage": _parse_usage(response.get("usage") or {}),
        }


def _get_settings_by_prefix(settings: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }


def _parse_blocks(content: list[dict]) -> list[dict]:
    """Extract text and source URLs in order, flattening the results nested in each search block."""
    blocks = []
    for block in content:
        if "text" in block:
            blocks.append({"type": "text", "text": block["text"]})
        elif "url" in block:
            blocks.append({"type": "search_result", "url": block["url"]})
        elif isinstance(block.get("content"), list):
            blocks.extend(_parse_blocks(block["content"]))
    return blocks


def _parse_usage(usage: dict) -> dict:
    return {
        "input_tokens": usage.get("input_tokens"),
        "output_tokens": usage.get("output_tokens"),
        "searches": (usage.get("server_tool_use") or {}).get("web_search_requests"),
    }
