"""The client of the real service, without a network. Key, address and replies are made up for the tests."""

import io
import json
import urllib.error
import urllib.request

import pytest

from newsledger.limits import Limits
from newsledger.queries.refresh import live_search_refresh
from newsledger.services.http import (
    API_KEY_ENV_VAR,
    CONF_PREFIX,
    HttpSearchService,
    post,
)
from tests.support import assert_rows, feature, write_tables

ENDPOINT = "https://search.example/messages"
RESPONSE_BODY = {
    "content": [
        {"type": "text", "text": "Let me look."},
        {"type": "tool_use", "input": {"query": "news"}},
        {
            "type": "tool_result",
            "content": [{"type": "result", "url": "https://a.example/1"}],
        },
        {"type": "tool_result", "content": {"error_code": "too_many_searches"}},
        {"type": "text", "text": "Recall issued"},
    ],
    "usage": {
        "input_tokens": 10,
        "output_tokens": 20,
        "server_tool_use": {"web_search_requests": 2},
    },
}


def test_sends_api_key_and_limits_and_parses_response_into_blocks(monkeypatch):
    sent_requests = []

    def transport(url, headers, body, timeout):
        sent_requests.append((url, headers, json.loads(body), timeout))
        return json.dumps(RESPONSE_BODY).encode()

    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    reply = HttpSearchService(ENDPOINT, "model", "tool", transport=transport).ask(
        {"prompt": "News?"}, Limits()
    )
    ((url, headers, body, timeout),) = sent_requests
    assert (url, headers["x-api-key"], timeout) == (ENDPOINT, "made-up-key", 300)
    assert (
        body["max_tokens"],
        body["tools"][0]["max_uses"],
        body["messages"][0]["content"],
    ) == (1024, 5, "News?")
    values = [block.get("text") or block["url"] for block in reply["blocks"]]
    assert values == ["Let me look.", "https://a.example/1", "Recall issued"]
    assert reply["call_usage"] == {
        "input_tokens": 10,
        "output_tokens": 20,
        "searches": 2,
    }


def test_api_key_is_not_sent_over_plain_http_or_on_redirect(monkeypatch):
    with pytest.raises(ValueError, match="https"):
        HttpSearchService("http://search.example", "model", "tool")
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: io.BytesIO(repr(request.headers).encode()),
    )
    assert post(ENDPOINT, {"x-api-key": "made-up-key"}, b"{}", 5) == b"{}"


def test_unresponsive_server_raises_timeout_error(monkeypatch):
    def raise_timeout(request, timeout):
        raise urllib.error.URLError(TimeoutError())

    monkeypatch.setattr(urllib.request, "urlopen", raise_timeout)
    with pytest.raises(TimeoutError):
        post(ENDPOINT, {}, b"{}", 5)


def test_service_is_configured_from_spark_conf(spark, configure, empty_dir):
    with pytest.raises(ValueError, match="not configured"):
        live_search_refresh(spark, empty_dir)
    for name, value in {
        "endpoint": ENDPOINT,
        "model": "model",
        "toolType": "tool",
        "header.version": "1",
    }.items():
        configure(CONF_PREFIX + name, value)
    assert HttpSearchService.from_settings(spark) == HttpSearchService(
        ENDPOINT, "model", "tool", {"version": "1"}
    )


@pytest.mark.parametrize(
    "key_variable, expected",
    # Any environment variable set on the executors can stand in for the API key variable.
    [
        ("PATH", ("Recall issued", "ok", "update")),
        ("NO_SUCH_VARIABLE", ("Old news", "error", "error")),
    ],
)
def test_end_to_end_refresh_with_http_client(spark, tmp_path, key_variable, expected):
    reply = json.dumps({"content": RESPONSE_BODY["content"][1:]}).encode()
    service = HttpSearchService(
        ENDPOINT, "model", "tool", key_variable=key_variable, transport=lambda *_: reply
    )
    result = live_search_refresh(
        spark, write_tables(tmp_path, car_features=[feature(1), feature(1)]), service
    )
    assert_rows(result, "core_feature_news call_status outcome", [expected])
