"""Text service clients and response handling. This code runs on executors.

A text service is any callable that takes a `ServiceRequest` and returns a `ServiceResponse`. It must
be thread-safe and should raise `TimeoutError` after `call.settings.timeout_seconds`. A call that runs
past that deadline is abandoned, so it cannot block other calls.
"""

import importlib
import json
import os
import sys
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Read the API key from the environment to keep it out of process listings and shell history.
KEY_VARIABLE = "LEDGERHOUND_SERVICE_KEY"


class GenerationSettings(NamedTuple):
    """Text generation parameters. The low temperature keeps the output grounded in the input metrics."""

    temperature: float = 0.2
    max_output_tokens: int = 1000
    timeout_seconds: float = 15


class ServiceRequest(NamedTuple):
    """A request for one brief, including its full input row."""

    brief: str
    settings: GenerationSettings
    row: Mapping[str, Any]


class ServiceResponse(NamedTuple):
    """A raw service response. If `elapsed_ms` is None, the locally measured latency is used."""

    http_status: int | None
    body: str | bytes | None
    elapsed_ms: float | None = None


class NarrationResult(NamedTuple):
    """The result of a call: status ok with a narrative, or timeout, unavailable or bad_reply with an error message."""

    status: str
    narrative: str | None = None
    error_text: str | None = None


TextService = Callable[[ServiceRequest], ServiceResponse]


def create_http_service(
    url: str, headers: Mapping[str, str] | None = None
) -> TextService:
    """Create a client for a model endpoint that takes `contents` and returns `candidates` as JSON. Pass API keys in `headers`."""
    if not (url or "").startswith(("https://", "http://")):
        raise ValueError("The text service needs an http or https address")
    all_headers = {"Content-Type": "application/json", **(headers or {})}

    def post(call: ServiceRequest) -> ServiceResponse:
        options = {
            "temperature": call.settings.temperature,
            "maxOutputTokens": call.settings.max_output_tokens,
        }
        body = json.dumps(
            {
                "contents": [{"parts": [{"text": call.brief}]}],
                "generationConfig": options,
            }
        )
        request = urllib.request.Request(url, body.encode(), all_headers)
        try:
            with urllib.request.urlopen(
                request, timeout=call.settings.timeout_seconds
            ) as response:
                return ServiceResponse(response.status, response.read())
        except urllib.error.HTTPError as http_error:
            return ServiceResponse(http_error.code, None)
        except urllib.error.URLError as url_error:
            raise (
                url_error.reason
                if isinstance(url_error.reason, TimeoutError)
                else url_error
            )

    return post


def resolve_service(name: str, key_header: str = "Authorization") -> TextService:
    """Resolve an HTTP(S) URL or a `module:function` reference to a text service."""
    if not name.startswith(("https://", "http://")):
        module, _, function = name.partition(":")
        return getattr(importlib.import_module(module), function)
    if not os.environ.get(KEY_VARIABLE):
        raise ValueError(f"Set {KEY_VARIABLE} to the key of the text service")
    return create_http_service(name, {key_header: os.environ[KEY_VARIABLE]})


def recorded_service(call: ServiceRequest) -> ServiceResponse:
    """Replay a response from a call log already joined to the briefs, incurring no API cost."""
    return ServiceResponse(
        call.row["http_status"], call.row["reply_body"], call.row["elapsed_ms"] or 0
    )


def _call_with_timeout(service: TextService, call: ServiceRequest) -> ServiceResponse:
    """Run the call in a daemon thread and raise `TimeoutError` if it exceeds the timeout."""
    future = Future()

    def make_call() -> None:
        try:
            future.set_result(service(call))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=make_call, daemon=True).start()
    if not wait([future], call.settings.timeout_seconds).done:
        raise TimeoutError
    return future.result()


def call_service(service: TextService, call: ServiceRequest) -> NarrationResult:
    """Call the service without retries. Failures are captured in the result and do not affect other calls."""
    timeout_result = NarrationResult(
        "timeout",
        error_text=f"No answer within {call.settings.timeout_seconds:g} seconds",
    )
    start_time = time.monotonic()
    try:
        response = _call_with_timeout(service, call)
    except TimeoutError:
        return timeout_result
    except Exception as error:
        # Store only the exception type, because the message may include a URL containing an API key.
        return NarrationResult(
            "unavailable", error_text=f"The call failed with {type(error).__name__}"
        )
    elapsed_ms = (
        (time.monotonic() - start_time) * 1000
        if response.elapsed_ms is None
        else response.elapsed_ms
    )

    if elapsed_ms > call.settings.timeout_seconds * 1000:
        return timeout_result
    if response.http_status is None:
        return NarrationResult("unavailable", error_text="The service did not respond")
    if response.http_status >= 400:
        return NarrationResult(
            "unavailable",
            error_text=f"The service refused with status {response.http_status}",
        )
    text = _parse_first_candidate(response.body)
    return (
        NarrationResult("bad_reply", error_text="The reply holds no readable text")
        if text is None
        else NarrationResult("ok", text)
    )


def _parse_first_candidate(body: str | bytes | None) -> str | None:
    """Return the first candidate's text if the body is strict JSON and the text encodes as UTF-8, otherwise None."""
    try:
        # Use `int` as the constant parser to reject NaN and Infinity, which are not valid JSON.
        text = json.loads(body, parse_constant=int)["candidates"][0]["content"][
            "parts"
        ][0]["text"]
        return text.encode().decode()
    except (ValueError, LookupError, TypeError, AttributeError, RecursionError):
        return None


def ask_in_batches(
    service: TextService,
    settings: GenerationSettings,
    threads: int,
    kept: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send each row's `brief` to the service and yield batches of the `kept` columns followed by the result columns."""
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            results = list(
                pool.map(
                    lambda row: call_service(
                        service, ServiceRequest(row["brief"], settings, row)
                    ),
                    batch.to_pylist(),
                )
            )
            output_batch = batch.select(kept)
            for index, name in enumerate(NarrationResult._fields):
                output_batch = output_batch.append_column(
                    name, pa.array([result[index] for result in results], pa.string())
                )
            yield output_batch
