"""Call a text-generation service once per DataFrame row."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

RESPONSE_COLUMNS = ("insight_summary", "full_response", "error")


class TextResponse(NamedTuple):
    """The generated text and the full service response."""

    text: str
    response: Mapping


class TextClient(Protocol):
    """Client interface for a language model."""

    def generate(self, prompt: str) -> TextResponse:
        """Generate a response to a prompt, raising an exception on failure."""


class OfflineClient:
    """Stub client that echoes the last line of the prompt without network access."""

    def __init__(self, endpoint: str):
        self.endpoint = endpoint

    def generate(self, prompt: str) -> TextResponse:
        """Return the prompt's last line, with metadata marking it as a stub response."""
        text = prompt.rpartition("\n")[2]
        metadata = {
            "model": "offline stand-in",
            "stand_in": True,
            "endpoint": self.endpoint,
        }
        return TextResponse(text, {**metadata, "text": text})


@dataclass(frozen=True)
class TextService:
    """Model connection settings. Each task creates its own client with ``client(endpoint)``."""

    client: Callable[[str], TextClient] = OfflineClient
    endpoint: str = "offline"
    max_concurrent_calls: int = 4


def generate_text(prompts_df: DataFrame, service: TextService) -> DataFrame:
    """Append the model's response to each ``prompt_text``. Failed rows are kept with their error.

    Every action on the result calls the service again, so materialize it before reuse.
    """

    def append_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        for batch in batches:
            client = client or service.client(service.endpoint)
            responses = [
                _call_model(client, prompt)
                for prompt in batch["prompt_text"].to_pylist()
            ]
            for index, name in enumerate(RESPONSE_COLUMNS):
                values = pa.array(
                    [response[index] for response in responses], pa.string()
                )
                batch = batch.append_column(name, values)
            yield batch

    schema = prompts_df.schema.toNullable()
    for name in RESPONSE_COLUMNS:
        schema = schema.add(name, "string")
    # Each task makes one call at a time, so the partition count caps concurrency.
    return prompts_df.repartition(service.max_concurrent_calls).mapInArrow(
        append_responses, schema
    )


def _call_model(client: TextClient, prompt: str) -> tuple[str | None, str, str | None]:
    try:
        text, response = client.generate(prompt)
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
        return None, json.dumps({"error": error}), error
    return text, json.dumps(response, default=str), None
