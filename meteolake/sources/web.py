"""Call a web API from Spark tasks, one request per row."""

import math
import os
import random
import secrets
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake.schemas import BIGINT, INT, STRING, TIME, schema_of
from meteolake.session import register_module_by_value
from meteolake.sources.scratch import materialise

register_module_by_value(__name__)

# Takes a URL and a timeout in seconds, and returns the status code and body. Raises OSError if there is no response.
Transport = Callable[[str, float], tuple[int, str]]

_RESPONSE_SCHEMA = schema_of(
    response_id=BIGINT, fetched_at=TIME, status_code=INT, body=STRING
)
_ARROW_TYPES = (pa.int64(), pa.timestamp("us"), pa.int32(), pa.string())
# Transient failures. None means that no response was received.
_RETRYABLE_STATUS_CODES = {None, 408, 429, 500, 502, 503, 504}


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body. This is the default transport."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


def key_from_environment(env_var: str) -> Callable[[], str]:
    """Return a function that reads the API key from an environment variable on each executor."""
    return lambda: os.environ[env_var]


@dataclass(frozen=True)
class Client:
    """An HTTP API client. At most `tasks` times `calls_per_task` requests run concurrently.

    Transient failures are retried, up to `attempts` attempts in total, with jittered exponential backoff from `pause`.
    `access_key` is called inside the tasks, so the key never appears in a column, query plan or event log.
    """

    access_key: Callable[[], str]
    key_parameter: str = "appid"
    transport: Transport = http_get
    timeout: float = 10
    tasks: int = 8
    calls_per_task: int = 4
    requests_per_task: int = 500
    attempts: int = 3
    pause: float = 1

    def get(
        self, url: str, params: Mapping[str, str]
    ) -> tuple[int, datetime, int | None, str | None]:
        """Return a new response id, fetch time, status code and body. The last two are None if there is no response."""
        api_key = self.access_key()
        query = urllib.parse.urlencode({**params, self.key_parameter: api_key})
        for attempt in range(1, self.attempts + 1):
            try:
                status, body = self.transport(f"{url}?{query}", self.timeout)
            except (OSError, HTTPException):
                status = body = None
            if status not in _RETRYABLE_STATUS_CODES or attempt == self.attempts:
                break
            time.sleep(self.pause * 2 ** (attempt - 1) * random.uniform(0.5, 1.5))
        if body and api_key:
            # Redact the API key, because error pages often echo the request.
            body = body.replace(api_key, "[key]").replace(
                urllib.parse.quote_plus(api_key), "[key]"
            )
        return (
            secrets.randbits(63),
            datetime.now(timezone.utc).replace(tzinfo=None),
            status,
            body,
        )


def fetch_responses(
    requests: DataFrame, client: Client, url: str, params: Mapping[str, Column]
) -> DataFrame:
    """Call the API for each row, adding `response_id`, `fetched_at`, `status_code` and `body`.

    A failed request does not affect the others. Responses are materialised immediately, so downstream computation,
    including recomputation after a failure, never calls the API again. Requests are sent in sequential chunks, so a
    lost task repeats only about `requests_per_task` of them.
    """
    response_columns = _RESPONSE_SCHEMA.names

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.calls_per_task) as pool:
            for batch in batches:
                responses = pool.map(
                    lambda row_params: client.get(url, row_params),
                    batch["_parameters"].to_pylist(),
                )
                arrays = [
                    pa.array(column, arrow_type)
                    for column, arrow_type in zip(zip(*responses), _ARROW_TYPES)
                ]
                yield pa.record_batch(
                    [*batch.columns[:-1], *arrays],
                    [*batch.schema.names[:-1], *response_columns],
                )

    params_struct = F.struct([value.alias(name) for name, value in params.items()])
    num_chunks = max(
        math.ceil(requests.count() / (client.tasks * client.requests_per_task)), 1
    )
    staged_df = materialise(
        requests.withColumn("wave", F.pmod(F.xxhash64(*requests.columns), num_chunks)),
        "requests",
        "wave",
    )

    def fetch_chunk(chunk_id: int) -> DataFrame:
        chunk_df = staged_df.filter(F.col("wave") == chunk_id).repartition(
            client.tasks, *requests.columns
        )
        input_df = chunk_df.select(
            *requests.columns, params_struct.alias("_parameters")
        )
        return materialise(
            input_df.mapInArrow(
                fetch_partition, StructType([*requests.schema, *_RESPONSE_SCHEMA])
            ),
            "answers",
        )

    return reduce(DataFrame.union, map(fetch_chunk, range(num_chunks)))
