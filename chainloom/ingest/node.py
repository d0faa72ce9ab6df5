"""Node clients backed by a live JSON-RPC endpoint or by recorded responses."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.decoding.headers import block_times
from chainloom.operators.dedup import min_row_per_key
from chainloom.plans.headers import build_header_requests
from chainloom.plans.ranges import REQUEST_KEY, log_request_payload, normalize_requests
from chainloom.plans.resume import get_chain_head
from chainloom.sources.answers import OK, TOO_MANY_REQUESTS, parse_log_responses
from chainloom.sources.inputs import read_table
from chainloom.sources.schemas import INT, LOG_RESPONSES, TEXT, TIME, schema

# Sends one JSON-RPC payload and returns (HTTP status, body). Either is None if not received.
Transport = Callable[[str], tuple[int | None, str | None]]


@dataclass(frozen=True)
class RequestPolicy:
    """Rate limit and retry settings for node requests.

    `interval` is the number of seconds between calls, across all connections. `backoff` is the
    delay after a rate-limited response and before retrying failed requests. `attempts` is the
    maximum number of times a run sends a request before deferring it to the next run.
    """

    interval: float = 0.1
    backoff: float = 2.0
    attempts: int = 8


# Replay needs no throttling, and further retries after the first return nothing new.
REPLAY_REQUEST_POLICY = RequestPolicy(interval=0.0, backoff=0.0, attempts=2)


class Node(Protocol):
    """Serves DataFrames of requests. `retry` indicates that the requests previously failed."""

    def head(self, policy: RequestPolicy) -> int | None:
        """Return the latest block number."""

    def log_answers(
        self, requests: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        """Return exactly one response per log request, in the `log_responses` schema."""

    def header_answers(
        self, blocks: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        """Return responses for the given block numbers, in the `header_responses` schema."""


@dataclass(frozen=True)
class HttpTransport:
    """POSTs to an endpoint. The URL is omitted from the repr since it often holds an API key."""

    url: str = field(repr=False)
    timeout: float = 30.0

    def __call__(self, payload: str) -> tuple[int | None, str | None]:
        request = Request(
            self.url, payload.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class LiveNode:
    """Calls a node from the executors, splitting the rate limit across `connections` tasks."""

    transport: Transport
    connections: int = 4

    def head(self, policy: RequestPolicy) -> int:
        payload = json.dumps(
            {"jsonrpc": "2.0", "id": 1, "method": "eth_blockNumber", "params": []}
        )
        for _ in range(policy.attempts):
            status, body = self.transport(payload)
            with suppress(KeyError, TypeError, ValueError):
                if status == OK:
                    return int(json.loads(body)["result"], 16)
            time.sleep(policy.backoff)
        raise ConnectionError("The node did not report its newest block.")

    def log_answers(
        self, requests: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        return self._send(requests.withColumn("payload", log_request_payload()), policy)

    def header_answers(
        self, blocks: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        return self._send(build_header_requests(blocks).select("payload"), policy)

    def _send(self, requests: DataFrame, policy: RequestPolicy) -> DataFrame:
        transport = self.transport
        interval = policy.interval * self.connections
        responses = requests.repartition(self.connections, "payload").mapInArrow(
            lambda batches: send_throttled_requests(
                batches, transport, interval, policy.backoff
            ),
            schema(requests.schema, received_at=TIME, http_status=INT, body=TEXT),
        )
        response_id = F.xxhash64("payload", "received_at")
        return responses.withColumn("response_id", response_id).drop("payload")


def send_throttled_requests(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    interval: float,
    backoff: float,
) -> Iterator[pa.RecordBatch]:
    """Send each `payload` in order, yielding single-row batches since a body can be megabytes."""
    next_call_at = time.monotonic()
    for batch in batches:
        for row_index, payload in enumerate(batch["payload"].to_pylist()):
            time.sleep(max(0.0, next_call_at - time.monotonic()))
            next_call_at = time.monotonic() + interval
            status, body = transport(payload)
            if status == TOO_MANY_REQUESTS:
                next_call_at = max(next_call_at, time.monotonic() + backoff)
            yield (
                batch.slice(row_index, 1)
                .append_column("received_at", pa.array([datetime.now(timezone.utc)]))
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column("body", pa.array([body], pa.string()))
            )


@dataclass(frozen=True)
class ReplayNode:
    """Replays recorded responses by joining them to the requests.

    A first attempt gets the earliest recorded response. A retry gets the earliest successful
    response, or the original failure if the request never succeeded.
    """

    log_responses: DataFrame
    header_responses: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> ReplayNode:
        """Create a node from the responses recorded in `data_dir`."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("log_responses", "header_responses")
            )
        )

    def requests(self) -> DataFrame:
        """Return the recorded log requests, one row per attempt."""
        return self.log_responses.select(*REQUEST_KEY)

    def head(self, policy: RequestPolicy) -> int | None:
        return get_chain_head(block_times(self.header_responses)).first()[0]

    def log_answers(
        self, requests: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        recorded = normalize_requests(self.log_responses)
        order_by = ["response_id"]
        if retry:
            matched = recorded.join(requests, REQUEST_KEY, "left_semi")
            recorded = parse_log_responses(matched).drop("items")
            order_by = [F.col("failure").isNotNull(), *order_by]
        responses = min_row_per_key(recorded, REQUEST_KEY, order_by)
        return requests.join(responses, REQUEST_KEY, "left").select(
            *LOG_RESPONSES.names
        )

    def header_answers(
        self, blocks: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        # Recorded header responses omit their request, so the first attempt returns all of them.
        return self.header_responses.filter(F.lit(not retry))
