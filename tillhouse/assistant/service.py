"""Send requests to a caller-supplied text service from Spark tasks."""

from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from threading import Lock, Thread
from time import monotonic

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.defaults import TEXT_MODEL
from tillhouse.runtime.session import pickle_module_by_value, get_shuffle_partitions
from tillhouse.schemas import INT, TEXT, build_schema

pickle_module_by_value(__name__)

PostFunction = Callable[[str, float], tuple[int, str]]

_REPLY_SCHEMA = build_schema(status_code=INT, reply_body=TEXT, failure=TEXT)


@dataclass(frozen=True)
class TextService:
    """Client for a language model's chat-completion API.

    Attributes:
        post: takes a JSON request and a timeout in seconds, and returns the HTTP status and body.
            It runs in multiple threads on executors, so it must be picklable and thread-safe.
        tasks: number of tasks that send requests; defaults to one per shuffle partition.
        calls_per_task: maximum number of concurrent requests per task.
    """

    post: PostFunction
    model: str = TEXT_MODEL
    timeout_seconds: float = 60.0
    tasks: int | None = None
    calls_per_task: int = 8

    def send(self, requests: DataFrame) -> DataFrame:
        """Send each `request` and replace that column with `status_code` and `reply_body`.

        A call that raises or times out sets `failure` instead, without affecting other rows.
        Every action on the result resends the requests, so materialize it before use.
        """
        send_batch = partial(
            _send_concurrently, self.post, self.timeout_seconds, self.calls_per_task
        )

        @F.arrow_udf(_REPLY_SCHEMA)
        def call_service(batch: pa.Array) -> pa.Array:
            return pa.array(send_batch(batch.to_pylist()), to_arrow_type(_REPLY_SCHEMA))

        repartitioned_df = requests.repartition(
            self.tasks or get_shuffle_partitions(requests.sparkSession)
        )
        replies_df = repartitioned_df.withColumn(
            "_reply", call_service.asNondeterministic()("request")
        )
        return replies_df.select("*", "_reply.*").drop("request", "_reply")


def _send_concurrently(
    post: PostFunction, seconds: float, open_calls: int, requests: list[str]
) -> list[dict]:
    """Send requests with at most `open_calls` in flight and return the replies in request order."""
    queue = deque(enumerate(requests))
    replies = [{"failure": f"no reply in {seconds:g} s"}] * len(requests)

    def drain_queue() -> None:
        while queue:
            _run_request_worker(post, seconds, queue, replies)

    with ThreadPoolExecutor(open_calls) as pool:
        for future in [pool.submit(drain_queue) for _ in range(open_calls)]:
            future.result()
    return replies


def _run_request_worker(
    post: PostFunction, seconds: float, queue: deque, replies: list[dict]
) -> None:
    """Send queued requests on one worker thread until the queue is empty or a request times out.

    The timeout is also enforced here in case `post` ignores it. A timed-out thread is abandoned:
    its late reply is discarded and it takes no further requests.
    """
    lock, deadline, timed_out = Lock(), monotonic() + seconds, False

    def process_requests() -> None:
        nonlocal deadline
        while True:
            try:
                index, request = queue.popleft()
            except IndexError:
                return
            reply = _send_request(post, seconds, request)
            with lock:
                if timed_out:
                    return
                replies[index], deadline = reply, monotonic() + seconds

    worker = Thread(target=process_requests, daemon=True)
    worker.start()
    while worker.is_alive() and not timed_out:
        worker.join(deadline - monotonic())
        with lock:
            timed_out = monotonic() >= deadline


def _send_request(post: PostFunction, seconds: float, request: str) -> dict:
    try:
        status, body = post(request, seconds)
        return {"status_code": int(status), "reply_body": _sanitize_utf8(body)}
    except Exception as error:
        return {"failure": _sanitize_utf8(f"{type(error).__name__}: {error}")}


def _sanitize_utf8(text: str | None) -> str | None:
    return text and text.encode(errors="replace").decode()
