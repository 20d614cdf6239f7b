"""Send requests and persist each response as a receipt (a JSON log record) as soon as it arrives.

Receipts are written directly to shared storage, bypassing Spark's output commit. Retried tasks and restarted runs
resume from their receipts, so only an in-flight request can be sent twice.
"""

import base64
import io
import json
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertide.sources.folders import Folder, open_store
from tickertide.sources.pacing import RateLimiter, BackoffRegistry
from tickertide.sources.remote import RESPONSE_FIELDS, CallPolicy, Response, Transport


def _load_call_history(store: FileSystem, folder: str) -> tuple[Counter, set[str]]:
    """Load attempt counts and the requests that need no retry from the folder's receipts, skipping truncated lines."""
    attempts, completed = Counter(), set()
    for file in store.get_file_info(FileSelector(folder)):
        with store.open_input_stream(file.path) as source:
            for line in io.BufferedReader(source):
                with suppress(ValueError):
                    receipt = json.loads(line)
                    attempts[receipt["request"]] += 1
                    if receipt["retry_delay"] is None:
                        completed.add(receipt["request"])
    return attempts, completed


@contextmanager
def _open_receipt_writer(
    store: FileSystem, folder: str
) -> Iterator[Callable[[bytes], None]]:
    """Yield a function that persists a single line.

    Local filesystems retain writes to an open file. Other stores only persist a file on close, so each line is
    written to a separate file there.
    """

    def write_to_new_file(line: bytes) -> None:
        with store.open_output_stream(f"{folder}/{uuid.uuid4().hex}.json") as sink:
            sink.write(line)

    if store.type_name == "local":
        with store.open_output_stream(
            f"{folder}/{uuid.uuid4().hex}.json"
        ) as shared_file:
            yield shared_file.write
    else:
        yield write_to_new_file


def fetch_payloads(
    requests: DataFrame,
    keys: Sequence[str],
    transport: Transport,
    policy: CallPolicy,
    receipts_folder: Folder,
) -> None:
    """Send all requests in one Spark job and write each response with its request's ``keys`` to ``receipts_folder``.

    Each attempt gets its own receipt. Failures are isolated per request, and backing off from one host does not block
    the others. ``error`` holds only the exception's class name, because the message may contain a secret. After an
    overloaded host triggers a backoff, each worker sends it at most the one request it was already about to send.
    """
    send = transport.send
    root = receipts_folder.qualified()
    workers = policy.workers or requests.sparkSession.sparkContext.defaultParallelism

    def send_request(
        request: Mapping, attempt: int, started_at: float
    ) -> tuple[Response, dict]:
        try:
            response, error = send(request, policy), None
        except Exception as exc:
            response, error = Response(None, None), exc
        return response, {
            "called_at": datetime.fromtimestamp(started_at, UTC).isoformat(),
            "attempt": attempt,
            "http_status": response.status,
            "body": (
                None
                if response.body is None
                else base64.b64encode(response.body).decode()
            ),
            "recording_id": response.recording_id,
            "error": None if error is None else type(error).__name__,
            "retry_delay": policy.retry_delay(attempt, response, error),
            "request": request["request"],
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = TaskContext.get().partitionId()
        store, folder = open_store(f"{root}/worker-{worker}")
        store.create_dir(folder)
        (attempts, completed), limiter = _load_call_history(store, folder), RateLimiter(
            policy.pause, worker, workers
        )
        backoff_registry = BackoffRegistry(*open_store(f"{root}/_rests"), worker)
        with _open_receipt_writer(store, folder) as write_receipt:
            for batch in batches:
                queues = defaultdict(deque)
                for request in batch.to_pylist():
                    if request["request"] not in completed:
                        queues[request["host"]].append(request)
                while hosts := [host for host, queue in queues.items() if queue]:
                    for backoff in backoff_registry.rests(hosts):
                        limiter.rest(*backoff)
                    host, started_at = limiter.wait(hosts)
                    request = queues[host][0]
                    attempts[request["request"]] += 1
                    response, receipt = send_request(
                        request, attempts[request["request"]], started_at
                    )
                    write_receipt(f"{json.dumps(receipt)}\n".encode())
                    if backoff_seconds := policy.host_rest(
                        response, receipt["retry_delay"]
                    ):
                        backoff_registry.post(host, backoff_seconds)
                    if receipt["retry_delay"] is None:
                        queues[host].popleft()
                    else:
                        limiter.rest(host, receipt["retry_delay"])
        yield from ()

    prepared = transport.prepare(
        requests.select(*dict.fromkeys([*keys, "url", "payload"]))
    )
    host_name = F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1)
    )
    keyed_requests = prepared.withColumns(
        {"host": host_name, "request": F.to_json(F.struct(*keys))}
    )
    # Hash-partition by request key so that a retried task gets the same requests and finds its receipts.
    partitioned = keyed_requests.repartition(workers, "request")
    partitioned.mapInArrow(fetch_partition, "request string").write.format("noop").mode(
        "append"
    ).save()


def read_receipts(folder: Folder, key_schema: StructType) -> DataFrame:
    """Read the request keys and response fields of every recorded attempt."""
    reader = folder.spark.read.schema(f"{RESPONSE_FIELDS}, request string")
    receipts = reader.json(
        folder.path, mode="DROPMALFORMED", recursiveFileLookup=True
    ).dropna(subset="request")
    return (
        receipts.withColumn("request", F.from_json("request", key_schema))
        .select("request.*", "*")
        .drop("request")
    )
