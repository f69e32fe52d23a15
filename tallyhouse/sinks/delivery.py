"""Send invoice documents to a receiver from the executors, recording a receipt for each.

Delivery is at-least-once: a retried task resends its documents. Every request therefore includes
the access key, which the receiver can use to deduplicate.
"""

from __future__ import annotations

import hashlib
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import SqlFunction, alias_columns
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.upserts import latest_per_key
from tallyhouse.sinks.tables import Table, VersionedFolder, repartition_for_write
from tallyhouse.storage import SharedPath, scratch_folder

# Takes the access key and the JSON body, and returns the status and the response text.
Sender = Callable[[str | None, str], tuple[int, str]]

# Only these statuses mean that a document was stored; 202 and 204 do not.
SUCCESS_STATUSES = (200, 201)
_DIGEST_SQL = "unhex(sha2(body, 256))"
_DOCUMENT_KEY = ("access_key", "revision")
_RECEIPT_SCHEMA = (
    "access_key string, digest binary, revision int, "
    "status int, response string, outcome string, round_no int"
)


@dataclass(frozen=True)
class HttpSender:
    """POSTs each document to a URL."""

    url: str
    timeout_seconds: float = 30.0

    def __call__(self, access_key: str | None, body: str) -> tuple[int, str]:
        payload = body.encode()
        # Include the digest so that a corrected invoice is not treated as a duplicate.
        idempotency_key = f"{urllib.parse.quote(access_key or '')}:{hashlib.sha256(payload).hexdigest()}"
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": idempotency_key,
        }
        request = urllib.request.Request(self.url, payload, headers, method="POST")
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


_DRY_RUN_RESPONSES = {
    **dict.fromkeys("012345", (200, "stored")),
    "6": (201, "created"),
    "7": (204, "no content"),
    "8": (500, "internal error"),
}


def rehearsal_receiver(access_key: str | None, body: str) -> tuple[int, str]:
    """Simulate a receiver offline for dry runs. The key's last digit selects the outcome."""
    response = _DRY_RUN_RESPONSES.get((access_key or "")[-1:])
    if response is None:
        raise ConnectionError("the receiver did not answer")
    return response


def recovered_rehearsal_receiver(access_key: str | None, body: str) -> tuple[int, str]:
    """Simulate ``rehearsal_receiver`` after its outage, when only the server errors remain."""
    return _DRY_RUN_RESPONSES["8" if (access_key or "").endswith("8") else "0"]


def receipts_folder(output: SharedPath, send: Sender | None) -> SharedPath:
    """Return the receipts folder, using a separate one for dry runs.

    Otherwise a real run would treat the dry run's invoices as already delivered.
    """
    return output if send is not None else output / "rehearsal"


@SqlFunction
def classify_delivery(status: str) -> str:
    """Classify an HTTP status as ``sent`` or ``error``. A null status is an error."""
    return f"if({status} IN {SUCCESS_STATUSES}, 'sent', 'error')"


def deliver_documents(
    documents: DataFrame,
    send: Sender,
    pause_seconds: float = 0.0,
    connections: int | None = None,
) -> DataFrame:
    """Send each row's ``body``, and add ``status``, ``outcome`` and, for errors, ``response``.

    Every evaluation of the result resends the documents, so write it once and read it back. A task
    sleeps ``pause_seconds`` after each status 200, which means the receiver has started processing.
    At most ``connections`` tasks send concurrently. An exception fails only its own document.
    """

    def try_send(access_key: str | None, body: str) -> tuple[int | None, str | None]:
        try:
            status, text = send(access_key, body)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"
        if status == 200 and pause_seconds:
            time.sleep(pause_seconds)
        return status, None if status in SUCCESS_STATUSES else text

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(
                    try_send, batch["access_key"].to_pylist(), batch["body"].to_pylist()
                )
            )
            statuses = pa.array([status for status, _ in results], pa.int32())
            responses = pa.array([text for _, text in results], pa.string())
            yield batch.append_column("status", statuses).append_column(
                "response", responses
            )

    if connections is not None:
        documents = documents.repartition(connections)
    schema = (
        StructType(list(documents.schema))
        .add("status", "integer")
        .add("response", "string")
    )
    receipts = documents.mapInArrow(send_batches, schema)
    return receipts.withColumn("outcome", classify_delivery("status"))


class ResumableDelivery:
    """An outbox with one current document per access key, plus receipts for every delivery round.

    A round sends one outbox partition (``portion``) at a time and commits its receipts, so an
    interruption causes at most one partition to be resent. Each receipt records the ``digest`` of
    the exact body that was sent.
    """

    def __init__(
        self,
        root: SharedPath,
        pause_seconds: float = 0.0,
        connections: int | None = None,
    ):
        self.pause_seconds = pause_seconds
        self.connections = connections
        self.outbox = Table(root / "outbox", partition_by=["portion"])
        self.receipts = Table(root / "receipts")

    def fill_outbox(self, documents: DataFrame, portions: int) -> None:
        """Append new documents to the outbox, and corrected ones as their next ``revision``.

        A correction supersedes a failed or pending body and restarts its delivery rounds. An
        invoice with a success receipt is never enqueued again.
        """
        self.receipts.create(StructType.fromDDL(_RECEIPT_SCHEMA))
        entries = documents.selectExpr("access_key", "body", f"{_DIGEST_SQL} AS digest")
        revision_sql = "1"
        if self.outbox.exists():
            delivered = self.receipts.read().where("outcome = 'sent'")
            latest_revisions = (
                self.outbox.read()
                .groupBy("access_key")
                .agg(F.expr("max(struct(revision, digest)) AS held"))
            )
            undelivered = entries.join(delivered, "access_key", "anti")
            joined = undelivered.join(latest_revisions, "access_key", "left")
            entries = joined.where("digest IS DISTINCT FROM held.digest")
            revision_sql = "coalesce(held.revision, 0) + 1"
        outbox_cols = alias_columns(
            revision=revision_sql, portion=f"pmod(hash(access_key), {portions:d})"
        )
        self.outbox.append(entries.select("access_key", "body", "digest", *outbox_cols))

    def pending(self, round_no: int, portions: Observation | None = None) -> DataFrame:
        """Return current documents with no success receipt and none from this or a later round.

        The ``portions`` observation collects two sets of outbox partitions: ``open`` (those with a
        pending document) and ``begun`` (those with a non-pending document).
        """
        outbox = self.outbox.read()
        settled_receipts = self.receipts.read().where(
            f"outcome = 'sent' OR round_no >= {round_no:d}"
        )
        settled_sources = {
            "if(outcome = 'sent', double('inf'), revision)": settled_receipts,
            "revision - 1": outbox.where("revision > 1"),
        }
        settled = union_all(
            df.selectExpr(
                "access_key AS settled_key", f"{revision_sql} AS last_settled"
            )
            for revision_sql, df in settled_sources.items()
        )
        is_settled = F.expr("access_key = settled_key AND revision <= last_settled")
        joined = outbox.join(settled, is_settled, "left")
        if portions is not None:
            metrics = alias_columns(
                open="collect_set(if(settled_key IS NULL, portion, NULL))",
                begun="collect_set(if(settled_key IS NULL, NULL, portion))",
            )
            joined = joined.observe(portions, *metrics)
        return joined.where("settled_key IS NULL").drop(*settled.columns)

    def send_round(
        self, round_no: int, send: Sender, stop_after: int | None = None
    ) -> None:
        """Send pending documents from at most ``stop_after`` partitions. Call again to resume.

        Each call reads the receipts once and stages the pending keys by partition. A fully pending
        partition needs no join, so its documents are sent without a shuffle.
        """
        spark = self.outbox.root.spark
        observation = Observation()
        pending = self.pending(round_no, observation).select(*_DOCUMENT_KEY, "portion")
        with scratch_folder(spark) as staging_dir:
            pending.write.parquet(str(staging_dir), "append", partitionBy="portion")
            for partition_id in sorted(observation.get["open"])[:stop_after]:
                to_send = (
                    self.outbox.read()
                    .where(f"portion = {partition_id}")
                    .drop("portion")
                )
                if partition_id in observation.get["begun"]:
                    reader = spark.read.schema(pending.drop("portion").schema)
                    keys = reader.parquet(str(staging_dir / f"portion={partition_id}"))
                    to_send = skew_safe_join(
                        to_send, keys, _DOCUMENT_KEY, "semi", nulls_match=True
                    )
                receipts = deliver_documents(
                    to_send, send, self.pause_seconds, self.connections
                )
                self.receipts.append(
                    receipts.drop("body").withColumn("round_no", F.lit(round_no))
                )

    def last_receipts(self) -> DataFrame:
        """Return the latest receipt for each invoice."""
        return latest_per_key(
            self.receipts.read(), ["access_key"], ["revision", "round_no"]
        )

    def receipts_for(self, documents: DataFrame) -> DataFrame:
        """Return each document's latest receipt, with ``is_current`` true if the digests match."""
        digests = documents.selectExpr("access_key", f"{_DIGEST_SQL} AS wanted")
        joined = digests.join(self.last_receipts(), "access_key", "left")
        return joined.selectExpr("*", "digest <=> wanted AS is_current").drop("wanted")


def write_json_lines(
    documents: DataFrame, folder: SharedPath, partition_by: str
) -> SharedPath:
    """Publish each row's ``body`` as a line of UTF-8 text, and return the output folder."""
    lines = repartition_for_write(
        documents.select(partition_by, "body"), [partition_by]
    )
    with VersionedFolder(folder).new_version() as version_dir:
        lines.write.partitionBy(partition_by).text(str(version_dir))
    return version_dir
