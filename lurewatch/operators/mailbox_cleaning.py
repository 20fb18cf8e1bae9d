"""Losslessly rewrite each mailbox archive as a clean archive and a quarantine archive.

Pieces are scored in parallel regardless of archive size. Writing a file and computing its checksum
is sequential, so one task then streams each archive's pieces in order, one message at a time.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from lurewatch.functions.risk import HIGH_MIN_SCORE, Weights
from lurewatch.operators.mailboxes import parse_pieces
from lurewatch.operators.scoring import with_offline_score
from lurewatch.sources.discovery import locate
from lurewatch.sources.scratch import materialize

SUMMARY_COLUMNS = (
    "message_count",
    "removed_count",
    "clean_bytes",
    "quarantine_bytes",
    "clean_md5",
    "quarantine_md5",
)
REMOVAL_COLUMNS = ("message_no", "first_byte", "n_bytes", "score")

_REPORT_SCHEMA = pa.schema(
    (name, pa.string() if name.endswith(("path", "md5")) else pa.int64())
    for name in ("mbox_id", "path", *SUMMARY_COLUMNS, *REMOVAL_COLUMNS)
)


def rewrite_archives(
    pieces: DataFrame, output_uri: str, weights: Weights
) -> tuple[DataFrame, DataFrame]:
    """Write `clean/<mbox_id>.mbox` and `quarantine/<mbox_id>.mbox` for each archive.

    `pieces` is the output of `mailboxes.split_blocks_losslessly`. A piece without headers comes
    from a body line that looks like an envelope line, so it is merged into the previous message.
    A message is quarantined if any of its pieces scores HIGH.

    Returns two DataFrames: one row per archive, with null `SUMMARY_COLUMNS` if it is unreadable,
    and one row per removed message, with its zero-based index and byte range in the original.
    """
    scored = with_offline_score(parse_pieces(pieces), weights).select(
        "mbox_id", "path", "block", "index", "owned", "is_blank", "has_headers", "score"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (mbox_id, path), archive_pieces in groupby(
            rows, itemgetter("mbox_id", "path")
        ):
            reports = _rewrite_archive(archive_pieces, output_uri, f"{mbox_id}.mbox")
            report_rows = [
                {"mbox_id": mbox_id, "path": path, **report} for report in reports
            ]
            yield pa.RecordBatch.from_pylist(report_rows, _REPORT_SCHEMA)

    # Sort unreadable pieces first so that their archive is skipped before anything is written.
    sorted_pieces = scored.repartition("mbox_id").sortWithinPartitions(
        "mbox_id", isnotnull("owned"), "block", "index"
    )
    reports = materialize(
        sorted_pieces.mapInArrow(write_partition, from_arrow_schema(_REPORT_SCHEMA)),
        "rewritten",
    )
    return (
        reports.where("message_no IS NULL").select("mbox_id", "path", *SUMMARY_COLUMNS),
        reports.where("message_no IS NOT NULL").select(
            "mbox_id", "path", *REMOVAL_COLUMNS
        ),
    )


class _AtomicArchiveWriter:
    """Write to a temporary file and rename it on completion, so task retries are idempotent."""

    def __init__(self, folder_uri: str, name: str):
        self._system, folder = locate(folder_uri)
        self._draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
        self._path = f"{folder}/{name}"
        self._stream = self._system.open_output_stream(self._draft)
        self.digest = hashlib.md5(usedforsecurity=False)
        self.n_bytes = 0

    def append(self, content: bytes) -> None:
        self._stream.write(content)
        self.digest.update(content)
        self.n_bytes += len(content)

    def finish(self) -> None:
        self._stream.close()
        self._system.move(self._draft, self._path)


def _rewrite_archive(
    pieces: Iterator[dict], output_uri: str, name: str
) -> Iterator[dict]:
    """Write an archive's two output files. Yield a row per removed message, then a summary row."""
    first = next(pieces)
    if first["owned"] is None:
        yield {}
        return
    clean, quarantine = (
        _AtomicArchiveWriter(f"{output_uri}/{subdir}", name)
        for subdir in ("clean", "quarantine")
    )
    if first["is_blank"]:
        clean.append(first["owned"])
    n_messages = n_removed = 0
    for message in _group_into_messages(
        pieces if first["is_blank"] else chain([first], pieces)
    ):
        content = b"".join(piece["owned"] for piece in message)
        score = max(piece["score"] for piece in message)
        if score >= HIGH_MIN_SCORE:
            removal = (
                n_messages,
                clean.n_bytes + quarantine.n_bytes,
                len(content),
                score,
            )
            yield dict(zip(REMOVAL_COLUMNS, removal, strict=True))
            n_removed += 1
        (quarantine if score >= HIGH_MIN_SCORE else clean).append(content)
        n_messages += 1
    clean.finish()
    quarantine.finish()
    checksums = clean.digest.hexdigest(), quarantine.digest.hexdigest()
    summary = n_messages, n_removed, clean.n_bytes, quarantine.n_bytes, *checksums
    yield dict(zip(SUMMARY_COLUMNS, summary, strict=True))


def _group_into_messages(pieces: Iterable[dict]) -> Iterator[list[dict]]:
    message = []
    for piece in pieces:
        if message and piece["has_headers"] is not False:
            yield message
            message = []
        message.append(piece)
    if message:
        yield message


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
