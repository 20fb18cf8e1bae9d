"""Parse raw message bytes into headers and a flat list of MIME parts.

MIME allows arbitrary nesting and charsets, which Spark SQL cannot handle, so this step runs in a
Python UDF. It only splits and decodes; column expressions select the body and attachments and
detect defects. It scans directly for boundaries, whereas the standard library's parser iterates
over every line of every attachment.
"""

import binascii
import re
import sys
from collections.abc import Callable, Iterator
from email.message import Message
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

# Maps mail record columns to their source headers.
RECORD_HEADERS = {
    "sender": b"from",
    "reply_to": b"reply-to",
    "return_path": b"return-path",
    "subject": b"subject",
    "date_header": b"date",
}
TEXT_TYPES = ("text/plain", "text/html")

# Messages take several times their raw size as Python objects, so flush to Arrow at this threshold.
_CHUNK_BYTES = 2**19

_PART_TYPE = pa.struct(
    dict.fromkeys(["mime_type", "disposition", "filename", "text"], pa.string())
)
_MESSAGE_TYPE = pa.struct(
    {
        **dict.fromkeys(RECORD_HEADERS, pa.string()),
        "has_headers": pa.bool_(),
        "closed": pa.bool_(),
        "parts": pa.list_(_PART_TYPE),
        "error": pa.string(),
    }
)

_ENVELOPE = re.compile(rb"(?:From .*\n?)?")
_HEADER = re.compile(rb"([!-9;-~]+):(.*(?:\n[ \t].*)*)\n?")
_BLANK_LINE = re.compile(rb"(?:\r?\n)?")
_BOUNDARY_END = re.compile(rb"(--)?[ \t]*\r?(?=\n|\Z)")
_ENCODED_WORD = re.compile(rb"=\?([\w.:-]+)(?:\*[\w-]*)?\?([bBqQ])\?([^?]*)\?=")
_ENCODED_RUN = re.compile(
    rb"%b(?:[ \t]*%b)*" % (_ENCODED_WORD.pattern, _ENCODED_WORD.pattern)
)
_NOT_BASE64 = bytes(b for b in range(256) if not (bytes([b]).isalnum() or b in b"+/"))


def parse_message(content: Column | str) -> Column:
    """Parse a message into a struct of five headers, `has_headers`, `closed`, `parts` and `error`.

    `parts` is in depth-first order, starting with the message itself. A part's `text` is its
    decoded payload if that is non-empty and is plain text, HTML or the whole message. `closed`
    indicates whether the outermost multipart has its closing boundary. If parsing fails, only
    `error` is set. Null content returns null.
    """

    @arrow_udf(from_arrow_schema(_MESSAGE_TYPE))
    def unpack(contents: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_parse_in_chunks(contents)))

    return unpack(content)


def _parse_in_chunks(contents: pa.Array) -> Iterator[pa.Array]:
    buffer, n_bytes = [], 0
    for content in contents:
        raw = content.as_py()
        buffer.append(_try_parse_message(raw))
        n_bytes += len(raw or b"")
        if n_bytes >= _CHUNK_BYTES:
            yield pa.array(buffer, _MESSAGE_TYPE)
            buffer, n_bytes = [], 0
    yield pa.array(buffer, _MESSAGE_TYPE)


def _try_parse_message(raw: bytes | None) -> dict | None:
    try:
        return None if raw is None else _parse_raw_message(raw)
    except Exception as error:
        # Mail is untrusted input, and one malformed message must not fail the whole task.
        return {"error": f"malformed: {type(error).__name__}"}


def _parse_raw_message(raw: bytes) -> dict:
    headers, payload = _split_headers(raw[_ENVELOPE.match(raw).end() :])
    children, closed = _split_child_entities(headers, payload, ends_file=True)
    return {
        **{
            column: _decode_header(headers.get(name))
            for column, name in RECORD_HEADERS.items()
        },
        "has_headers": bool(headers),
        "closed": closed,
        "parts": [_parse_part(headers, b"" if children else payload), *_walk(children)],
    }


def _walk(entities: list[tuple[bytes, bool]]) -> Iterator[tuple]:
    stack = entities[::-1]
    while stack:
        entity, ends_file = stack.pop()
        headers, payload = _split_headers(entity)
        yield _parse_part(
            headers, payload if _get_mime_type(headers) in TEXT_TYPES else b""
        )
        stack += reversed(_split_child_entities(headers, payload, ends_file)[0])


def _split_headers(entity: bytes) -> tuple[dict[bytes, bytes], bytes]:
    headers, position = {}, 0
    while match := _HEADER.match(entity, position):
        headers.setdefault(
            match[1].lower(), match[2].translate(None, b"\r\n").lstrip(b" \t")
        )
        position = match.end()
    return headers, entity[_BLANK_LINE.match(entity, position).end() :]


def _split_child_entities(
    headers: dict, payload: bytes, ends_file: bool
) -> tuple[list, bool]:
    """Return a payload's direct child entities and whether its closing boundary was found.

    Each entity is paired with a flag for whether it still ends in the file's trailing newline,
    which must be stripped from an unclosed part exactly once, regardless of nesting depth.
    """
    mime_type = _get_mime_type(headers)
    if mime_type == "message/rfc822":
        return [(payload, ends_file)], False
    boundary = mime_type.startswith("multipart/") and _get_header_parameter(
        headers, Message.get_boundary
    )
    if not boundary:
        return [], False
    delimiter = b"\n--" + boundary
    parts, closed = [], False
    for segment in (b"\n" + payload).split(delimiter)[1:]:
        line_end = _BOUNDARY_END.match(segment)
        if line_end and line_end[1]:
            closed = True
            break
        if line_end:
            parts.append([segment[line_end.end() :]])
        elif parts:
            parts[-1].append(segment)
    bodies = [delimiter.join(segments)[1:] for segments in parts]
    if bodies and ends_file and not closed:
        bodies[-1] = bodies[-1].removesuffix(b"\n")
    return [(body.removesuffix(b"\r"), False) for body in bodies], closed


def _parse_part(headers: dict, payload: bytes) -> tuple:
    disposition = headers.get(b"content-disposition", b"").decode(errors="ignore")
    filename = (
        _get_header_parameter(headers, Message.get_filename) if disposition else b""
    )
    encoding = headers.get(b"content-transfer-encoding", b"").strip().lower()
    if encoding == b"base64":
        payload = _from_base64(payload)
    elif encoding == b"quoted-printable":
        payload = binascii.a2b_qp(payload)
    text = payload.decode(errors="ignore") if payload else None
    return _get_mime_type(headers), disposition, filename.decode(), text


def _get_mime_type(headers: dict) -> str:
    declared = headers.get(b"content-type", b"").partition(b";")[0].strip()
    return (
        declared.decode(errors="ignore").lower()
        if declared.count(b"/") == 1
        else "text/plain"
    )


def _get_header_parameter(
    headers: dict, getter: Callable[[Message, str], str]
) -> bytes:
    """Unquote and decode a header parameter with the standard library; empty bytes on failure."""
    message = Message()
    for name in (b"content-type", b"content-disposition"):
        value = headers.get(name, b"").decode(errors="ignore")
        has_unclosed_quote = (value.count('"') - value.count('\\"')) % 2
        message[name.decode()] = value + '"' if has_unclosed_quote else value
    try:
        return getter(message, "").encode(errors="ignore")
    except (TypeError, ValueError):
        return b""


def _from_base64(encoded: bytes) -> bytes:
    """Decode base64 leniently, since mail is often truncated or contains invalid characters."""
    digits = encoded.partition(b"=")[0].translate(None, _NOT_BASE64)
    return binascii.a2b_base64(
        (digits[:-1] if len(digits) % 4 == 1 else digits) + b"=="
    )


def _decode_header(value: bytes | None) -> str | None:
    if value is None:
        return None
    return _ENCODED_RUN.sub(_decode_encoded_words, value).decode(errors="replace")


def _decode_encoded_words(run: re.Match) -> bytes:
    """Decode adjacent RFC 2047 words together, because a character may span two of them."""
    decoded_parts = []
    for charset, words in groupby(
        _ENCODED_WORD.findall(run[0]), lambda word: word[0].lower()
    ):
        data = b"".join(
            (
                _from_base64(text)
                if encoding in b"bB"
                else binascii.a2b_qp(text, header=True)
            )
            for _, encoding, text in words
        )
        try:
            decoded_parts.append(
                data.decode(charset.decode(), "replace").encode(errors="ignore")
            )
        except (LookupError, UnicodeError):
            decoded_parts.append(data)
    return b"".join(decoded_parts)


# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
