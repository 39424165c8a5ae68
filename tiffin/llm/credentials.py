"""Find passwords, access keys, private keys and signed tokens in texts.

Three plain patterns find assignments such as ``password = ...``, access key
ids and long hexadecimal strings.  Whatever else looks like base64 or
hexadecimal is reported only if its structure confirms it: it is decoded, and
must be a private key whose nested lengths fit together to the last byte, or a
token whose header names a signature algorithm.  Random identifiers, hashes of
files, pictures and public certificates don't pass.
"""

from __future__ import annotations

import base64
import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# The start of an encoded key (how a DER sequence and an OpenSSH key look in base64), the lines that may belong to
# it, line breaks also being written as \\n, and three-part tokens whose first part opens a JSON object.
KEY_START = re.compile(r"[Mb](?:(?<=\\n.)|(?<![A-Za-z0-9+/_\\-].))(?:(?<=M)[A-Za-z0-9+/_-]{39}|(?<=b)3BlbnNzaC1r)", re.DOTALL)
KEY_LINES = re.compile(r"[A-Za-z0-9+/_-]+(?:(?:\\r|\\n|[\r\n])+[A-Za-z0-9+/_-]+)*")
HEX_RUN = re.compile(r"(?<![0-9A-Za-z])30[0-9A-Fa-f]{62,}")
SIGNED = re.compile(r"(e[yw](?<![A-Za-z0-9_-]..)[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]{16,})")
LINE_BREAK = re.compile(r"\\r|\\n|[\r\n]")

MAX_KEY_BYTES = 1 << 16  # no key encoding in use comes near this length
OPENSSH = b"openssh-key-v1\0"
SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def der_value(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the contents of the DER value at ``at``, or None if its length isn't well-formed."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start:start + width]), start + width
        if size < 0x80 or size >> (8 * (width - 1)) == 0:  # must be written as short as possible
            return None
    return tag, start, start + size


def der_parts(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The values that fill ``data[start:end]`` exactly, or None."""
    parts = []
    while start < end:
        part = der_value(data, start)
        if part is None or part[2] > end:
            return None
        parts.append(part)
        start = part[2]
    return parts


def der_private_key(data: bytes) -> str | None:
    """The encoding (pkcs1, pkcs8, encrypted, ec or dsa) if ``data`` is one private key in DER, else None."""
    whole = der_value(data, 0)
    if whole is None or whole[0] != SEQUENCE or whole[2] != len(data):
        return None
    parts = der_parts(data, whole[1], whole[2])
    if not parts:
        return None
    tags = [tag for tag, *_ in parts]

    def names_algorithm(part: tuple[int, int, int]) -> bool:
        inner = der_parts(data, *part[1:])
        return part[0] == SEQUENCE and bool(inner) and inner[0][0] == OBJECT_ID

    if len(parts) == 2 and tags[1] == OCTETS and names_algorithm(parts[0]):
        return "encrypted"
    if tags[0] != INTEGER or parts[0][2] - parts[0][1] != 1 or data[parts[0][1]] > 1:
        return None  # all others start with a version, 0 or 1
    if len(parts) >= 3 and tags[2] == OCTETS and names_algorithm(parts[1]):
        return "pkcs8"
    if len(parts) >= 2 and tags[1] == OCTETS and all(tag in (0xA0, 0xA1) for tag in tags[2:]):
        return "ec"
    if tags[:9] == [INTEGER] * 9:
        return "pkcs1"
    return "dsa" if tags == [INTEGER] * 6 else None


def openssh_end(data: bytes) -> int | None:
    """Where the OpenSSH private key at the start of ``data`` ends, or None."""
    at = len(OPENSSH)

    def skip(at: int | None) -> int | None:
        if at is None or at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at:at + 4])
        return at if at <= len(data) else None

    for _ in range(3):  # cipher, key derivation and its options
        at = skip(at)
    if at is None or at + 4 > len(data):
        return None
    keys, at = int.from_bytes(data[at:at + 4]), at + 4
    if not 1 <= keys <= 16:
        return None
    for _ in range(keys + 1):  # the public keys, then all private ones together
        at = skip(at)
    return at


def _encoded_key(run: str, decode, bits: int) -> tuple[int, str] | None:
    """(characters used, encoding) if ``run``, of ``bits`` bits a character, starts with an encoded private key.

    The length written at its front says how much of the run belongs to it.
    """
    head = decode(run[:64])
    if head.startswith(OPENSSH):
        end, form = openssh_end(decode(run)), "openssh"
    else:
        whole = der_value(head, 0)
        end = whole[2] if whole and whole[0] == SEQUENCE and whole[2] <= MAX_KEY_BYTES else None
        form = end and der_private_key(decode(run[:-(-end * 8 // bits)])[:end])
    return (-(-end * 8 // bits), form) if end and form else None


def _from_base64(text: str) -> bytes:
    text = text[:len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4)
    return base64.b64decode(text.replace("-", "+").replace("_", "/"))


def _from_hex(text: str) -> bytes:
    return bytes.fromhex(text[:len(text) // 2 * 2])


def _position(lines: str, used: int) -> int:
    """Position in ``lines`` after its first ``used`` characters, line breaks not counted."""
    at = 0
    for gap in LINE_BREAK.finditer(lines):
        if gap.start() - at >= used:
            break
        used -= gap.start() - at
        at = gap.end()
    return at + used


def confirmed_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, encoding) of private keys written in base64 or hexadecimal."""
    done = 0
    for start in (m.start() for m in KEY_START.finditer(text)):
        if start < done:
            continue
        lines = KEY_LINES.match(text, start, start + 2 * MAX_KEY_BYTES).group()
        if key := _encoded_key(LINE_BREAK.sub("", lines), _from_base64, 6):
            done = start + _position(lines, key[0])
            while text[done:done + 1] == "=":
                done += 1
            yield start, done, key[1]
    for match in HEX_RUN.finditer(text):
        if key := _encoded_key(match.group()[:2 * MAX_KEY_BYTES], _from_hex, 4):
            yield match.start(), match.start() + key[0], key[1]


def signed_tokens(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, algorithm) of signed web tokens."""
    for match in SIGNED.finditer(text):
        try:
            header = json.loads(_from_base64(match.group(1)))
        except (ValueError, RecursionError):
            continue
        algorithm = header.get("alg") if isinstance(header, dict) else None
        if isinstance(algorithm, str) and algorithm.lower() != "none":
            yield match.start(), match.end(), algorithm


def secrets_in(text: str) -> list[tuple[str, int, int, str | None]]:
    """(kind, start, end, form) of all secrets by start, then kind; positions count code points."""
    found = [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    found += [("key", *span) for span in confirmed_keys(text)]
    found += [("token", *span) for span in signed_tokens(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("form", pa.string())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in _SPANS.value_type]
    for batch in text_slices(batches, "text"):
        spans = [[dict(zip(names, s)) for s in secrets_in(text or "")] for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["id", "secrets"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``secrets``, an array of (kind, start, end, form).

    Kinds: ``assign`` (a value of 8 or more characters given to a password,
    secret, token or API key), ``access`` (an access key id), ``hex`` (32 or
    more hexadecimal digits), ``key`` (a private key, ``form`` being its
    encoding) and ``token`` (a signed web token, ``form`` being its
    algorithm).  Spans of different kinds may overlap.  Every row gives one row,
    with no secrets for NULL and empty texts.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: bigint, end: bigint, form: string>>"
    return texts.mapInArrow(_scan, f"id {kind}, secrets {spans}").select(F.col("id").alias(id_col), "secrets")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark, root: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [_count(kind) for kind in KINDS]
    plain = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *counts[:3], F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"), *counts[3:])
