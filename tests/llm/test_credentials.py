"""Secret scans against the plain patterns, and encoded keys and tokens built here (none of them is real)."""

import base64
import hashlib
import json
import random
import re

from tiffin.llm.credentials import OPENSSH, document_secrets, find_secrets, secrets_in


def der(tag, body):
    size = len(body)
    width = (size.bit_length() + 7) // 8
    return bytes([tag]) + (bytes([size]) if size < 128 else bytes([0x80 | width]) + size.to_bytes(width, "big")) + body


def number(size, dice=random.Random(5)):
    return der(2, b"\x01" + dice.randbytes(size))


# Made-up keys: right in structure, random in content.
VERSION = der(2, b"\0")
ALGORITHM = der(0x30, der(6, b"\x2a\x86\x48") + der(5, b""))
RSA = der(0x30, VERSION + b"".join(number(n) for n in (256, 2, 255, 128, 128, 128, 128, 128)))
KEYS = {
    "pkcs1": RSA,
    "pkcs8": der(0x30, VERSION + ALGORITHM + der(4, RSA)),
    "encrypted": der(0x30, ALGORITHM + der(4, random.Random(1).randbytes(700))),
    "ec": der(0x30, der(2, b"\1") + der(4, b"k" * 32) + der(0xA0, der(6, b"curve"))),
    "openssh": OPENSSH + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + (1).to_bytes(4, "big")
    + b"".join(len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"s" * 136)),
}


def found(text, kind):
    return [(text[start:end], form) for k, start, end, form in secrets_in(text) if k == kind]


def test_keys_are_confirmed_by_their_lengths():
    for form, key in KEYS.items():
        code = base64.b64encode(key).decode()
        lines = "\n".join(code[i:i + 64] for i in range(0, len(code), 64))
        pem = f"é -----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----"
        assert found(f"see {code} here", "key") == [(code, form)]
        assert found(f"{'A' * 64}\n{pem}\n{pem}", "key") == [(lines, form)] * 2
        assert found(pem.replace("\n", "\\n"), "key") == [(lines.replace("\n", "\\n"), form)]
        assert found(lines + "\nmore words", "key") == [(lines, form)]
        broken = bytearray(key)
        broken[16 if form == "openssh" else 2 if key[1] & 0x80 else 1] ^= 1
        assert found(base64.b64encode(bytes(broken)).decode(), "key") == []
        if form != "openssh":
            assert found(f"0x{key.hex()}, {key.hex().upper()}.", "key") == [(key.hex().upper(), form)]


def test_certificates_and_random_base64_are_not_reported():
    public = der(0x30, ALGORITHM + der(3, b"\0" + b"k" * 270))
    noise = ["M" + base64.b64encode(random.Random(i).randbytes(90)).decode() for i in range(2000)]
    assert found(" ".join([base64.b64encode(public).decode(), *noise]), "key") == []


def test_tokens_need_a_signature_algorithm():
    def part(value):
        return base64.urlsafe_b64encode(value.encode()).decode().rstrip("=")

    def token(header):
        return f"{part(header)}.{part(json.dumps({'sub': 'made up'}))}.{'s' * 43}"

    good = token('{"typ": "JWT", "alg": "HS256"}')
    assert found(f"Bearer {good}, or", "token") == [(good, "HS256")]
    for header in ('{"alg": "none"}', '{"typ": "JWT"}', '{"alg": 5, "x": 1}', '{"alg": "HS256"', '["alg", "HS256"]'):
        assert found(token(header), "token") == []


def plain(text):
    """The three plain kinds, matched first and filtered afterwards."""
    spans = []
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m.group(1)) > 7]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) > 15]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m.group()) > 31]
    return [s for *_, s in sorted(spans)]


# Made-up credentials and near misses.
ODD = [
    None, "", "password: token: abcdefgh1234", "tokentoken='AKIAAKIAAKIAAKIA'", "API_KEY = \"" + "0a" * 16 + "\"", "secret=short",
    "ſecret=abcdefghijk toKen=abcdefghijk", "𝄞 passwd:12345678" + " " * 50_000, "AKIA" * 3, "f" * 100_000, "token" + " " * 50_000,
]


def test_plain_kinds_on_odd_and_shared_texts(spark, data_dir):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)], "doc_id bigint, text string, secrets string, id int")
    for row in find_secrets(rows).collect():
        spans = [f"{s.kind}:{s.start}:{s.end}" for s in row.secrets if s.kind in ("assign", "access", "hex")]
        assert spans == plain(ODD[row.doc_id] or "")
    assert find_secrets(rows.limit(0)).count() == 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    result = document_secrets(spark, f"{data_dir}/sf0.01").collect()
    assert len(result) == len(texts) and any(r.n_hex for r in result)
    for row in result:
        spans = plain(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
