"""Distinguish real credentials from random strings by decoding them and validating their structure."""

import base64
import json
import re
from collections.abc import Callable

# DER tags.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20
MAX_NESTING = 16

# Object identifiers (OIDs) of RSA, DSA, elliptic-curve, X25519, X448, Ed25519 and Ed448 keys.
KEY_ALGORITHM_OIDS = (
    "2a864886f70d010101",
    "2a8648ce380401",
    "2a8648ce3d0201",
    "2b656e",
    "2b656f",
    "2b6570",
    "2b6571",
)
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
ENCRYPTION_SCHEME_OIDS = ("2a864886f70d0105", "2a864886f70d010c01")
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes in bytes for each JSON Web Signature algorithm.
SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"),
        (128, 256, 384, 512, 1024),
    ),
}

PEM_BLOCK_PATTERN = r"-----BEGIN [A-Z0-9 ]{1,40}-----(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]{1,40}-----"
# Separator between base64 lines: a literal or escaped line break with optional quotes, plus signs and comment markers.
LINE_CONTINUATION_PATTERN = r"""["',; \t]*+(?:\+ *+)?(?:(?:\r?\n|(?:\\r)?\\n)(?:["',;#*> \t-]|(?://|\+)(?=[\s"']))*+){1,2}+"""


def _decode_base64(text: str) -> bytes:
    unpadded = text.rstrip("=")
    return base64.b64decode(
        unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
    )


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse all of ``data`` into DER (tag, content) pairs, recursing into constructed elements."""
    elements, offset = [], 0
    while offset < len(data):
        if depth > MAX_NESTING or offset + 2 > len(data) or data[offset + 1] == 0x80:
            raise ValueError("Not a DER element.")
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length > 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        content = data[offset : offset + length]
        offset = offset + length
        if offset > len(data):
            raise ValueError("An element is longer than its container.")
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & DER_CONSTRUCTED_BIT
                    else content
                ),
            )
        )
    return elements


def _classify_der_key(data: bytes) -> str | None:
    [(outer_tag, fields)] = _parse_der_elements(data)
    if outer_tag != SEQUENCE:
        return None
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]

    def get_algorithm_oid(identifier: list) -> str:
        return (
            identifier[0][1].hex()
            if identifier and identifier[0][0] == OBJECT_ID
            else ""
        )

    if tags == [INTEGER] * 9 and values[0] == b"\0":
        modulus, first_prime, second_prime = (
            int.from_bytes(values[i]) for i in (1, 4, 5)
        )
        return "rsa_key" if modulus == first_prime * second_prime > 1 else None
    if tags == [INTEGER] * 6 and values[0] == b"\0":
        return "dsa_key"
    if (
        tags[:2] == [INTEGER, OCTET_STRING]
        and values[0] == b"\1"
        and len(values[1]) in (24, 28, 32, 48, 66)
    ):
        return "ec_key"
    if (
        tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]
        and get_algorithm_oid(values[1]) in KEY_ALGORITHM_OIDS
    ):
        return "pkcs8_key" if len(_parse_der_elements(values[2])) == 1 else None
    if tags == [SEQUENCE, OCTET_STRING] and get_algorithm_oid(values[0]).startswith(
        ENCRYPTION_SCHEME_OIDS
    ):
        return "encrypted_key"
    return None


def _classify_openssh_key(data: bytes) -> str | None:
    """Validate the length-prefixed layout: cipher, KDF, KDF options, a key count of 1, public key and private key."""

    def skip_fields(offset: int, n_fields: int) -> int:
        for _ in range(n_fields):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_offset = skip_fields(len(OPENSSH_MAGIC), 3)
    is_valid = data[count_offset : count_offset + 4] == b"\0\0\0\1" and skip_fields(
        count_offset + 4, 2
    ) == len(data)
    return "openssh_key" if is_valid else None


def _try_parse(parse: Callable[[str], str | None], text: str) -> str | None:
    try:
        return parse(text)
    except (ValueError, RecursionError):
        return None


def _classify_binary_key(data: bytes) -> str | None:
    """Classify decoded bytes, which may themselves be a PEM file, as in container manifest secrets."""
    if data.startswith(b"-----BEGIN "):
        return next(
            filter(
                None,
                map(_classify_pem_block, re.findall(PEM_BLOCK_PATTERN, data.decode())),
            ),
            None,
        )
    return (
        _classify_openssh_key(data)
        if data.startswith(OPENSSH_MAGIC)
        else _classify_der_key(data)
    )


def _classify_pem_body(body: str) -> str | None:
    """Classify a PEM body. An encrypted body is a DEK-Info header followed by complete cipher blocks."""
    header = re.search(r"DEK-Info: [A-Z0-9-]+,[0-9A-Fa-f]{16,32}\s", body)
    data = _decode_base64("".join(body[header.end() if header else 0 :].split()))
    if header:
        return "encrypted_key" if data and len(data) % 8 == 0 else None
    return _classify_binary_key(data)


def _classify_pem_block(block: str) -> str | None:
    """Classify a PEM block that may be embedded in a comment or source code.

    Handles escaped line breaks, line continuations, and a per-line prefix inferred from the last line.
    """
    raw_body = block.split("-----")[2]
    body = re.sub(r"\\[nr]", "\n", raw_body)
    *lines, line_prefix = (line.lstrip() for line in body.split("\n"))
    stripped_lines = (
        re.split("[\"']", line.removeprefix(line_prefix.rstrip()))[0] for line in lines
    )
    variants = (
        body,
        re.sub(LINE_CONTINUATION_PATTERN, "\n", raw_body),
        "\n".join(stripped_lines),
    )
    return next(
        filter(None, (_try_parse(_classify_pem_body, variant) for variant in variants)),
        None,
    )


def _classify_jwt(token: str) -> str | None:
    header, claims, signature = map(_decode_base64, token.split("."))
    valid_sizes = SIGNATURE_SIZES.get(str(json.loads(header).get("alg")), ())
    return (
        "jwt"
        if len(signature) in valid_sizes and isinstance(json.loads(claims), dict)
        else None
    )


def _classify_basic_auth(header: str) -> str | None:
    credentials = _decode_base64(header.split()[-1]).decode()
    user, _, password = credentials.partition(":")
    return "basic_auth" if user and password and credentials.isprintable() else None


_PARSERS = {
    "pem": _classify_pem_block,
    "token": _classify_jwt,
    "basic": _classify_basic_auth,
    "base64": lambda text: _classify_binary_key(_decode_base64(text)),
    "wrapped": lambda text: _classify_binary_key(
        _decode_base64(re.sub(LINE_CONTINUATION_PATTERN, "", text))
    ),
    "hex": lambda text: _classify_binary_key(bytes.fromhex(text)),
}


def classify_secret(encoding: str, candidate: str) -> str | None:
    """Return the candidate's secret kind, or None if it does not decode to a secret. Public keys are not secrets."""
    return _try_parse(_PARSERS[encoding], candidate)


def confirmed_spans(candidates: list[dict]) -> list[dict]:
    """Return ``start``, ``end`` and ``kind`` for each confirmed secret in a text, skipping spans nested in another."""
    spans = []
    for candidate in sorted(candidates, key=lambda span: (span["start"], -span["end"])):
        start = candidate["start"]
        encoding = candidate["encoding"]
        variants = [candidate["value"]]
        if encoding == "wrapped":
            # Also try without the last line, which may actually be the first word after the key.
            *_, last_continuation = re.finditer(
                LINE_CONTINUATION_PATTERN, variants[0], re.ASCII
            )
            variants.append(variants[0][: last_continuation.start()])
        for text in variants:
            is_nested = spans and start + len(text) <= spans[-1]["end"]
            if not is_nested and (kind := classify_secret(encoding, text)):
                spans.append({"start": start, "end": start + len(text), "kind": kind})
    return spans
