"""All keys, tokens and passwords here are synthetic test data and grant no access."""

import base64
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.key_formats import OPENSSH_MAGIC, classify_secret
from fleetgauge.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import Corpus, by_id, make_documents_df, sha256

BASE = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def base_report(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(BASE.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized = ",".join(label for *_, label in spans)
    return *(serialized.count(kind) for kind in BASE), sha256(serialized), serialized


def test_base_spans_match_brute_force(spark, corpus, tmp_path):
    rng = random.Random(10)
    parts = [
        *"token|Secret|API_KEY|apikey|ſecret|=|:| |'|\"|😀|\n|AKIA|ABCDEF|1234".split(
            "|"
        ),
        "0123456789abcdef",
    ]
    texts = [
        *corpus.texts.values(),
        *("".join(rng.choices(parts, k=40)) for _ in range(2000)),
    ]
    fuzz_corpus = Corpus.write(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    result = by_id(
        queries.secret_scan(spark, fuzz_corpus.folder),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    assert result == dict(enumerate(map(base_report, texts)))


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag, len(body)]) + body
        if len(body) < 128
        else bytes([tag, 0x82]) + len(body).to_bytes(2) + body
    )


def integers(*values):
    return encode_der(
        0x30,
        *(
            encode_der(2, value.to_bytes(value.bit_length() // 8 + 1))
            for value in values
        ),
    )


def pem(data, label="PRIVATE KEY", header=""):
    return f"-----BEGIN {label}-----\n{header}{base64.encodebytes(data).decode()}-----END {label}-----"


def token(header, signature_bytes):
    parts = header.encode(), b'{"sub":"nobody"}', b"\xfb" * signature_bytes
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


RSA_PRIMES = 2**521 - 1, 2**607 - 1
RSA = integers(0, RSA_PRIMES[0] * RSA_PRIMES[1], 65537, 7, *RSA_PRIMES, 1, 2, 3)
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PKCS8 = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ED25519_ALGORITHM_ID,
    encode_der(4, encode_der(4, b"\xab" * 32)),
)
OPENSSH = (
    OPENSSH_MAGIC
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(b"public", b"private!")
)
SECRETS = {
    pem(RSA, "RSA PRIVATE KEY"): "rsa_key",
    pem(PKCS8).replace("\n", "\\n"): "pkcs8_key",
    pem(OPENSSH, "OPENSSH PRIVATE KEY"): "openssh_key",
    pem(
        bytes(48),
        header=f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'A' * 32}\n\n",
    ): "encrypted_key",
    base64.b64encode(
        encode_der(0x30, encode_der(2, b"\1"), encode_der(4, bytes(32)))
    ).decode(): "ec_key",
    PKCS8.hex().upper(): "pkcs8_key",
    token('{"alg":"HS256"}', 32): "jwt",
    "Basic " + base64.b64encode(b"nobody:nothing").decode(): "basic_auth",
}
INVALID_SECRETS = [
    pem(RSA[:-1]),
    pem(RSA + b"\0"),
    pem(integers(0, 35, 3, 7, 5, 11, 1, 2, 3)),
    pem(OPENSSH[:-1]),
    pem(encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, bytes(33))), "PUBLIC KEY"),
    "-----BEGIN PRIVATE KEY-----\nyour key goes here\n-----END PRIVATE KEY-----",
    token('{"alg":"HS256"}', 31),
    token('{"alg":"none"}', 32),
    token('{"alg":', 32),
    "M" + "Q" * 63,
    "Basic understanding",
]


def test_only_candidates_that_parse_are_reported(spark):
    texts = [f"é😀 {candidate} end" for candidate in (*SECRETS, *INVALID_SECRETS)]
    expected = [
        [(3, 3 + len(secret), kind, False)] for secret, kind in SECRETS.items()
    ] + [[]] * len(INVALID_SECRETS)
    assert by_id(find_secrets(make_documents_df(spark, texts)), "spans") == dict(
        enumerate(expected)
    )


def test_redacts_keys_embedded_in_common_formats(spark):
    def generate_variants(key):
        pem_text = pem(key)
        base64_text = base64.encodebytes(key).decode().strip()
        separators = "\n# ", "\r\n// ", "\n-- ", '\\n" +\n    "', '\\n"\n  + "', "',\n'"
        yield from (
            text.replace("\n", separator)
            for text in (pem_text, base64_text)
            for separator in separators
        )
        yield from (
            encode(pem_text.encode()).decode().strip()
            for encode in (base64.b64encode, base64.encodebytes)
        )
        yield base64_text

    unpadded = integers(
        0,
        RSA_PRIMES[0] * RSA_PRIMES[1],
        65537,
        7,
        *RSA_PRIMES,
        1,
        2,
        3 << 8 * (-len(RSA) % 57),
    )
    keys = [
        f"key:\n{text}\nthen more"
        for key in (RSA, unpadded)
        for text in generate_variants(key)
    ]
    truncated_keys = [
        f"key:\n{text}\nthen more" for text in generate_variants(RSA[:-1])
    ]
    redacted = by_id(
        redact_secrets(make_documents_df(spark, keys + truncated_keys)), "text"
    )
    assert redacted == dict(
        enumerate(["key:\n[REDACTED]\nthen more"] * len(keys) + truncated_keys)
    )


@pytest.mark.parametrize("key", [RSA, PKCS8, OPENSSH], ids=["rsa", "pkcs8", "openssh"])
@given(place=st.integers(0, 47), damage=st.binary(max_size=4))
def test_corrupted_keys_never_raise(key, place, damage):
    assert classify_secret("hex", (key[:place] + damage + key[place + 1 :]).hex()) in {
        None,
        *SECRETS.values(),
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [f'😀 token = "{"a1" * 20}" and AKIA{"Z" * 16}', "nothing here", "", None]
    redacted_df = redact_secrets(make_documents_df(spark, texts, lang="en"))
    expected = ['😀 [REDACTED]" and [REDACTED]', *texts[1:]]
    assert by_id(redacted_df, "text", "lang") == {
        i: (text, "en") for i, text in enumerate(expected)
    }
