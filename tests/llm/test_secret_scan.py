"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import base64
import json
import random
import textwrap
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelgrove.llm import queries
from reelgrove.llm.key_formats import confirmed_kind
from reelgrove.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.brute_force import SECRET_PATTERNS, find_base_spans, summarize_spans
from tests.llm.corpora import docs_from_texts


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes) -> str:
    return f"-----BEGIN {label}-----\n{textwrap.fill(encode_base64(data), 64)}\n-----END {label}-----"


def make_jwt(header: dict, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_bytes)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def make_ssh_key(cipher: bytes) -> bytes:
    return (
        b"openssh-key-v1\0"
        + encode_ssh_strings(cipher, b"none", b"")
        + (1).to_bytes(4)
        + encode_ssh_strings(
            encode_ssh_strings(b"ssh-ed25519", FILLER_BYTES[:32]),
            b"samesame" + FILLER_BYTES,
        )
    )


def make_pgp_block(data: bytes) -> str:
    block = encode_pem("PGP PRIVATE KEY BLOCK", data).replace(
        "\n-----END", "\n=AbCd\n-----END"
    )
    return block.replace("\n", "\nComment: made up (v1.0)\n\n", 1)


def make_encrypted_pem(
    data: bytes, cipher: str = "AES-128-CBC", iv_bytes: int = 16
) -> str:
    headers = f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{'A1' * iv_bytes}\n\n"
    return encode_pem("RSA PRIVATE KEY", data).replace("\n", headers, 1)


FILLER_BYTES = bytes(range(1, 65))
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
RSA_KEY = encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, FILLER_BYTES)] * 8)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, FILLER_BYTES[:32])),
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, FILLER_BYTES[:32]),
    encode_der(0xA0, encode_der(6, FILLER_BYTES[:8])),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, FILLER_BYTES))
SSH_KEY = make_ssh_key(b"none")
PGP_USER_ID_PACKET = b"\xcd\x06nobody"
OLD_FORMAT_PGP_KEY = b"\x95\x00\x41\x04" + FILLER_BYTES + PGP_USER_ID_PACKET
NEW_FORMAT_PGP_KEY = (
    b"\xc5\xc0\x41\x04"
    + FILLER_BYTES * 4
    + PGP_USER_ID_PACKET
    + b"\xc2\xff\0\0\0\x40"
    + FILLER_BYTES
)
PEM_WITH_SLASHES = encode_pem(
    "EC PRIVATE KEY",
    encode_der(0x30, encode_der(2, b"\1"), encode_der(4, b"\xff" * 32)),
)
KEY_FORMAT_VARIANTS = {
    "two dots in a header": make_pgp_block(OLD_FORMAT_PGP_KEY).replace(
        "v1.0", "v2.0.22"
    ),
    "escaped slashes": PEM_WITH_SLASHES.replace("\n", "\\n").replace("/", "\\/"),
    "escaped twice": make_pgp_block(NEW_FORMAT_PGP_KEY).replace("\n", "\\\\n"),
    "encrypted": make_encrypted_pem(FILLER_BYTES * 2),
    "encrypted in short blocks": make_encrypted_pem(
        FILLER_BYTES + FILLER_BYTES[:8], "DES-EDE3-CBC", 8
    ),
}


def test_query_matches_brute_force(spark, supplied_dir, supplied_texts):
    result = queries.secret_spans(spark, supplied_dir).collect()
    actual = {row.doc_id: tuple(row)[1:-1] for row in result}
    assert actual == {
        doc_id: summarize_spans(text, SECRET_PATTERNS)
        for doc_id, text in supplied_texts.items()
    }


def test_base_spans_match_reference_patterns_on_random_text(spark):
    fragments = (
        "token PassWord api_key APIKEY ſecret AKIA ABCD2345 0123456789ab abc 😀".split()
    )
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*fragments, *"  ==:\"'\n"], k=60)) for _ in range(400)
    ]
    texts += [
        "f" * 300_000,
        "ey" * 150_000,
        "token=abcdef " * 20_000,
        "-----BEGIN A-----" * 9_000,
    ]
    texts += ["-----BEGIN A----- B: " * 9_000, "-----BEGIN A-----" + " \\n" * 100_000]
    rows = sorted(find_secrets(docs_from_texts(spark, texts)).collect())
    actual = [
        [(s.kind, s.start, s.end) for s in row.spans if s.is_base] for row in rows
    ]
    assert actual == [find_base_spans(text, SECRET_PATTERNS) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(SECRET_PATTERNS)


def test_only_candidates_that_parse_are_reported(spark):
    valid_secrets = {
        encode_pem("RSA PRIVATE KEY", RSA_KEY): "[PRIVATE_KEY]",
        encode_pem("EC PRIVATE KEY", EC_KEY).replace("\n", "\\n"): "[PRIVATE_KEY]",
        encode_pem("OPENSSH PRIVATE KEY", SSH_KEY): "[PRIVATE_KEY]",
        encode_base64(PKCS8_KEY): "[PRIVATE_KEY]",
        PKCS8_KEY.hex().upper(): "[PRIVATE_KEY]",
        make_jwt({"alg": "HS256"}, 32): "[SIGNED_TOKEN]",
        "Basic " + encode_base64(b"nobody:nothing"): "[BASIC_LOGIN]",
        encode_base64(
            make_ssh_key(b"aes256-gcm@openssh.com") + FILLER_BYTES[:16]
        ): "[PRIVATE_KEY]",
        make_pgp_block(OLD_FORMAT_PGP_KEY): "[PRIVATE_KEY]",
        make_pgp_block(NEW_FORMAT_PGP_KEY).replace("\n", "\\n"): "[PRIVATE_KEY]",
        encode_base64(
            json.dumps([encode_pem("PRIVATE KEY", PKCS8_KEY)]).encode()
        ): "[PRIVATE_KEY]",
        encode_base64(make_jwt({"alg": "HS256"}, 32).encode()): "[SIGNED_TOKEN]",
        **dict.fromkeys(KEY_FORMAT_VARIANTS.values(), "[PRIVATE_KEY]"),
    }
    non_secrets = [
        encode_pem("RSA PRIVATE KEY", RSA_KEY[:-9]),
        encode_pem("OPENSSH PRIVATE KEY", SSH_KEY.replace(b"samesame", b"sameelse")),
        encode_pem("PUBLIC KEY", PUBLIC_KEY),
        encode_base64(
            encode_der(
                0x30,
                encode_der(2, b"\0"),
                ALGORITHM_IDENTIFIER,
                encode_der(4, b"\x04\x7f" + FILLER_BYTES),
            )
        ),
        encode_base64(FILLER_BYTES),
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"typ": "JWT"}, 32),
        "Basic understanding",
        encode_base64(SSH_KEY + FILLER_BYTES[:16]),
        make_pgp_block(OLD_FORMAT_PGP_KEY[:-1]),
        make_pgp_block(b"\xc6" + NEW_FORMAT_PGP_KEY[1:]),
        encode_base64(encode_pem("PUBLIC KEY", PUBLIC_KEY).encode()),
        make_encrypted_pem(FILLER_BYTES + FILLER_BYTES[:8]),
        make_encrypted_pem(FILLER_BYTES * 2, iv_bytes=4),
    ]
    cases = valid_secrets | {text: text for text in non_secrets}
    masked = sorted(
        mask_secrets(
            docs_from_texts(spark, [f"é {text} !" for text in cases])
        ).collect()
    )
    assert [row.text for row in masked] == [f"é {text} !" for text in cases.values()]


@pytest.mark.parametrize("dress", KEY_FORMAT_VARIANTS)
def test_detects_keys_with_headers_escapes_or_encryption(dress):
    assert confirmed_kind(KEY_FORMAT_VARIANTS[dress]) == "private_key"


@given(st.binary(max_size=40), st.integers(0, 60))
def test_corrupted_keys_never_raise(noise, offset):
    for key in (
        RSA_KEY,
        PKCS8_KEY,
        EC_KEY,
        SSH_KEY,
        OLD_FORMAT_PGP_KEY,
        NEW_FORMAT_PGP_KEY,
    ):
        corrupted = key[:offset] + noise + key[offset + len(noise) :]
        assert confirmed_kind(encode_base64(corrupted)) in ("private_key", None)
    assert confirmed_kind(f"{encode_base64(noise)}.{encode_base64(noise)}.") is None


def test_edge_case_tables(awkward):
    actual = Counter(
        (row.doc_id, len(row.spans)) for row in find_secrets(awkward.docs).collect()
    )
    assert actual == Counter((doc_id, 0) for doc_id, *_ in awkward.rows)
    assert Counter(mask_secrets(awkward.docs).collect()) == Counter(
        awkward.docs.collect()
    )
