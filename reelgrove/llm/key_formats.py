"""Distinguish key material from other base64 and hex strings by parsing the decoded bytes."""

import base64
import json
import re

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenSSH ciphers that append an authentication tag to the private section, and the tag size.
_AEAD_CIPHERS = (b"aes128-gcm", b"aes256-gcm", b"chacha20-poly1305")
_AUTH_TAG_BYTES = 16
# The OpenPGP secret-key packet tag, and the packet's valid leading version bytes (RFC 9580).
_SECRET_KEY_PACKET = 5
_PGP_KEY_VERSIONS = (b"\3", b"\4", b"\5", b"\6")

# These patterns behave the same in Python and on the JVM. Bounded headers keep matching linear.
_ARMOUR_HEADERS = r"(?:(?:\s|\\++[nr])++[A-Za-z-]++: [^\n\\]{0,200}+){0,8}+"
_ARMOUR_BEGIN = rf"-----BEGIN [A-Z0-9 ]++-----{_ARMOUR_HEADERS}"
ARMOURED_BLOCK = rf"{_ARMOUR_BEGIN}[A-Za-z0-9+/=\\\s]++-----END [A-Z0-9 ]++-----"
JWT_PATTERN = r"(?<![\w-])e[wy][\w-]++\.[\w-]*+\.[\w-]++"

# Valid signature sizes, in bytes, for each JWT signing algorithm (RFC 7518, RFC 8037).
_RSA_SIZES = range(128, 2049, 64)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), _RSA_SIZES),
}

# Everything except the payload: BEGIN/END lines, headers, OpenPGP checksum, whitespace and escapes.
_ARMOUR = re.compile(
    rf"{_ARMOUR_BEGIN}|-----END [A-Z0-9 ]++-----|=[A-Za-z0-9+/]{{4}}|\\++[nr]?|\s"
)
# The header of an encrypted PEM key ends with a hex IV that is one cipher block long (RFC 1421).
_ENCRYPTION_HEADER = re.compile(
    r"PRIVATE KEY-----.{0,80}?DEK-Info: [A-Z0-9-]{1,20}-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b",
    re.DOTALL,
)
_WRAPPED_SECRET = re.compile(f"{ARMOURED_BLOCK}|{JWT_PATTERN}", re.ASCII)
_HEX = re.compile(r"(?:[0-9A-Fa-f]{2})++")
_BASIC_AUTH_CREDENTIALS = re.compile(rb"[!-9;-~]+:[ -~]+")


def confirmed_kind(candidate: str) -> str | None:
    """Return ``signed_token``, ``basic_login`` or ``private_key`` if it parses as one, else None.

    Encoded text, such as a key file embedded in a deployment manifest, is classified by the first
    key or token it contains.
    """
    try:
        if re.fullmatch(JWT_PATTERN, candidate):
            return "signed_token" if _is_signed_jwt(candidate) else None
        if candidate.startswith("Basic "):
            credentials = _decode_base64(candidate.removeprefix("Basic "))
            return (
                "basic_login"
                if _BASIC_AUTH_CREDENTIALS.fullmatch(credentials)
                else None
            )
        body = _ARMOUR.sub("", candidate)
        data = bytes.fromhex(body) if _HEX.fullmatch(body) else _decode_base64(body)
        if header := _ENCRYPTION_HEADER.search(candidate):
            n_blocks, remainder = divmod(len(data), len(bytes.fromhex(header[1])))
            return "private_key" if n_blocks and not remainder else None
        return _detect_wrapped_secret(data) or (
            "private_key" if _is_private_key(data) else None
        )
    except (ValueError, RecursionError):
        return None


def _detect_wrapped_secret(data: bytes) -> str | None:
    kinds = map(confirmed_kind, _WRAPPED_SECRET.findall(data.decode("latin-1")))
    return next(filter(None, kinds), None)


def _is_private_key(data: bytes) -> bool:
    if data.startswith(_OPENSSH_MAGIC):
        return _is_openssh_key(data)
    return _is_pgp_key(data) if data[:1] >= b"\x80" else _is_der_key(data)


def _decode_base64(text: str) -> bytes:
    unpadded = text.rstrip("=")
    return base64.b64decode(
        unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
    )


def _is_signed_jwt(token: str) -> bool:
    """Check that the signature size matches the algorithm declared in the header."""
    header, _, signature = map(_decode_base64, token.split("."))
    match json.loads(header):
        case {"alg": str(algorithm)}:
            return len(signature) in _SIGNATURE_SIZES.get(algorithm, ())
    return False


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER values into (tag, content) pairs. The values must span ``data`` exactly."""
    fields, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            width = length - 0x80
            length = int.from_bytes(data[offset : offset + width])
            offset = offset + width
        if offset + length > len(data):
            raise ValueError("A value is longer than what encloses it.")
        fields.append((tag, data[offset : offset + length]))
        offset += length
    return fields


def _is_der_key(data: bytes) -> bool:
    """Check for a private key's ASN.1 structure. Public keys and certificates do not match."""
    ((outer_tag, content),) = _parse_der_fields(data)
    tags, values = zip(*_parse_der_fields(content))
    if outer_tag != _SEQUENCE:
        return False
    if tags == (
        _SEQUENCE,
        _OCTETS,
    ):  # Encrypted PKCS #8: encryption scheme and parameters.
        return [tag for tag, _ in _parse_der_fields(values[0])] == [
            _OBJECT_ID,
            _SEQUENCE,
        ]
    if tags[0] != _INTEGER or values[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == (
        _SEQUENCE,
        _OCTETS,
    ):  # PKCS #8: algorithm identifier and one nested value.
        (first_tag, _), *_ = _parse_der_fields(values[1])
        return first_tag == _OBJECT_ID and len(_parse_der_fields(values[2])) == 1
    if tags[1:2] == (_OCTETS,):  # SEC 1: elliptic curve private scalar.
        return 20 <= len(values[1]) <= 72
    return tags[:9] in ((_INTEGER,) * 9, (_INTEGER,) * 6)  # RSA or DSA key components.


def _parse_pgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse OpenPGP packets into (tag, content) pairs. The packets must span ``data`` exactly."""
    packets, offset = [], 0
    while offset < len(data):
        header, length_byte = data[offset : offset + 2]
        # The body length is ``base`` plus the ``width``-byte integer at packet offset ``skip``.
        if header < 0xC0:
            tag = header >> 2 & 0x0F
            skip = 1
            width = 1 << (header & 3)
            base = 0
        elif length_byte < 192:
            tag, skip, width, base = header & 0x3F, 1, 1, 0
        elif length_byte < 224:
            tag = header & 0x3F
            skip = 2
            width = 1
            base = 192 + 256 * (length_byte - 192)
        else:
            tag, skip, width, base = header & 0x3F, 2, 4, 0
        start = offset + skip + width
        offset = start + base + int.from_bytes(data[start - width : start])
        if header < 0x80 or offset > len(data):
            raise ValueError(
                "A packet has no header, or is longer than what encloses it."
            )
        packets.append((tag, data[start:offset]))
    return packets


def _is_pgp_key(data: bytes) -> bool:
    (tag, content), *_ = _parse_pgp_packets(data)
    return tag == _SECRET_KEY_PACKET and content.startswith(_PGP_KEY_VERSIONS)


def _read_ssh_string(data: bytes) -> tuple[bytes, bytes]:
    """Read a string with a 32-bit length prefix and return it with the remaining bytes."""
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("A string is longer than what encloses it.")
    return data[4:end], data[end:]


def _is_openssh_key(data: bytes) -> bool:
    cipher, rest = _read_ssh_string(data.removeprefix(_OPENSSH_MAGIC))
    for _ in ("key derivation", "its options"):
        _, rest = _read_ssh_string(rest)
    n_keys = int.from_bytes(rest[:4])
    public_key, rest = _read_ssh_string(rest[4:])
    private_section, rest = _read_ssh_string(rest)
    key_type, _ = _read_ssh_string(public_key)
    # An unencrypted private section starts with two identical check integers.
    is_consistent = cipher != b"none" or private_section[:4] == private_section[4:8]
    tag_size = _AUTH_TAG_BYTES if cipher.startswith(_AEAD_CIPHERS) else 0
    return (
        n_keys == 1
        and bool(key_type and private_section)
        and is_consistent
        and len(rest) == tag_size
    )
