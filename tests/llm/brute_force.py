"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(float(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def find_base_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(text: str | None, patterns: dict) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of all spans."""
    spans = find_base_spans(text, patterns)
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    counts = Counter(kind for kind, *_ in spans)
    return *(counts[kind] for kind in patterns), sha256(serialized.encode()).hexdigest()


def simhash(text: str | None) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    tokens = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        2 * column.count("1") > len(hash_bits) for column in zip(*hash_bits)
    ]
    return sum(bit << position for position, bit in enumerate(reversed(majority_bits)))


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def hamming_components(fingerprints, max_distance: int = 3) -> dict[int, int]:
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return components(fingerprints, edges)


def remove_duplicate_spans(
    texts, window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + window] for d in encoded_texts for i in range(len(d) - window + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", duplicate_mask)], remaining)
        )
    return results


def base_measures(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_mixture_targets(
    sizes: dict, weight_cycle=(5, 2, 1), max_epochs: int = 3
) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    targets = {}
    while True:
        uncapped = [source for source in sources if source not in targets]
        budget = Fraction(sum(sizes.values()) - sum(targets.values()))
        shares = {
            s: budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not capped:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        targets |= capped
