"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern for byte-level BPE. The atomic group only makes matching faster.
_BYTE_LEVEL_SPLIT = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


class TextEncoder:
    """An encoder that matches ``tokenizers`` output, without truncating or adding special tokens.

    It holds the tokenizer JSON, so executors do not need a copy of the file. Plain byte-level BPE
    vocabularies use ``tiktoken``, which produces the same ids about four times as fast.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def from_file(cls, path: str | None = None) -> "TextEncoder":
        """Load a local tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for ``text``."""
        fast_encoder, added_tokens = self._fast
        if fast_encoder and not any(token in text for token in added_tokens):
            try:
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass  # Fall back: tiktoken's regex engine fails on a million consecutive spaces.
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, dtype=np.uint32
        )

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tuple[tiktoken.Encoding | None, list[str]]:
        config = json.loads(self._definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        if not _is_plain_byte_level(config):
            return None, added_tokens
        unicode_to_byte = _byte_to_unicode_map()
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, added_tokens


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with standard pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or config[
        "normalizer"
    ]:
        return False
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if any(map(model.get, unsupported_options)) or pre_tokenizer["add_prefix_space"]:
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return pre_tokenizer.get("use_regex", True) and merge_ids == sorted(set(merge_ids))


def _byte_to_unicode_map() -> dict[int, int]:
    """Map the vocabulary's placeholder code points to the unprintable bytes they represent.

    Printable bytes represent themselves and need no entry.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))
