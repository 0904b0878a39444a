"""Locate tokenizer files and encode text with a byte-level BPE vocabulary."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN_THRESHOLD = 1024


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class JsonVocabulary:
    """A ``tokenizers`` JSON file, loaded on the driver so executors need no local copy.

    ``ranks`` is set for a plain byte-level BPE whose ids are in merge order. tiktoken produces the
    same ids for such a vocabulary, about seven times as fast.
    """

    definition: str
    ranks: dict[bytes, int] | None
    special_ids: dict[str, int]

    @classmethod
    def read(cls, path: str) -> "JsonVocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if not _is_plain_byte_bpe(config):
            return cls(definition, None, special_ids)
        unicode_to_byte = _build_byte_alphabet()
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_ids
        }
        return cls(definition, ranks, special_ids)

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a text-to-ids encoder that does not add special tokens, truncate or pad."""
        fast_tokenizer = self.ranks and tiktoken.Encoding(
            "corpus",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special_ids,
        )
        fallback_tokenizer = None

        def encode(text: str) -> np.ndarray:
            nonlocal fallback_tokenizer
            if fast_tokenizer and not _has_long_run(text):
                return fast_tokenizer.encode_to_numpy(text, allowed_special="all")
            if fallback_tokenizer is None:
                fallback_tokenizer = Tokenizer.from_str(self.definition)
                fallback_tokenizer.no_truncation()
                fallback_tokenizer.no_padding()
            return np.array(
                fallback_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

        return encode


def _has_long_run(text: str) -> bool:
    """Check for very long words or whitespace runs, which overflow tiktoken's regex engine."""
    starts = range(0, len(text) - _LONG_RUN_THRESHOLD, _LONG_RUN_THRESHOLD)
    return any(
        len(text[pos : pos + _LONG_RUN_THRESHOLD].split(None, 1)) < 2 for pos in starts
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or not expected_pre_tokenizer.items() <= pre_tokenizer.items()
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _build_byte_alphabet() -> dict[int, int]:
    """Map byte-level BPE placeholder code points (U+0100 onward) back to unprintable bytes."""
    unprintable_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable_bytes, start=256))
