"""Load the vocabulary, merges and pre-tokenization rules of a byte-level BPE tokenizer from its JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

# Tokenizer files encode each byte as a character: printable bytes as themselves, the rest in order from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))

# Split pattern used by the ByteLevel pre-tokenizer when use_regex is set.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters below the first combining mark never compose and are the same in all Unicode versions in use.
FIRST_COMBINING_MARK = chr(0x300)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _as_bytes(token_text: str) -> bytes:
    return token_text.translate(_BYTE_OF_CHARACTER).encode("latin-1")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables, independent of corpus size. They are serialized with tasks, so executors need no file.

    `tokens` holds the bytes of each token id, and `ends_word` flags the ids with the end-of-word suffix. `merges` has
    one (left, right, merged) row per rank. `specials` maps special token strings to their ids.
    """

    tokens: list[bytes]
    ends_word: np.ndarray
    merges: np.ndarray
    specials: dict[str, int]
    special_pattern: regex.Pattern
    piece_pattern: regex.Pattern
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a tokenizer file. Raises ValueError if these tables cannot reproduce the tokenizer."""
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        pattern = _pre_tokenizer_pattern(config)
        model = config["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}

        vocab_size = max([*ids.values(), *specials.values()]) + 1
        tokens = [b""] * vocab_size
        ends_word = np.zeros(vocab_size, bool)
        for token_text, token_id in ids.items():
            stem = token_text.removesuffix(suffix) or token_text
            tokens[token_id], ends_word[token_id] = _as_bytes(stem), stem != token_text
        for special, token_id in specials.items():
            tokens[token_id] = special.encode()

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.fromiter(
            ((ids[left], ids[right], ids[left + right]) for left, right in pairs),
            (np.int32, 3),
        )
        rank_by_token = np.full(vocab_size, -1)
        rank_by_token[merges[:, 2]] = ranks = np.arange(len(merges))
        if (rank_by_token[merges[:, 2]] != ranks).any() or (
            rank_by_token[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "every token must be made by one merge, of tokens that earlier merges make"
            )

        special_regex = (
            "|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))
            or "(?!)"
        )
        patterns = regex.compile(f"({special_regex})"), regex.compile(pattern)
        return cls(
            tokens,
            ends_word,
            merges,
            specials,
            *patterns,
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )

    def normalize(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def ordinary(self, words: pa.Array, pattern: str) -> np.ndarray:
        """Return a mask of the Latin-script words that match an RE2 pattern and contain no special tokens."""
        exclusions = "|".join(
            [
                rf"[{FIRST_COMBINING_MARK}-\x{{10FFFF}}]",
                *(rf"\Q{text}\E" for text in self.specials),
            ]
        )
        mask = pc.and_not(
            pc.match_substring_regex(words, pattern),
            pc.match_substring_regex(words, exclusions),
        )
        return mask.to_numpy(zero_copy_only=False)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize normalized text that has no special tokens. Tokens never span the resulting pieces.

        Non-Latin text uses the tokenizer's own pre-tokenizer, because its Unicode tables may differ from Python's.
        """
        if text.isascii() or max(text) < FIRST_COMBINING_MARK:
            return self.piece_pattern.findall(text)
        return [
            _as_bytes(piece).decode()
            for piece, _ in self.pre_tokenizer.pre_tokenize_str(text)
        ]


def _pre_tokenizer_pattern(config: dict) -> str:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [token["normalized"] and config["normalizer"]]
    if model.get("type", "BPE") == "BPE" and not any(unsupported_options):
        match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
            case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
                "use_regex", True
            ):
                return _BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                return pattern
    raise ValueError("only plain byte-level BPE tokenizers are supported")
