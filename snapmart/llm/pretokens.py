"""Load byte-level BPE tokenizer files and split text into pre-tokens.

Pre-tokens are words, numbers and punctuation runs; tokens never cross their boundaries. The
``tokenizers`` library is slow to find them because it tracks offsets. For the two common
configurations, an equivalent regex is five times faster. The regex handles texts whose characters
are stable across Unicode versions. Other texts fall back to the library, so results always match.
"""

import json
import os
import re
import unicodedata
from collections.abc import Iterable
from itertools import groupby
from pathlib import Path

from tokenizers import Tokenizer

# Split patterns for byte-level BPE and for its variant that lowercases and drops whitespace.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
NORMALIZED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NORMALIZED_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": NORMALIZED_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Code points with the Unicode White_Space property, and those in the emoji blocks.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_EMOJI = range(0x1F300, 0x1FB00)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> dict:
    """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def byte_alphabet() -> str:
    """Return the vocabulary character for each byte, remapping non-visible bytes from U+0100 up."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    )


def _to_char_class_ranges(code_points: Iterable[int]) -> str:
    """Format sorted code points as regex character class ranges, without the brackets."""
    runs = groupby(enumerate(code_points), key=lambda item: item[1] - item[0])
    spans = ([cp for _, cp in run] for _, run in runs)
    return "".join(rf"\U{span[0]:08x}-\U{span[-1]:08x}" for span in spans)


def _compile_patterns(pattern: str) -> tuple[re.Pattern, re.Pattern]:
    """Compile ``pattern`` for Unicode 3.2 BMP characters and emoji, plus a regex to detect others."""
    bmp = range(0x10000)
    for category in "LN":
        code_points = (cp for cp in bmp if unicodedata.category(chr(cp))[0] == category)
        pattern = pattern.replace(
            rf"\p{{{category}}}", _to_char_class_ranges(code_points)
        )
    stable_code_points = (
        cp for cp in bmp if unicodedata.ucd_3_2_0.category(chr(cp)) not in ("Cn", "Cs")
    )
    unsupported_pattern = f"[^{_to_char_class_ranges([*stable_code_points, *_EMOJI])}]"
    return re.compile(
        pattern.replace(r"\s", _to_char_class_ranges(_WHITE_SPACE))
    ), re.compile(unsupported_pattern)


class PreTokenizer:
    """Splits text into normalized pre-tokens. Each special token becomes a single pre-token."""

    def __init__(self, definition: dict) -> None:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if byte_level.get("type") != "ByteLevel" or byte_level["add_prefix_space"]:
            raise ValueError(
                "Only byte-level tokenizers that add no space are supported."
            )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(definition | empty_model))
        normalizer = definition["normalizer"]
        uses_regex = byte_level.get("use_regex", True)
        self._folds = normalizer == {"type": "Sequence", "normalizers": _NORMALIZERS}
        self._pattern = self._unsettled = None
        if self._folds and splits == [_NORMALIZED_SPLIT_CONFIG] and not uses_regex:
            self._pattern, self._unsettled = _compile_patterns(NORMALIZED_PATTERN)
        elif normalizer is None and not splits and uses_regex:
            self._pattern, self._unsettled = _compile_patterns(BYTE_LEVEL_PATTERN)

        added_tokens = definition["added_tokens"]
        for token in added_tokens:
            has_unsupported_flag = any(
                token[flag]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            if has_unsupported_flag or len(self._split_plain(token["content"])) == 1:
                raise ValueError(
                    f"Added token {token['content']!r} is not a plain marker."
                )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, text: str) -> list[str]:
        """Return all pre-tokens of ``text`` in order."""
        pretokens = []
        for i, segment in enumerate(self._special.split(text)):
            pretokens += [segment] if i % 2 else self._split_plain(segment)
        return pretokens

    def _split_plain(self, text: str) -> list[str]:
        if self._pattern and not self._unsettled.search(text):
            if self._folds:
                # Match the library, which lowercases per character and ignores the final-sigma rule.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            return self._pattern.findall(text)
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pretokens_with_offsets = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pretokens_with_offsets]
