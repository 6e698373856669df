"""Word splitting and per-word piece counting for ``sentencepiece`` models."""

import re
from collections.abc import Callable

from sentencepiece import SentencePieceProcessor

# SentencePiece encodes a space as this marker. A word includes all of its leading markers.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")
# A model file is a protobuf, so appended fields override earlier ones. This normaliser spec
# (field 3) disables character mapping (2), the dummy prefix (3) and whitespace removal (4).
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


class WordSplitter:
    """Splits text into normalised words such that no model piece crosses a word boundary."""

    def __init__(self, model: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model)
        pieces = [
            self._library.id_to_piece(piece_id)
            for piece_id in range(self._library.get_piece_size())
        ]
        if _SPACE_MARKER not in pieces or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                "Only models whose pieces end before the next space are supported."
            )

    def split(self, text: str) -> list[str]:
        """Normalise the full text and return its words in order."""
        return _WORD_PATTERN.findall(self._library.normalize(text))


def word_counter(model: bytes) -> Callable[[str], int]:
    """Return a function that counts the pieces in a word produced by :class:`WordSplitter`."""
    processor = SentencePieceProcessor(model_proto=model + _IDENTITY_NORMALIZER_SPEC)
    return lambda word: len(processor.encode(word))
