"""Read the vocabulary files of public tokenizers."""

import json
import os
from pathlib import Path
from typing import NamedTuple

# Data derived from a vocabulary is broadcast, so reject files larger than any realistic vocabulary.
MAX_FILE_BYTES = 64 << 20

# Byte-level vocabularies map these bytes to the same code points, and all others to U+0100 onwards, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTES_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class WordPieces(NamedTuple):
    """A vocabulary's word-initial and continuation pieces, as UTF-8 bytes."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary_file(path: Path | str) -> str:
    """Read a vocabulary file as text, rejecting files larger than `MAX_FILE_BYTES`."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_text(encoding="utf-8")


def read_word_pieces(path: Path | str) -> WordPieces:
    """Read a text file with one piece per line, or the JSON file of a WordPiece or byte-level tokenizer.

    In WordPiece vocabularies, ``##`` marks continuation pieces. In byte-level vocabularies, a leading space marks
    word-initial pieces, and any single byte can also start a word.
    """
    content = read_vocabulary_file(path)
    if Path(path).suffix != ".json":
        return _split_by_marker(content.split("\n"), "##")
    config = json.loads(content)
    model = config["model"]
    if model.get("type") == "WordPiece":
        return _split_by_marker(
            list(model["vocab"]), model["continuing_subword_prefix"]
        )
    if (config.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is neither a word-piece nor a byte-level tokenizer")
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTES_TO_UNICODE)}
    pieces = [
        piece.translate(unicode_to_byte).encode("latin-1") for piece in model["vocab"]
    ]
    return WordPieces(
        frozenset(
            piece.removeprefix(b" ")
            for piece in pieces
            if piece.startswith(b" ") or len(piece) == 1
        )
        - {b""},
        frozenset(piece for piece in pieces if not piece.startswith(b" ")),
    )


def _split_by_marker(pieces: list[str], marker: str) -> WordPieces:
    return WordPieces(
        frozenset(piece.encode() for piece in pieces if not piece.startswith(marker))
        - {b""},
        frozenset(
            piece.removeprefix(marker).encode()
            for piece in pieces
            if piece.startswith(marker)
        )
        - {b""},
    )
