"""Locate and read tokenizer files. Each is read once, and tasks receive only what they need."""

import os

from sentencepiece import SentencePieceProcessor

# The marker that SentencePiece uses for a space.
WORD_START = "▁"

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - _PRINTABLE), 256))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def decode_byte_level_token(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def get_normal_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map pieces to their ids, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return {model.id_to_piece(piece_id): piece_id for piece_id in piece_ids}
