"""Read the vocabulary files of published tokenizers. These files are only opened on the driver."""

import base64
import os
from pathlib import Path

CONTINUATION_PREFIX = "##"

_WORD_START = "▁"


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path of `file_name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def read_word_pieces(path: str | Path) -> set[str]:
    """Read a vocabulary in WordPiece format, where continuation pieces are prefixed with `##`.

    A `.txt` file lists the pieces in that format, one per line. In a SentencePiece `.model`, pieces with the
    word-start marker are word-initial and the rest are continuations. Its single-character pieces can be both.
    """
    if Path(path).suffix == ".txt":
        return set(Path(path).read_text(encoding="utf-8").split("\n")) - {""}
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    ]
    initial_pieces = {
        piece.removeprefix(_WORD_START)
        for piece in pieces
        if piece.startswith(_WORD_START) or len(piece) == 1
    }
    continuation_pieces = {CONTINUATION_PREFIX + piece for piece in pieces}
    return {
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and _WORD_START not in piece
    }
