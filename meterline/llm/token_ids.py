"""Token ids of whole texts from a byte-level BPE vocabulary file, encoded once per distinct word.

A byte-level BPE vocabulary first cuts a text into pieces (a word with the space before it, a run of
digits, of signs or of white space) and encodes each piece on its own.  ``TextEncoder`` does that cut
for texts of Latin letters and remembers the ids of each piece, so a common word is encoded once per
Python worker; new pieces go straight to the tokenizer's byte-pair model.  A text with any other character,
or with one of the vocabulary's special tokens, goes to the tokenizer whole.  Either way the ids are those
the ``tokenizers`` library gives for the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
#: Pieces remembered by a worker (about 200 bytes each), unless it is opened with another number.
REMEMBERED = 200_000
_L = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_N = "0-9²³¹¼½¾"
_OTHER_TEXT = re.compile(r"[^\t\n\r\x20-\x7e¡-¬®-ɏ]")
_PIECES = re.compile(
    rf" ?[{_L}]+| ?[{_N}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s{_L}{_N}]+|\s+(?!\S)|\s+")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(others)}


class _Pieces(dict):
    """Piece -> its ids as little-endian unsigned 32-bit integers.

    Full memory becomes the older half; what is asked for again returns from there, and the rest is forgotten.
    """

    def __init__(self, model, most: int):
        super().__init__()
        self.most = most
        self.older: dict[str, bytes] = {}
        self.tokenize = model.tokenize
        self.letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            if piece.isascii() and piece.isprintable():            # only the space has another letter
                letters = piece.replace(" ", chr(self.letters[0x20]))
            else:
                letters = piece.encode().decode("latin-1").translate(self.letters)
            ids = b"".join([token.id.to_bytes(4, "little") for token in self.tokenize(letters)])
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class TextEncoder:
    _open: dict[tuple[str, int], TextEncoder] = {}

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _Pieces(self.tokenizer.model, remembered)

    @classmethod
    def of(cls, path: str, remembered: int = REMEMBERED) -> TextEncoder:
        """The worker's encoder for ``path`` that remembers so many pieces, opened once."""
        if (path, remembered) not in cls._open:
            cls._open[path, remembered] = cls(path, remembered)
        return cls._open[path, remembered]

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` (null: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _OTHER_TEXT.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
