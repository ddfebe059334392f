"""The bytes behind token ids, for vocabularies whose tokens spell out a text without loss."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def byte_level_tokens(tokenizer) -> list[bytes]:
    """Each token's bytes in a byte-level vocabulary of the tokenizers library.

    Such a vocabulary writes a byte as a printable character: itself where it has one in Latin-1,
    else the next free character from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}
    special = tokenizer.get_added_tokens_decoder()
    return [special[i].content.encode() if i in special else bytes(byte_of[c] for c in tokenizer.id_to_token(i))
            for i in range(tokenizer.get_vocab_size())]


def sentence_piece_tokens(model) -> list[bytes]:
    """Each token's bytes in a sentencepiece model with byte fallback; `▁` is a space."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


class TokenBytes:
    """All tokens' bytes in one array, so that the text of many ids is gathered at once."""

    def __init__(self, tokens: Sequence[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens one after another."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(total)]

    def join(self, ids: np.ndarray) -> bytes:
        return self.spell(ids).tobytes()
