"""Terms of a text: runs of digits, letters and characters outside ASCII, with A to Z in lower case."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: What each byte becomes; a space stands between terms.  UTF-8 writes characters outside ASCII with bytes from 128 on.
FOLDED = bytes(byte if byte >= 128 or byte in _WORD else byte + 32 if 65 <= byte <= 90 else 32 for byte in range(256))
#: Bytes of a text whose terms are held at once.
BLOCK_BYTES = 1 << 20


def term_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in blocks of bounded size (a longer term is a block of its own)."""
    data, at = (text or b"").translate(FOLDED), 0
    while at < len(data):
        end = len(data)
        if end - at > BLOCK_BYTES:
            end = data.rfind(b" ", at, at + BLOCK_BYTES) + 1 or data.find(b" ", at + BLOCK_BYTES) + 1 or end
        yield data[at:end].split()
        at = end


def term_values(texts: list[bytes | None], value: Callable[[bytes], int]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each term of all texts in one sequence, and where each text starts (and the last one ends)."""
    parts, lengths = [np.empty(0, np.int64)], [0]
    for text in texts:
        found = [np.fromiter(map(value, terms), np.int64, len(terms)) for terms in term_blocks(text)]
        lengths.append(sum(map(len, found)))
        parts += found
    return np.concatenate(parts), np.cumsum(lengths)
