"""SentencePiece BPE encoding with a prefix table, and decoding.

The encoding of any prefix of a word extends the encoding of a shorter prefix
by exactly one token.  A table therefore needs only the last token of each
prefix.  An automaton lists the vocabulary pieces that end at each position;
the one that may follow the last token of the remaining prefix is stored, and
the ids are read off backwards.  Every token is decided once, so a text takes
time in proportion to its length, however long its words are.

No piece of the vocabulary has a space mark behind another character.  A text
thus falls into words (space marks, then other characters) that are encoded on
their own, and frequent words are looked up.
"""

from __future__ import annotations

import re
import string
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from skywx.llm.batches import with_columns

SPACE = "▁"
#: Words remembered per generation, of two, and token pairs, in a worker process (about 60 MB).
REMEMBERED = 100_000
#: Placeholder in the prefix table for a character that is written as its bytes.
AS_BYTES = -1


class PieceEncoder:
    """Encodes texts as the sentencepiece library does with a byte-fallback BPE model."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ordinary = [i for i in range(len(sp)) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.ids = {sp.id_to_piece(i): i for i in ordinary}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or sp.unk_id() in self.bytes:
            raise ValueError("the model needs byte fallback and space marks at the start of pieces only")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self._merge(piece) == [piece]:  # others never come out of the merges
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.words = re.compile(self._word_pattern())
        self.known_words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.known_pairs: dict[int, bool] = {}

    def _word_pattern(self) -> str:
        """Cuts texts where no merge can happen, so that fewer different words remain.

        That is before space marks, around white space that no longer piece
        holds, and between a letter and a punctuation mark that no piece has
        behind a letter.
        """
        followers = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a.isalpha()}
        marks = "".join(map(re.escape, (c for c in string.punctuation if c not in followers))) or SPACE
        white = "".join(c for c in "\n\t\r" if not any(c in piece and len(piece) > 1 for piece in self.ids))
        letters = "[A-Za-zÀ-ÖØ-öø-ÿ]"
        return (
            f"{SPACE}?{letters}+(?=[{SPACE}{white}{marks}]|$)|[{marks}]+(?=[{SPACE}{white}]|$)"
            f"|{SPACE}*[^{SPACE}{white}]+|{SPACE}+" + (f"|[{white}]" if white else "")
        )

    def _merge(self, text: str) -> list[str]:
        """The plain merge loop, for texts of one or two pieces: best score first, leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best = max(
                (self.scores[pair], -at)
                if (pair := parts[at] + parts[at + 1]) in self.scores
                else (-np.inf, -at)
                for at in range(len(parts) - 1)
            )
            if best[0] == -np.inf:
                break
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their texts are encoded together."""
        if len(self.known_pairs) >= REMEMBERED:
            self.known_pairs.clear()
        a, b = self.pieces[left], self.pieces[right]
        fits = self.known_pairs[left << 32 | right] = self._merge(a + b) == [a, b]
        return fits

    def _encode_word(self, word: str) -> bytes:
        last: list[int | None] = [None] * (len(word) + 1)
        last[0] = AS_BYTES  # any token may follow the start or a character written as bytes
        if not self.characters.issuperset(word):
            for at, character in enumerate(word, 1):
                if character not in self.characters:
                    last[at] = AS_BYTES
        known = self.known_pairs
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] is None and (before := last[end - length]) is not None:
                fits = before < 0 or known.get(before << 32 | token)
                if fits or (fits is None and self._may_follow(before, token)):
                    last[end] = token
        ids, at, pieces = [], len(word), self.pieces
        while at:
            token = last[at]
            if token < 0:
                at -= 1
                ids += [self.bytes[byte] for byte in reversed(word[at].encode())]
            else:
                ids.append(token)
                at -= len(pieces[token])
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def forget(self) -> None:
        """Frees the memory of the words and pairs met so far."""
        self.known_words, self.older_words, self.known_pairs = {}, {}, {}

    def encode(self, text: str | None) -> bytes:
        """Token ids with begin and end ids, as little-endian unsigned 32-bit integers."""
        sp = self.processor
        known, found = self.known_words, [struct.pack("<I", sp.bos_id())]
        if text:
            for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
                ids = known.get(word)
                if ids is None:
                    ids = self.older_words.get(word) or self._encode_word(word)
                    if len(word) <= 64:
                        if len(known) >= REMEMBERED:  # words met again move on, the others are forgotten
                            self.older_words, known = known, {}
                            self.known_words = known
                        known[word] = ids
                found.append(ids)
        found.append(struct.pack("<I", sp.eos_id()))
        return b"".join(found)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _decode(processor: sentencepiece.SentencePieceProcessor, packed: list[bytes | None]) -> list[str]:
    return [processor.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in packed]


def read_model(path: str) -> bytes:
    """The model file's bytes; they travel with the tasks, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", decode: bool = False) -> DataFrame:
    """Adds ``piece_ids``: each whole text's token ids, packed as little-endian unsigned 32-bit integers.

    A null or empty text has the begin and end ids only.  With ``decode``, the
    text that the ids decode to is added as ``decoded_text`` in the same pass.
    Columns already named so are replaced; all other columns stay.
    """
    added = [("piece_ids", pa.binary())] + [("decoded_text", pa.string())] * decode

    def compute(texts: pa.Array) -> list:
        encoder = _encoder(model)
        packed = [encoder.encode(value) for value in texts.to_pylist()]
        made = [pa.array(packed, pa.binary())]
        return made + [pa.array(_decode(encoder.processor, packed), pa.string())] if decode else made

    return with_columns(docs, text, pa.schema(added), compute, lambda: _encoder(model).forget())


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """Adds ``decoded_text``: the text of each row's packed token ids; null ids give an empty text."""

    def compute(packed: pa.Array) -> list:
        return [pa.array(_decode(_processor(model), packed.to_pylist()), pa.string())]

    return with_columns(docs, ids, pa.schema([("decoded_text", pa.string())]), compute)
