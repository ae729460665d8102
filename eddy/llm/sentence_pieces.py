"""SentencePiece encoding and decoding of texts of any length, as a stream.

A byte-pair model joins neighbouring pieces in the order of their scores.  The
result can be told from pairs alone: a sequence of pieces is the encoding of a
text exactly if each two neighbours, joined and encoded by themselves, come out
as those two.  So the text is encoded like the best path through a lattice is
found: for each position, the one piece that may end there behind the piece at
its own start, with a pointer back.  Only the last positions within the longest
piece can be built upon.  Once the paths from all of them run through one
boundary, the ids before it are final and go out, and the window moves on.

Where no piece holds a character and the next one together, all paths meet.
Texts are cut there first, and the ids of such parts are remembered.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tokens import Encoder
from eddy.llm.words import by_size

#: How SentencePiece writes a space.
SPACE = "▁"

_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder(Encoder):
    """Encodes with a byte-pair model that has byte pieces and changes no characters."""

    uncut = SPACE

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        special = {i for i in numbers if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.scores = {model.id_to_piece(i): (model.get_score(i), i) for i in numbers if i not in special}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.scores))
        self.beginnings = {piece[:i] for piece in self.scores for i in range(1, len(piece) + 1)}
        #: For each two bytes: whether a character or a piece may hold them together.  Elsewhere all paths meet.
        self.together = np.zeros((256, 256), bool)
        self.together[:, 0x80:0xC0] = True
        for left, right in {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}:
            self.together[left.replace(SPACE, " ").encode()[-1], right.replace(SPACE, " ").encode()[0]] = True
        self.data = [model.id_to_piece(i).replace(SPACE, " ").encode() if i not in special else b"" for i in numbers]
        for byte, i in enumerate(self.byte_ids):
            self.data[i] = bytes([byte])
        self.forget()
        self.joins = lru_cache(1 << 16)(self.find_joins)
        self.neighbours = lru_cache(1 << 17)(self.are_neighbours)
        self.endings = lru_cache(1 << 17)(self.find_endings)

    def find_joins(self, piece: str) -> list[tuple[float, str, str]]:
        """How a piece comes about, by joining the best pair (the first of equals) again and again.

        For each join its score, and the first and the last part before it.  The end has the
        lowest score; a piece that doesn't come about has no joins.
        """
        parts, joins = list(piece), []
        while len(parts) > 1:
            pairs = [(-self.scores[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                     if a + b in self.scores]
            if not pairs:
                return []
            score, at = min(pairs)
            joins.append((-score, parts[0], parts[-1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*joins, (-inf, piece, piece)]

    def are_neighbours(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding: no join across their border comes first."""
        lefts, rights = self.joins(left), self.joins(right)
        if not lefts or not rights:
            return False
        i = j = 0
        while True:
            (before, _, last), (after, first, _) = lefts[i], rights[j]
            across = self.scores.get(last + first)
            if across and across[0] > before and across[0] >= after:
                return False
            if before == after == -inf:
                return True
            if before >= after:
                i += 1
            else:
                j += 1

    def find_endings(self, seen: str) -> tuple[str, list[tuple[str, int]]]:
        """The longest end of ``seen`` that a piece begins with, and all pieces at its end with their lengths."""
        ends = [seen[i:] for i in range(len(seen))]
        return (next((end for end in ends if end in self.beginnings), ""),
                [(end, len(end)) for end in ends if end in self.scores or len(end) == 1])

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of a text; holds no more than the paths that haven't met yet."""
        # For each position: the piece that ends there.
        back: dict[int, str] = {0: ""}
        done, begun = 0, ""
        endings, neighbours = self.endings, self.neighbours
        for end, character in enumerate(text, 1):
            begun, pieces = endings(begun + character)
            for piece, length in pieces:
                before = back.get(end - length)
                if before == "" or before and neighbours(before, piece):
                    back[end] = piece
                    break
            if end - done >= 4 * self.longest:
                # Follow the paths back to where they meet.
                heads = {p for p in range(end - self.longest + 1, end + 1) if p in back}
                while len(heads) > 1:
                    last = max(heads)
                    heads.remove(last)
                    heads.add(last - len(back[last]))
                met = heads.pop()
                yield from self.path(back, done, met)
                back = {p: piece for p, piece in back.items() if p >= met}
                done = met
        yield from self.path(back, done, len(text))

    @staticmethod
    def path(back: dict[int, str], start: int, end: int) -> list[str]:
        """The pieces from one boundary to a later one."""
        pieces = []
        while end > start:
            pieces.append(back[end])
            end -= len(back[end])
        return pieces[::-1]

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Between each two bytes: whether no piece holds both."""
        return ~self.together[data[:-1], data[1:]]

    def compute(self, pieces: list[str]) -> Iterator[array]:
        for text in pieces:
            ids = array("I")
            for piece in self.stream(text.replace(" ", SPACE)):
                held = self.scores.get(piece)
                if held:
                    ids.append(held[1])
                else:
                    ids.extend([self.byte_ids[b] for b in piece.encode()])
            yield ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As for any encoder; a text that isn't empty starts with a space."""
        texts = texts.cast(pa.string()).fill_null("")
        spaced = pc.binary_join_element_wise(pa.scalar(" "), texts, "")
        return super().encode(pc.if_else(pc.equal(texts, ""), texts, spaced))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.data.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, loaded once."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``text`` and the piece ids (``ids``) of each row.

    A null or empty text has no ids.  Repeated rows are encoded one by one, and
    columns other than ``doc_id`` and ``text`` are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            flat, counts = piece_encoder(model).encode(batch["text"])
            bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], ids], ["doc_id", "text", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, text string, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for (null: empty), to :func:`encode_pieces`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            texts = [piece_encoder(model).decode(np.array(ids.values if ids.is_valid else [], np.int64)) for ids in batch["ids"]]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, "doc_id long, text string, ids array<int>, decoded string")
