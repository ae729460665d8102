"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Natural text repeats its words, so each worker remembers the ids of words it
has met and hands only new ones to the tokenizer.  That is exact because
pre-tokenisers never look across the places where texts are cut: before a
white-space character that follows another character, and between a letter and
a punctuation mark.  An encoder whose tokens may reach across such a place cuts
texts elsewhere.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eddy.llm.words import expand

#: A worker remembers new words until it has this many: about 100 MB.
REMEMBERED = 500_000
MARKS = np.frombuffer(b",.;:!?", np.uint8)
#: Starts a special token, which counts only as it is written.
SPECIAL = "<|"
#: Bytes with A-Z in lower case and all white space as spaces.
PLAIN = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5)), np.uint8)
#: White space beyond ASCII, which pre-tokenisers group with ASCII white space.
WIDE_SPACE = "[\x1c-\x1f\x85\xa0  -     　]"

_encoders: dict[str, Encoder] = {}


class Encoder:
    """Ids of texts as flat arrays."""

    #: Texts that this pattern matches are encoded in one piece.
    uncut = WIDE_SPACE
    #: Whether A-Z and the kind of white space make no difference, so that more words are known.
    small = False

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.small = all(step in repr(self.tokenizer.normalizer) for step in ("Lowercase()", r'Regex("\s+"), content=" "'))
        self.forget()

    def forget(self) -> None:
        """Start with no remembered pieces."""
        self.known: dict[str, int] = {}
        self.flat, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def compute(self, pieces: list[str]) -> Iterator[list[int]]:
        """Ids of pieces that aren't remembered."""
        return (one.ids for one in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))

    def look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many pieces, and where each piece's begin there and how many it has."""
        at = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(at < 0)
        flat, sizes = self.flat, self.sizes
        if len(new):
            missing = [pieces[i] for i in new.tolist()]
            more, ids = np.empty(len(new), np.int64), array("I")
            for i, one in enumerate(self.compute(missing)):
                more[i] = len(one)
                ids.extend(one)
            at[new] = len(sizes) + np.arange(len(new))
            flat, sizes = np.concatenate([flat, np.frombuffer(ids, "<u4")]), np.concatenate([sizes, more])
            if len(self.known) < REMEMBERED:
                self.known.update(zip(missing, at[new].tolist(), strict=True))
                self.flat, self.sizes = flat, sizes
        return flat, (np.cumsum(sizes) - sizes)[at], sizes[at]

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Between each two bytes: whether texts are cut there."""
        space = (data == 32) | ((data >= 9) & (data <= 13))
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        return (space[1:] & ~space[:-1]) | (letter[:-1] & np.isin(data[1:], MARKS))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and how many each has; a null text is empty."""
        texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4)
        data = np.frombuffer(buffer if buffer is not None else b"", np.uint8)[: offsets[-1]]
        if self.small:
            plain, data = data, PLAIN[data]
            for i in np.flatnonzero(pc.match_substring(texts, SPECIAL).to_numpy(zero_copy_only=False)):
                data[offsets[i] : offsets[i + 1]] = plain[offsets[i] : offsets[i + 1]]
            buffer = pa.py_buffer(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.breaks(data)
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)):
            cut[offsets[i] : offsets[i + 1]] = False
        cut[offsets] = True
        cuts = np.flatnonzero(cut).astype(np.int32)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), buffer).dictionary_encode()
        flat, starts, sizes = self.look_up(pieces.dictionary.to_pylist())
        codes = pieces.indices.to_numpy()
        lengths = sizes[codes]
        flat = expand(flat, starts[codes], lengths)
        done = np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(cuts, offsets)]
        return flat, np.diff(done)


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def with_end(flat: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the id ``end`` after each."""
    return np.insert(flat, np.cumsum(counts), end).astype("<u4"), counts + 1
