"""Token ids of whole texts, with a memory of recent pieces.

A byte-level BPE vocabulary never merges across the blank before a word, nor
from letters into punctuation, so a text can be cut there and each piece encoded
once.  Natural text repeats most of its pieces; Arrow finds the different ones
of many texts at once, and remembering them spares the tokenizer most of its work.
"""

from __future__ import annotations

import os
import threading
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import text_bytes

VOCABULARY = "byte_bpe_50k.json"

_MARKS = ".,;:!?|#$%&*"
_BYTE = np.arange(256)
_MARK = np.isin(_BYTE, [ord(m) for m in _MARKS])
_LETTER = (_BYTE | 32 >= ord("a")) & (_BYTE | 32 <= ord("z"))
#: Second bytes of the letters from U+00C0 to U+00FF; their first byte is 0xC3.
_LATIN = (_BYTE >= 0x80) & (_BYTE < 0xC0) & ~np.isin(_BYTE, [0x97, 0xB7])
#: First bytes of characters other than white space; those that white space (or U+180E) shares are left out.
_SOLID = (_BYTE > 32) & (_BYTE < 127) | (_BYTE > 0xC2) & ~np.isin(_BYTE, [0xE1, 0xE2, 0xE3])


def _pieces(texts) -> tuple[pa.Array, np.ndarray]:
    """Parts of Arrow texts that tokens never span, and how many come before each text (and in all).

    Texts are cut before a blank that a word or mark follows, between a letter
    and a mark, and on both sides of a single line end.
    """
    data, offsets = text_bytes(texts)
    padded = np.zeros(len(data) + 5, np.uint8)
    padded[2:-3] = data

    def near(step: int) -> np.ndarray:
        """The byte ``step`` places after each."""
        return padded[2 + step:2 + step + len(data)]

    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    here, behind, ahead = near(0), near(-1), near(1)
    solid = _SOLID[ahead]
    # Quotes and dashes, U+2010 to U+2027, share their first byte with white space.
    wide = np.flatnonzero((here == 32) & (ahead == 0xE2))
    solid[wide] = (near(2)[wide] == 0x80) & (near(3)[wide] >= 0x90) & (near(3)[wide] < 0xA8)
    solid &= ~edge[1:]
    letter = _LETTER[behind] | (near(-2) == 0xC3) & _LATIN[behind]
    cut = edge.copy()
    cut[:-1] |= (here == 32) & solid | letter & _MARK[here]
    line = np.flatnonzero((here == 10) & (letter | _MARK[behind]) & solid & ~edge[:-1])
    cut[line] = cut[line + 1] = True
    at = np.flatnonzero(cut).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    return parts, np.searchsorted(at, offsets)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _letters_of_bytes() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


#: Bytes of the longest piece that is remembered.
LONGEST = 64


class Encoder:
    """Encodes batches of texts; ids come as little-endian unsigned 32-bit bytes.

    ``remember`` bounds the number of pieces kept: when it is reached, those not
    met again are forgotten; long ones are never kept.  Special tokens' names in a
    text are ordinary text.
    """

    def __init__(self, path: str, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remember = remember
        self.known, self.ids = pa.array([], pa.binary()), pa.array([], pa.large_binary())
        self.met = np.zeros(0, bool)
        self.shown = _letters_of_bytes()

    def _piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        word = text[1:] if text[0] == " " else text
        if word.isalpha() or not word.strip(_MARKS) or text == "\n":
            # The vocabulary's own rule doesn't cut these further.
            shown = piece.decode("latin-1").translate(self.shown)
            ids = [t.id for t in self.tokenizer.model.tokenize(shown)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _keep(self, known, ids, at: np.ndarray) -> None:
        """Remember short pieces; of too many, the oldest that were met since the last time."""
        met = np.zeros(len(known), bool)
        met[:len(self.met)] = self.met
        met[at] = True
        keep = pc.less_equal(pc.binary_length(known), LONGEST).to_numpy(zero_copy_only=False)
        if keep.sum() > self.remember:
            keep &= met
            keep[np.flatnonzero(keep)[self.remember // 2:]] = False
            met[:] = False
        if not keep.all():
            known, ids, met = known.filter(pa.array(keep)), ids.filter(pa.array(keep)), met[keep]
        self.known, self.ids, self.met = known, ids, met

    def __call__(self, texts) -> list[bytes]:
        """Ids of each text of a list or Arrow string array; a null text has none."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.string())
        pieces, first = _pieces(texts)
        at = pc.index_in(pieces, self.known)
        missing = at.is_null()
        others = pieces.filter(missing).dictionary_encode()
        new = others.dictionary
        at = at.fill_null(0).to_numpy().copy()
        at[missing.to_numpy(zero_copy_only=False)] = others.indices.to_numpy() + len(self.known)
        every = pa.concat_arrays([self.ids, pa.array(map(self._piece, new.to_pylist()), pa.large_binary())])
        ids = every.take(pa.array(at))
        self._keep(pa.concat_arrays([self.known, new]), every, at)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[first].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[i:j]) for i, j in zip(ends, ends[1:])]


#: Seconds after its last use at which a worker lets go of its encoder.
IDLE = 10.0
_encoders: dict[str, Encoder] = {}
_release: threading.Timer | None = None


def encoder(path: str) -> Encoder:
    """This worker's encoder, shared by the tasks that it runs one after the other.

    The vocabulary and its pieces take tens of MB, and Spark keeps workers for
    whatever comes next, so an encoder that is no longer asked for is dropped.
    """
    global _release
    if _release:
        _release.cancel()
    _release = threading.Timer(IDLE, _encoders.clear)
    _release.daemon = True
    _release.start()
    found = _encoders.get(path)
    if found is None:
        found = _encoders[path] = Encoder(path)
    return found


def slices(texts, most_bytes: int = 1 << 20):
    """Index ranges of an Arrow string array whose texts hold about ``most_bytes`` each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(ends, (ends[i - 1] if i else 0) + most_bytes, side="right"))
        j = max(i + 1, j)
        yield i, j
        i = j
