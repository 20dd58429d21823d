"""Encode texts piece by piece, asking the tokenizer only once per distinct piece.

A text is cut only where the tokenizer's own splitting rule ends a token
whatever stands around the cut, so the pieces' tokens in a row are the text's
tokens.  Most pieces are words that recur; each worker remembers theirs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from chatpulse.llm.words import hash_spans, text_buffers, word_bytes

MOST_REMEMBERED = 2_000_000
_letters = np.zeros(256, dtype=bool)
_letters[[*range(65, 91), *range(97, 123)]] = True
#: First bytes of characters that are certainly not white space: visible ASCII and accented Latin letters.
_visible = np.zeros(256, dtype=bool)
_visible[[*range(0x21, 0x7F), 0xC3]] = True
_stops = np.isin(np.arange(256), [ord(","), ord(".")])
_spaces = ~word_bytes([(0x20, 0x20), (0x09, 0x0D)])


def _shift(flags: np.ndarray, by: int) -> np.ndarray:
    """``flags`` as seen from ``by`` bytes earlier (negative: later); False beyond the ends."""
    out = np.zeros_like(flags)
    if by > 0:
        out[by:] = flags[:-by]
    else:
        out[:by] = flags[-by:]
    return out


def cuts_with_spaces(data: np.ndarray) -> np.ndarray:
    """Cuts for byte-level vocabularies, whose tokens hold the space before a word."""
    visible, feed = _visible[data], data == 10
    ascii_before = _shift(visible & (data < 0x7F), 1)
    cut = (data == 32) & _shift(visible, -1)
    cut |= _stops[data] & _shift(_letters[data], 1)
    cut |= feed & ascii_before
    cut |= visible & _shift(feed & ascii_before, 1)
    return cut


def cuts_without_spaces(data: np.ndarray) -> np.ndarray:
    """Cuts for vocabularies that drop white space."""
    space = _spaces[data]
    return (~space & _shift(space, 1)) | (_stops[data] & _shift(_letters[data], 1))


CUTS = {True: cuts_with_spaces, False: cuts_without_spaces}


class Tokenizing:
    """What workers need to encode: the tokenizer's definition and its cutting rule."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        tokenizer = Tokenizer.from_str(self.definition)
        self.vocabulary = tokenizer.get_vocab_size()
        self.keeps_spaces = len(tokenizer.encode("a  b", add_special_tokens=False).ids) > 2
        self.whole = whole_tokens(tokenizer)
        self.key = hash(self.definition)


def whole_tokens(tokenizer: Any) -> dict[str, int]:
    """The vocabulary strings that, encoded alone, are proven to give one token."""
    ids = range(tokenizer.get_vocab_size())
    strings = {tokenizer.id_to_token(i).removesuffix("</w>") for i in ids}
    strings |= set(tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False))
    tried = sorted(strings - {""})
    encoded = tokenizer.encode_batch_fast(tried, add_special_tokens=False)
    return {text: e.ids[0] for text, e in zip(tried, encoded) if len(e.ids) == 1}


_encoders: dict[int, PieceEncoder] = {}


def encoder_for(tokenizing: Tokenizing) -> PieceEncoder:
    """This worker's encoder, kept from task to task."""
    if tokenizing.key not in _encoders:
        _encoders.clear()
        _encoders[tokenizing.key] = PieceEncoder(tokenizing)
    return _encoders[tokenizing.key]


class PieceEncoder:
    """Token ids of pieces, remembered by hash.

    It starts out knowing the whole tokens, so only pieces that need merging
    are ever given to the tokenizer.
    """

    def __init__(self, tokenizing: Tokenizing):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizing.definition)
        self.cuts = CUTS[tokenizing.keeps_spaces]
        offsets, data = text_buffers(pa.array(list(tokenizing.whole), pa.string()))
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self.whole = hashes[order], np.fromiter(tokenizing.whole.values(), dtype=np.uint32)[order]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = self.whole
        self.starts, self.counts = np.arange(len(self.ids)), np.ones(len(self.ids), dtype=np.int64)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and remember them."""
        if len(self.hashes) + len(hashes) > MOST_REMEMBERED:
            self.forget()
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=int(counts.sum()))
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.hashes, self.ids = hashes[order], np.concatenate([self.ids, ids])

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The first piece of each text, with one more entry at the end, and each piece's row in memory."""
        offsets, data = text_buffers(texts)
        if not len(data):
            return np.zeros(len(offsets), dtype=np.int64), np.zeros(0, dtype=np.int64)
        cut = self.cuts(data)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        hashes, first, inverse = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        row = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[row] != hashes if len(self.hashes) else np.ones(len(hashes), dtype=bool)
        if new.any():
            if len(self.hashes) + new.sum() > MOST_REMEMBERED:
                self.forget()
                new[:] = True
            raw = data.tobytes()
            at = first[new]
            self.learn(hashes[new], [raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            row = np.searchsorted(self.hashes, hashes)
        return np.searchsorted(start, offsets), row[inverse]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Tokens per text."""
        first, row = self.pieces(texts)
        total = np.append(0, np.cumsum(self.counts[row]))
        return np.diff(total[first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text begins, with one more entry at the end."""
        first, row = self.pieces(texts)
        counts = self.counts[row]
        total = np.append(0, np.cumsum(counts))
        at = np.arange(total[-1]) - np.repeat(total[:-1], counts) + np.repeat(self.starts[row], counts)
        return self.ids[at], total[first]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizing(spark: SparkSession, tokenizing: Tokenizing) -> Callable[[], PieceEncoder]:
    """A function that gives a worker its encoder; the tokenizer travels as one broadcast."""
    shared = spark.sparkContext.broadcast(tokenizing)
    return lambda: encoder_for(shared.value)
