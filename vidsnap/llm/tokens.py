"""Token ids of texts, for a byte-pair vocabulary whose words end in ``</w>``.

Tokens of such a vocabulary never span white space, so of some megabytes of text
each distinct piece between white space is encoded once.  Plain words, with or without
punctuation behind them, go through the faster encoder of ``tiktoken``, which
gets the same merges with one control byte standing for the end of a word.  All
other pieces go through the vocabulary's own tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .bytescan import ranges

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
END_MARK = "\x01"
#: Arrow splits at these, the tokenizer doesn't; the last starts a special token.
NOT_SPLIT = r"[\x1c-\x1f]|<\|"
TOGETHER = 8_000_000
#: ASCII punctuation but for the apostrophe.
MARKS = re.compile(r"[!-&(-/:-@\[-`{-~]+")
#: Latin letters that lower-case one by one and are already composed.
PLAIN = f"^[A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+(?:{MARKS.pattern})?$"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write every byte as one printable character:
    itself where it has one, else the next character from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class WordTokenizer:
    """Encodes texts to arrays of 16-bit ids."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte, ranks = _byte_of_character(), {}
        for token, number in vocabulary.items():
            text, end, _ = token.partition(WORD_END)
            if all(character in byte for character in text) and (text or end):
                ranks.setdefault(bytes(byte[character] for character in text) + END_MARK.encode() * bool(end), number)
        self.words = tiktoken.Encoding("words", pat_str=f" |[^ {END_MARK}]+{END_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.gap = ranks[b" "]

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u2").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, where each one's begin, and how many it has."""
        plain = pc.match_substring_regex(pieces, PLAIN)
        words = pc.utf8_lower(pieces.filter(plain))
        spelled = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), END_MARK + " ")[0].as_py()
        spelled += (END_MARK + " ") * bool(spelled)
        ids = self.words.encode_to_numpy(MARKS.sub(END_MARK + r"\g<0>", spelled)).astype("<u2")
        gaps = ids == self.gap
        others = self.encode_whole(pieces.filter(pc.invert(plain)).to_pylist())
        lengths = np.concatenate([np.diff(np.flatnonzero(gaps), prepend=-1) - 1, np.array([len(other) // 2 for other in others], np.int64)])
        ids = np.concatenate([ids[~gaps], np.frombuffer(b"".join(others), "<u2")])
        plain = plain.to_numpy(zero_copy_only=False)
        order = np.argsort(np.argsort(~plain, kind="stable"))  # plain pieces come first in ids
        return ids, (np.cumsum(lengths) - lengths)[order], lengths[order]

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text (null: none), about ``TOGETHER`` bytes of text at a time."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TOGETHER
        for first, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
            yield from self._encode_some(texts[first:end])

    def _encode_some(self, texts: pa.Array) -> Iterator[np.ndarray]:
        whole = pc.match_substring_regex(texts, NOT_SPLIT)
        split = pc.utf8_split_whitespace(pc.if_else(whole, "", texts))
        pieces = split.flatten().dictionary_encode()
        ids, starts, lengths = self._encode_pieces(pieces.dictionary)
        at = pieces.indices.to_numpy()
        ids = ids[ranges(starts[at], lengths[at])]
        ends = np.concatenate([[0], np.cumsum(lengths[at])])[np.cumsum(pc.list_value_length(split).to_numpy())]
        for i, ((start, end), unsplit) in enumerate(zip(pairwise([0, *ends.tolist()]), whole.to_pylist())):
            yield np.frombuffer(self.encode_whole([texts[i].as_py()])[0], "<u2") if unsplit else ids[start:end]


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> WordTokenizer:
    """The tokenizer of a folder of vocabulary files, loaded once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(os.path.join(folder, VOCABULARY))


def encoded(batches: Iterable[pa.RecordBatch], folder: str, end_id: int) -> Iterator[tuple[object, np.ndarray]]:
    """The ``doc_id`` and the ids, closed by ``end_id``, of each row."""
    encoder = tokenizer(folder)
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
            yield doc_id, np.append(ids, np.uint16(end_id))
