"""Word-wise use of a public BPE tokenizer that never joins text across white space.

Such a tokenizer encodes a text as it encodes its words one by one, so words
seen before are looked up and only new ones reach the tokenizers library.
Only ASCII white space separates words here; any other stays within a word for
the library to treat.  Words that differ only in ASCII case or in closing
punctuation share the work on their letters.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmart.llm.text import WORD_KIND, Block, Tokens, find, prefix_hashes, span_hashes, tokens

VOCABULARY = "word_bpe_49k.json"
# Words that a Python worker remembers at most; beyond that it starts afresh.
REMEMBERED = 600_000
# Latin letters, then ASCII punctuation: the tokenizer always parts the two, and lower-cases the letters.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
WORD_END = "</w>"

# The same by bytes: letters and punctuation, and what may follow the lead byte of the letters beyond ASCII.
OTHER, LETTERS, MARKS, LEAD = range(4)
LATIN_KIND = np.array(
    [LEAD if b == 0xC3 else LETTERS if PLAIN_WORD.fullmatch(bytes([b])) else MARKS if PLAIN_WORD.fullmatch(bytes([97, b])) else OTHER
     for b in range(256)], np.uint8,
)
LATIN_TAIL = np.array([PLAIN_WORD.fullmatch(bytes([0xC3, b])) is not None for b in range(256)])


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Token ids of words as little-endian 32-bit bytes, remembered per worker."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        pieces = dict(map(reversed, self.tokenizer.get_vocab().items()))
        self.pieces = pa.array([pieces.get(i, "") for i in range(max(pieces) + 1)])
        self.closing = pc.ends_with(self.pieces, WORD_END).to_numpy(zero_copy_only=False)

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode the words not yet known."""
        fresh = set(words).difference(self.known)
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
            fresh = set(words)
        plain = [(w, m[1].lower(), m[2]) for w, m in zip(fresh, map(PLAIN_WORD.fullmatch, fresh), strict=True) if m]
        self.learn_letters(list({stem for _, stem, _ in plain}.difference(self.known)))
        self.learn_any(list((fresh.difference(w for w, _, _ in plain) | {t for _, _, t in plain}).difference(self.known)))
        known = self.known
        known.update([(w, known[stem] + known[tail]) for w, stem, tail in plain])

    def learn_letters(self, stems: list[bytes]) -> None:
        """Encode words of letters alone, many in one text: each ends with its only closing token."""
        for at in range(0, len(stems), 512):
            part = stems[at : at + 512]
            ids = self.tokenizer.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0].ids
            ids = np.array(ids, "<u4")
            ends, data = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist(), ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))

    def learn_any(self, words: list[bytes]) -> None:
        """Encode words one by one."""
        for at in range(0, len(words), 4096):
            part = words[at : at + 4096]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found, strict=True))

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Ids of a text given as its words."""
        try:
            found = b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(words)
            found = b"".join(map(self.known.__getitem__, words))
        return np.frombuffer(found, "<u4")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included.

        A tokenizer file without a decoder joins pieces by one space; any other
        is left to the library.
        """
        if self.tokenizer.decoder is None:
            pieces = self.pieces.take(ids.values)
            return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), " ")
        return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one range after another."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))


class BlockEncoder:
    """Encodes whole blocks of texts: words are looked up by their hashes, all at once.

    A word of letters with closing punctuation is looked up as two units, its
    lower-cased letters and its punctuation; any other word is one unit.  The
    bytes of every unit are compared with those behind its hash, so no chance
    collision can pass.
    """

    def __init__(self, words: WordEncoder):
        self.words = words
        self.forget()

    def forget(self) -> None:
        """Start afresh with no known unit."""
        # Sorted hashes, the number of the unit behind each, and (ids from, bytes from, ids, bytes) of each unit.
        self.keys, self.numbers, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, 4), np.int64)
        self.ids, self.letters = np.zeros(0, "<u4"), np.zeros(0, np.uint8)

    def learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray, plain: np.ndarray) -> None:
        """Add the units of ``data`` under their sorted hashes; ``plain`` ones consist of Latin letters."""
        ids, n_ids = [np.zeros(0, "<u4")], np.zeros(len(keys), np.int64)
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        letters = int(plain.sum())
        for at in range(0, letters, 512):
            # Many in one text, with a space after each: every one ends with its only closing token.
            part = order[at : min(at + 512, letters)]
            text = np.full(int(size[part].sum()) + len(part), 32, np.uint8)
            text[np.arange(len(text) - len(part)) + np.repeat(np.arange(len(part)), size[part])] = data[ranges(start[part], size[part])]
            found = self.words.tokenizer.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0].ids
            ids.append(np.array(found, "<u4"))
            n_ids[part] = np.diff(np.flatnonzero(self.words.closing[ids[-1]]), prepend=-1)
        for at in range(letters, len(order), 4096):
            part = order[at : at + 4096]
            texts = [data[a : a + n].tobytes().decode() for a, n in zip(start[part].tolist(), size[part].tolist(), strict=True)]
            found = [e.ids for e in self.words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids += [np.array(x, "<u4") for x in found]
            n_ids[part] = [len(x) for x in found]
        sizes = np.stack([n_ids[order], size[order]], axis=1)
        starts = np.cumsum(sizes, axis=0) - sizes + (len(self.ids), len(self.letters))
        numbers = np.empty(len(keys), np.int64)
        numbers[order] = np.arange(len(self.places), len(self.places) + len(keys))
        self.ids = np.concatenate([self.ids, *ids])
        self.letters = np.concatenate([self.letters, data[ranges(start[order], size[order])]])
        self.places = np.concatenate([self.places, np.hstack([starts, sizes])])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.numbers = np.insert(self.keys, at, keys), np.insert(self.numbers, at, numbers)

    def units(self, block: Block) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """The units of a block, whether each consists of Latin letters, and the bytes they stand for."""
        words = tokens(block, kinds=WORD_KIND)
        kind = LATIN_KIND[block.data]
        after = np.zeros(len(kind), np.uint8)
        after[1:] = kind[:-1]
        # A letter beyond ASCII is a lead byte and the byte after it.
        lead, tail = (kind == LEAD), after == LEAD
        kind[tail & LATIN_TAIL[block.data]] = LETTERS
        kind[np.flatnonzero(lead)[~LATIN_TAIL[np.r_[block.data, np.uint8(0)][np.flatnonzero(lead) + 1]]]] = OTHER
        kind[kind == LEAD] = LETTERS
        broken = np.zeros(len(kind) + 1, np.int64)
        np.cumsum((kind == OTHER) | ((kind == LETTERS) & (np.r_[np.uint8(0), kind[:-1]] == MARKS)), out=broken[1:])
        count = np.r_[0, np.cumsum(kind == LETTERS)]
        plain = (kind[words.start] == LETTERS) & (broken[words.end] == broken[words.start + 1])
        # Units start where words do, and where the punctuation of a plain word does.
        part = words.start + count[words.end] - count[words.start]
        split = part[plain & (part < words.end)]
        first, last = np.zeros(len(kind), bool), np.zeros(len(kind) + 1, bool)
        first[words.start] = first[split] = last[words.end] = last[split] = True
        start, end = np.flatnonzero(first), np.flatnonzero(last)
        inside = np.zeros(len(kind) + 1, np.int8)
        inside[words.start[plain]] += 1
        inside[words.end[plain]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        data = np.where(inside & (block.data >= 65) & (block.data <= 90), block.data | 32, block.data)
        letters = inside[start] & (kind[start] == LETTERS)
        found = Tokens(start, end, span_hashes(prefix_hashes(data), start, end), np.searchsorted(start, block.bounds))
        return found, letters, data

    def encode(self, block: Block, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each closed by ``end``, and where each text's ids stop."""
        if not len(block.data):
            texts = len(block.bounds) - 1
            return np.full(texts, end, "<u4"), np.arange(1, texts + 1)
        found, letters, data = self.units(block)
        size, at = found.end - found.start, find(self.keys, found.hash)
        fresh = np.flatnonzero(at == len(self.keys))
        number = np.r_[self.numbers, 0][at]
        if fresh.size:
            keys, first, same = np.unique(found.hash[fresh], return_index=True, return_inverse=True)
            if len(self.keys) and len(self.keys) + len(keys) > REMEMBERED:
                self.forget()
                return self.encode(block, end)
            first = fresh[first]
            self.learn(keys, data, found.start[first], size[first], letters[first])
            number[fresh] = self.numbers[np.searchsorted(self.keys, keys)][same]
        ids_at, letters_at, n_ids, n_letters = self.places[number].T
        if (size != n_letters).any() or (
            self.letters[ranges(letters_at, size)] != data[ranges(found.start, size)]
        ).any():
            return self.encode_words(block, end)
        text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(found.rows))
        bounds = np.r_[0, np.cumsum(n_ids)][found.rows[1:]] + np.arange(1, len(block.bounds))
        ids = np.full(int(bounds[-1]), end, "<u4")
        ids[np.arange(int(n_ids.sum())) + np.repeat(text, n_ids)] = self.ids[ranges(ids_at, n_ids)]
        return ids, bounds

    def encode_words(self, block: Block, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The same word by word, for a block in which two units share a hash."""
        data = block.data.tobytes()
        texts = [data[a:b].split() for a, b in zip(block.bounds, block.bounds[1:], strict=False)]
        ids = [np.append(self.words.encode(words), np.uint32(end)) for words in texts]
        return np.concatenate(ids), np.cumsum([len(x) for x in ids])


_block_encoders: dict[str, BlockEncoder] = {}


def block_encoder(path: str) -> BlockEncoder:
    """The worker's block encoder for a tokenizer file."""
    if path not in _block_encoders:
        _block_encoders[path] = BlockEncoder(encoder(path))
    return _block_encoders[path]
