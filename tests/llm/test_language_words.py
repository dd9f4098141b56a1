"""A word's chance equals the sum over all its segmentations, listed one by one."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import language_id as ids
from salesmart.llm.text import blocks, find, prefix_hashes, span_hashes


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    # A small vocabulary made up for the test; one piece is longer than most words.
    import base64

    pieces = [b"ab", b"abc", b" bca", b"abcabcabc", "é".encode(), b"aa", b"aaaa", b"x" * 40]
    path = tmp_path_factory.mktemp("vocabulary") / "pieces.txt"
    path.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    found = ids.public_pieces(str(path))
    assert found.longest == 40
    chances = np.random.default_rng(3).random((len(found.hashes) + 1, 2))
    chances[-1] = 0
    return ids.Languages(found, chances / chances.sum(axis=0), ["one", "two"])


def chance(piece: bytes, model) -> np.ndarray:
    sums = prefix_hashes(np.frombuffer(piece, np.uint8))
    return model.chances[find(model.pieces.hashes, span_hashes(sums, np.array([0]), np.array([len(piece)])))[0]]


def listed(word: bytes, model) -> np.ndarray:
    """The sum over every way to cut the word, found by trying each cut."""
    total = np.zeros(2)
    for cuts in range(1 << (len(word) - 1)):
        part, start = np.ones(2), 0
        for end in range(1, len(word) + 1):
            if end == len(word) or cuts >> (end - 1) & 1:
                part, start = part * chance(word[start:end], model), end
        total += part
    return total


def found_words(text: str, model) -> dict[bytes, np.ndarray]:
    (block,) = blocks(pa.array([text]))
    words = ids.letter_words(block)
    logs = ids.word_chances(words, model)
    return {block.data[s : s + n].tobytes(): logs[i] for i, (s, n) in enumerate(zip(words.start, words.size))}


def test_short_words_equal_listed_segmentations(model):
    found = found_words("abcabcabca aaaaa é zabé a", model)
    assert len(found) == 5
    for word, logs in found.items():
        assert np.allclose(logs, np.log(listed(word, model)))


def by_logarithms(data: bytes, model) -> list[float]:
    """The same recursion in logarithms, piece by piece."""
    reach = [[0.0, 0.0]]
    known: dict[bytes, np.ndarray] = {}
    for end in range(1, len(data) + 1):
        parts: list[list[float]] = [[], []]
        for start in range(max(0, end - model.pieces.longest), end):
            piece = data[start:end]
            if piece not in known:
                known[piece] = chance(piece, model)
            for i in range(2):
                if known[piece][i] > 0:
                    parts[i].append(reach[start][i] + math.log(known[piece][i]))
        reach.append([max(p) + math.log(sum(math.exp(x - max(p)) for x in p)) for p in parts])
    return reach[-1]


def test_long_words_are_summed_whole(model):
    words = ["x" * 33, "abc" * 11 + "x" * 90, "aab" * 3000, *("abca" * n for n in range(9, 90))]
    found = found_words(" ".join(words), model)
    assert len(found) == len(words)
    for word, logs in found.items():
        assert np.allclose(logs, by_logarithms(word, model))
