"""Word hashes are what their definition says, and take little memory beside the text."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelrank.llm import words


def test_hashes_follow_their_definition_at_every_place():
    data = np.random.default_rng(8).integers(33, 127, 3 * words.STEP).astype(np.uint8)
    starts = np.array([0, 1, words.STEP - 2, words.STEP, 2 * words.STEP + 5])
    ends = starts + np.array([1, 7, 5, 9, 20])
    sums = [sum(int(words._BYTES[x]) * pow(words._BASE, i, 1 << 64) for i, x in enumerate(data[a:b])) + b - a for a, b in zip(starts.tolist(), ends.tolist())]
    expected = words.mix(np.array([x % (1 << 64) for x in sums], np.uint64))
    assert words.span_hashes(data, words._BYTES, starts, ends).tolist() == expected.tolist()


def test_no_table_as_long_as_the_text_stays_in_memory():
    text = pa.array(["some words " * 90] * 2000)
    tracemalloc.start()
    found = words.find_words(text)
    held = tracemalloc.get_traced_memory()[0] - sum(x.nbytes for x in (found.starts, found.ends, found.hashes, found.first))
    tracemalloc.stop()
    assert held < 2 << 20
