import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.words import NOT_WHITE, WORDLIKE, find_words, hash_spans, number_values, steps, text_buffer

texts = st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t.Z漢", max_size=12)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(texts)
def test_words_match_the_regular_expressions(rows):
    buffer, offsets = text_buffer(pa.array(rows, pa.string()))
    for member, pattern in ((NOT_WHITE, r"[^\x20\x09-\x0D]+"), (WORDLIKE, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
        starts, ends, firsts = find_words(buffer, offsets, member)
        words = [buffer[a:b].tobytes().decode() for a, b in zip(starts, ends)]
        found = [words[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        assert found == [re.findall(pattern, t or "") for t in rows]
        hashes = hash_spans(buffer, starts, ends)
        assert len(set(hashes.tolist())) == len(set(words))


def test_slices_of_arrow_arrays_keep_their_own_texts():
    buffer, offsets = text_buffer(pa.array(["zero", "one", None, "three"]).slice(1))
    assert buffer.tobytes() == b"onethree" and offsets.tolist() == [0, 3, 3, 8]


def test_steps_cover_all_texts_and_leave_long_ones_alone():
    offsets = np.array([0, 5, 5, 100, 101, 109])
    assert list(steps(offsets, 10)) == [(0, 2), (2, 3), (3, 5)]


def test_numbered_values_spell_out_the_input():
    values = np.array([7, 2**64 - 1, 7, 0, 2**64 - 1], np.uint64)
    distinct, numbers = number_values(values)
    assert distinct.tolist() == [7, 2**64 - 1, 0] and numbers.tolist() == [0, 1, 0, 2, 1]
    assert [len(x) for x in number_values(values[:0])] == [0, 0]
