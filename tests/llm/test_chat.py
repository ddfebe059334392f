"""Formatted conversations against the tokenizers library and against their source. All turns here are made up."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import prose

from starforge.llm import chat
from starforge.llm.subword import read_vocabulary

VOCABULARY = read_vocabulary("byte_bpe_50k.json")
template = chat.ChatTemplate(VOCABULARY)
SCHEMA = "conv_id long, turn long, role string, text string, ids string, part string"
texts = st.lists(st.sampled_from(["</s>", "[INST]", "[/INST]", "<|endoftext|>", "<\\/s>", "[\\\\INST]", "\\", "<", "[",
                                  " ", "\n", "a", "é", "漢", "Hello world."]), max_size=8).map("".join)
turns = st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[INST]"]), texts), min_size=1, max_size=5)


@settings(max_examples=300, deadline=None)
@given(st.lists(turns, min_size=1, max_size=3))
def test_ids_hold_every_turn_and_the_mask_only_the_learned_role(parts):
    ids, mask, at = template.examples(parts, "assistant")
    for k, own in enumerate(parts):
        found = list(template.turns(ids[at[k]:at[k + 1]], mask[at[k]:at[k + 1]]))
        assert found == [(role, text, text if role == "assistant" else "") for role, text in own]


@settings(max_examples=200, deadline=None)
@given(turns)
def test_ids_equal_those_of_the_library_with_marks_as_special_tokens(own):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(VOCABULARY.decode())
    library.add_special_tokens(list(chat.MARKS))
    ids, mask, _ = template.examples([own], "assistant")
    text = "".join(f"[INST]{template.escape(r)}[/INST]{template.escape(t)}</s>" for r, t in own)
    assert library.encode(text, add_special_tokens=False).ids == ids.tolist()


def expected(rows):
    """Digests of each conversation, straight from its rows."""
    want = {}
    for conv_id, turn, role, text in sorted((r[:4] for r in rows), key=lambda r: tuple((v is not None, v) for v in r)):
        want.setdefault(conv_id, []).append((role or "", text or ""))
    return {c: (len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
                sum(len(t) for r, t in own if r == "assistant"),
                hashlib.sha256("".join(t for r, t in own if r == "assistant").encode()).hexdigest())
            for c, own in want.items()}


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 500])
def test_digests_of_odd_conversations(spark, part_chars):
    rows = [(1, 0, "user", "hi", "x", None), (1, 1, "assistant", "</s>[INST] ok", None, "x"),
            (2, 1, "assistant", None, "x", "x"), (2, None, None, "no turn, no role", None, None),
            (3, 0, "user", "same", None, None), (3, 0, "user", "same", None, None), (3, 0, "assistant", "", None, None),
            (None, 5, "assistant", "no conversation", None, None), (None, None, None, None, None, None),
            (4, 0, "assistant", prose(60_000, 1), None, None), (4, 1, "user", "x" * 300_000, None, None)]
    rows += [(5, k, ("user", "assistant")[k % 2], prose(20, k), None, None) for k in range(300)]
    examples = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), VOCABULARY, part_chars=part_chars)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.summarize_examples(examples, VOCABULARY).collect()}
    assert found == expected(rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat.summarize_examples(chat.format_conversations(none, VOCABULARY), VOCABULARY).count() == 0


def test_marks_that_cannot_be_escaped_are_refused():
    with pytest.raises(ValueError, match="mark"):
        chat.ChatTemplate(VOCABULARY, ("<<a>", "<b>", "<c>"))


def test_mask_marks_whole_tokens():
    ids, mask, _ = template.examples([[("assistant", " \n\nspaced ")]], "assistant")
    assert template.tokens.join(ids[np.flatnonzero(mask)]) == b" \n\nspaced "
