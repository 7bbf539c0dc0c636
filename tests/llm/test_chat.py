"""Chat formatting: exact round trips, masks and escaped control strings."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from sensorframe.llm.bpe import BytePairCodec, read_ranks
from sensorframe.llm.chat import CONTROL, ChatCodec, escape, format_conversations, unescape

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
COLUMNS = "conv_id long, turn int, role string, text string, source string"

# Made-up texts that quote control strings, whole, escaped and broken.
quoting = st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "<\\", "[\\", " ", "é", "s>", "INST]", "/s>"])).map("".join)


@pytest.fixture(scope="module")
def chat():
    return ChatCodec(BytePairCodec(read_ranks(RANK_FILE)))


@settings(max_examples=2_000, deadline=None)
@given(quoting)
def test_escaping_is_reversible(text):
    safe = escape(text)
    assert not any(mark in safe for mark in CONTROL)
    assert unescape(safe) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", None]), st.none() | quoting)))
def test_turns_are_read_back(chat, turns):
    ids, loss, size = chat.assemble(turns, ["assistant"])
    assert size == len(chat.render(ids))
    read = list(chat.read(ids, loss))
    assert [(role, text) for role, text, _ in read] == [(role or "", text or "") for role, text in turns]
    assert [learned for *_, learned in read] == [text or "" if role == "assistant" else "" for role, text in turns]
    assert len(loss) == len(ids) and not loss[ids >= chat.first].any()


def test_formats_made_up_conversations(spark, chat):
    rows = [(1, 1, "assistant", "Yes </s>", "x"), (1, 0, "user", "Well?", "x"), (1, None, "system", None, "x"),
            (2, 5_000, "assistant", "b", "x"), (2, 3, "tool", "a", "x"), (2, 3, "tool", "a", "x")]
    blocks = format_conversations(spark.createDataFrame(rows, COLUMNS), RANK_FILE).orderBy("conv_id", "block").collect()
    assert [(b.conv_id, b.block) for b in blocks] == [(1, None), (1, 0), (2, 0), (2, 1)]
    texts = [chat.render(np.array(b.ids)) for b in blocks]
    assert texts == ["<<SYS>><</SYS>>", "[INST]Well?[/INST]<s>Yes <\\/s></s>", "[ROLE]tool[TEXT]a[/ROLE]" * 2, "<s>b</s>"]
    assert [b.n_chars for b in blocks] == [len(t) for t in texts]
    assert chat.text_of(np.array(blocks[1].ids)[np.array(blocks[1].loss)]) == "Yes <\\/s>"


def test_empty_table_gives_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], COLUMNS), RANK_FILE).count() == 0
