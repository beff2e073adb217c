"""Chat formatting and fill-in-middle: exact round trips and comparisons with plain Python."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiflow.llm.chat_format import INSTRUCTIONS, ChatTemplate, Markers, format_conversations, summarize_formatted
from epiflow.llm.middles import MATCHED_AT_ONCE, fill_in_middle, rearrange, restored, token_ends

# made-up turns for the tests, rich in control strings and pieces of them
PIECES = st.lists(st.sampled_from(["[INST]", " [/INST]", "</s>", "[", "<", "\\", "/s>", "INST]", "[ROLE] ", "[SAYS]", " ", "é", "\n", "ok"]),
                  max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["system", "user", "assistant"]), PIECES), PIECES), max_size=6))
def test_turns_are_read_back_from_the_text(turns):
    segments = [s for role, text in turns for s in INSTRUCTIONS.segments(role, text)]
    assert INSTRUCTIONS.read("".join(text for text, _ in segments)) == turns
    learned = [text for role, text in turns if role == "assistant"]
    assert [INSTRUCTIONS.unescape(text) for text, loss in segments if loss] == [t for t in learned if t]


def test_a_template_with_ambiguous_control_strings_is_refused():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": Markers("<<USER>>", "</s>")}, {}, ("[R]", "[S]", "[/R]"))


def test_odd_conversations(spark):
    # made-up turns: nulls, ties, a repeated row, unknown roles, turns out of order, and an extra column
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (1, 2, "assistant", "again"), (2, None, None, "lost"),
            (2, 0, "tool", "[ROLE] x"), (3, 0, "user", "same"), (3, 0, "user", "same"), (None, 1, "assistant", "b"),
            (None, 0, "user", "a"), (4, 0, "system", "only")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    got = format_conversations(turns)
    order = {(r.conv_id, r.position): r.in_order for r in got.collect()}
    assert order == {(1, 0): True, (1, 1): True, (1, 2): False, (2, 0): False, (2, 1): False, (3, 0): True, (3, 1): False,
                     (None, 0): True, (None, 1): True, (4, 0): True}
    summary = {r.conv_id: r for r in summarize_formatted(got).collect()}
    assert {k: r.n_turns for k, r in summary.items()} == {1: 3, 2: 2, 3: 2, None: 2, 4: 1}
    assert summary[1].loss_sha256 == hashlib.sha256(b"again").hexdigest() and summary[1].n_out_of_order == 1
    assert summary[2].turns_sha256 == hashlib.sha256(b"\nlost\ntool\n[ROLE] x\n").hexdigest()
    assert summarize_formatted(format_conversations(turns.limit(0))).count() == 0


def test_a_conversation_longer_than_a_batch(spark):
    turns = spark.range(25_000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
                                       F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.col("id").cast("string").alias("text"))
    got = summarize_formatted(format_conversations(turns)).collect()
    learned = "".join(str(i) for i in range(1, 25_000, 2))
    assert [(r.n_turns, r.loss_chars, r.n_out_of_order) for r in got] == [(25_000, len(learned), 0)]
    assert got[0].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def tokens(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text)


def test_middles_equal_cuts_between_tokens(spark, odd_documents):
    more = spark.range(300).select((F.col("id") + 100).alias("doc_id"), F.concat_ws(" ", F.lit("héllo, wörld\n"), "id", F.lit("<S")).alias("text"))
    marked = spark.createDataFrame([(900, "has <M> inside")], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(more).union(marked)
    got = fill_in_middle(documents).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert len(got) == documents.count() and {r.form for r in got} == {"plain", "psm", "spm"}
    for row in got:
        text = texts[row.doc_id]
        units, digest = tokens(text), hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        first, second = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
        assert row.restored == text and row.n == len(units)
        if not text or "<M>" in text or draws[2] % 100 >= 90:
            assert (row.form, row.output, row.prefix_chars, row.middle_chars) == ("plain", text, None, None)
            continue
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        assert row.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if draws[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert fill_in_middle(odd_documents.limit(0)).count() == 0


def test_very_long_texts_are_matched_in_stretches():
    text = "ab " * (MATCHED_AT_ONCE // 2) + "x" * (MATCHED_AT_ONCE + 5) + "12"
    ends = token_ends(text)
    assert np.array_equal(ends, np.cumsum([len(t) for t in tokens(text)]))
    assert rearrange(text, "1:0", percent=100, suffix_first=0)[0] == len(ends)
