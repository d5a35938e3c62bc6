"""Cases that once lost rows, stopped a job or showed the wrong text; all input is made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm import bpe, chunked_bpe, html_text, language, near_copies, quality, tool_calls
from fundlens.llm.samples import in_share

DOCS = "doc_id long, text string, lang string"


def test_a_share_far_below_a_millionth_still_finds_rows(spark):
    # A hash can't be searched for backwards, so the rule is checked on the hashes themselves.
    rows = spark.range(2_000_000).select("id", F.xxhash64("id").alias("h"))
    least = rows.agg(F.min("h")).first()[0]
    share = (least + 2**63 + 4096) / 2**64
    assert share < 2e-6
    assert rows.where(in_share(F.col("id"), share)).count() == 1
    assert rows.where(in_share(F.col("id"), 1.0)).count() == 2_000_000


def test_of_copies_one_row_stays_and_no_other_text_is_lost(spark):
    a = "the cat sat on the mat and looked at the birds in the tree"
    b = "winter came early this year and nobody had any wood left to burn"
    rows = [(1, a, "en"), (2, a, "en"), (2, b, "en"), (3, b, "en"), (3, b, "en"), (None, a, "en")]
    docs = spark.createDataFrame(rows, DOCS)
    assert Counter(r.text for r in near_copies.keep_first(docs).collect()) == {a: 1, b: 1}
    twice = spark.createDataFrame([(5, b, "en")] * 4 + [(None, None, None)] * 3, DOCS)
    assert Counter(r.text for r in near_copies.keep_first(twice).collect()) == {b: 1, None: 1}


@pytest.mark.parametrize("blanks", [" ", "\n", " \t\n", "　 "])
def test_long_runs_of_blanks_are_encoded(blanks):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = chunked_bpe.encoder(bpe.read_vocabulary(path)), Tokenizer.from_file(path)
    run = blanks * (1_000_000 // len(blanks))
    for text in (run, f"a{run}b", f"a {run}<|endoftext|>{run} b"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_with_any_letter_have_words():
    assert language.words_of("m²") and language.words_of("H₂O CO₂")
    assert not language.words_of("12² ___ ½")


def test_stop_words_are_only_asked_of_languages_that_have_a_list(spark):
    text = " ".join("kot siedzi cicho obok pieca kiedy pada deszcz".split()[k % 8] + str(k) for k in range(40))
    rows = spark.createDataFrame([(1, text, "pl"), (2, text, "en"), (3, text, None)], DOCS)
    assert {r.doc_id for r in quality.keep_good(rows).collect()} == {1, 3}
    assert {r.doc_id for r in quality.judge(rows).where("kept").collect()} == {1, 3}


def test_deep_pages_hide_what_is_hidden():
    page = "<div>" * 250 + "a<script>var x</script><p hidden>no<b>no</b></p>b<i>c</i>"
    assert html_text.visible_text(page) == "abc"


def test_cells_lists_and_details():
    page = (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>"
        "<ol><li value=5>x<li>y</ol><details><summary>More</summary>no<p>no</details>"
    )
    assert html_text.visible_text(page) == "a  b  c\n   d  e\nf     g\n\n5. x\n6. y\n\nMore"


def test_odd_arguments_and_results_without_a_call(spark):
    rows = [
        ("c", "1", "call", None, "t", '{"b":"\\ud800","a":1}'), ("c", "1", "result", None, None, "ok"),
        ("c", "2", "call", None, "t", '{"a":NaN}'), ("c", "3", "result", None, None, "lost"),
    ]
    records = spark.createDataFrame(rows, "conv_id string, id string, kind string, after string, tool string, body string")
    found = {r.id: r for r in tool_calls.link_calls(records, {"t": {"type": "object"}}).collect()}
    assert found["1"].arguments == '{"a":1,"b":"\\ud800"}' and found["1"].faults == []
    assert found["2"].arguments is None and found["2"].faults == ["$: not JSON"]
    assert found["3"].result == "lost" and found["3"].faults == ["$: result without a call"]
