"""Templates, escaping and read-back of conversations; all chat turns are made up."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from touchline.llm import chat_template as chat

PARTS = ["<", "|", "\\", "s>", "/", "[", "INST]", "<SYS>>", "</SYS>>", "a", "<|end|>\n"]


@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(control in chat.escape(text) for control in chat.CONTROL_STRINGS)


def test_language():
    messages = [{"role": "user", "text": " hi "}, {"role": "assistant", "text": "yes"}]

    def render(template):
        out = chat.compile_template(template)(messages)
        return "".join(out.parts), out.spans

    loop = "{% for m in messages %}{{ loop.index }}{{ m['text'] | trim }}{% if not loop.last %}, {% endif %}{% endfor %}"
    assert render(loop) == ("1hi, 2yes", [])
    assert render("{% if 'a' + 'b' == 'ab' and not '' %}x{% elif 1 %}y{% else %}z{% endif %}") == ("x", [])
    assert render("a{% generation %}bc{% endgeneration %}d") == ("abcd", [(1, 3)])
    assert render("{{ messages.__class__ }}") == ("", [])
    for wrong in ("{% for x in y %}", "{{ a | open }}", "{{ a b }}", "{% import os %}", "{{ ; }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(wrong)


def test_constants_are_folded():
    assert chat.fold(chat.parse("a{{ 'b' | upper }}{% if 1 == 1 %}c{% endif %}")) == ("block", [("text", "aBc")])


def test_conversations_read_back(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] ok"), (1, 1, "user", None), (1, 3, None, "<|end|>\n"), (2, 1, "assistant", "é"),
        (2, 1, "assistant", "é"), (None, 1, "user", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["turns"], r["learnt"]) for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert got == {
        1: (3, "user\n\nassistant\n</s>[INST] ok\n\n<|end|>\n\n", "</s>[INST] ok"),
        2: (2, "assistant\né\nassistant\né\n", "éé"),
        None: (1, "user\nx\n", ""),
    }
    assert chat.format_conversations(table.limit(0)).count() == 0
