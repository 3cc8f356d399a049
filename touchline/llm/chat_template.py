"""A small template language for conversations, compiled to Python functions.

A template has text, ``{{ expression }}``, ``{% if %}``/``{% elif %}``/
``{% else %}``/``{% endif %}``, ``{% for x in list %}``/``{% endfor %}`` (with
``loop.first``, ``loop.last`` and ``loop.index``) and ``{% generation %}``/
``{% endgeneration %}`` around what a model should learn to write.  Expressions
have strings, whole numbers, names, ``a.key`` and ``a["key"]``, ``==``, ``!=``,
``+``, ``not``, ``and``, ``or`` and ``value | filter``.  A template reaches only
the values given to it and the listed filters: there is no attribute access, no
call and no import.

Compiling parses the template to a tree, computes what is constant, joins
neighbouring texts, and turns each node into a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_package


@dataclass
class Output:
    """Rendered text and the ranges of it that lie between generation markers."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


Node = tuple
Scope = dict[str, Any]

#: Strings that open, close or part turns in common chat formats.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_control = "|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS)
_ESCAPE = re.compile(_control)
_UNESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string.

    Control strings that have backslashes there already get one more, so
    ``unescape`` restores every text.
    """
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


FILTERS: dict[str, Callable[[Any], Any]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
_BINARY: dict[str, Callable[[Any, Any], Any]] = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b}

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<string>"[^"]*"|'[^']*')|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|.\[\]()]))""")


class TemplateError(ValueError):
    """The template does not follow the language."""


class _Expression:
    """Recursive descent over one expression; each method parses one level of precedence."""

    def __init__(self, source: str) -> None:
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            if not (found := _TOKEN.match(source, at)):
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))
        self.at = 0

    def take(self, *values: str) -> str | None:
        value = self.tokens[self.at][1]
        if self.tokens[self.at][0] in ("sign", "name") and value in values:
            self.at += 1
            return value
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} expected, found {self.tokens[self.at][1]!r}")

    def name(self) -> str:
        kind, value = self.tokens[self.at]
        if kind != "name":
            raise TemplateError(f"a name expected, found {value!r}")
        self.at += 1
        return value

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[self.at][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.added()
        while sign := self.take("==", "!="):
            node = ("binary", sign, node, self.added())
        return node

    def added(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = ("binary", "+", node, self.filtered())
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            name = self.name()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            node = ("filter", name, node)
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.either()
            self.need(")")
        else:
            kind, text = self.tokens[self.at]
            self.at += 1
            if kind == "string":
                node = ("constant", text[1:-1])
            elif kind == "number":
                node = ("constant", int(text))
            elif kind == "name":
                node = ("name", text)
            else:
                raise TemplateError(f"a value expected, found {text!r}")
        while sign := self.take(".", "["):
            node = ("item", node, ("constant", self.name()) if sign == "." else self.either())
            if sign == "[":
                self.need("]")
        return node


def parse(template: str) -> Node:
    """The template's syntax tree."""
    pieces = iter(_TAG.split(template))

    def block(*ends: str) -> tuple[Node, str]:
        nodes: list[Node] = []
        for piece in pieces:
            if piece.startswith("{{"):
                nodes.append(("print", _Expression(piece[2:-2]).whole()))
            elif piece.startswith("{%"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return ("block", nodes), f"{word} {rest}"
                nodes.append(statement(word, rest))
            elif piece:
                nodes.append(("text", piece))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return ("block", nodes), ""

    def statement(word: str, rest: str) -> Node:
        if word == "if":
            body, end = block("elif", "else", "endif")
            other: Node = ("block", [])
            if end.startswith("elif"):
                other = statement("if", end[5:])
            elif end.startswith("else"):
                other, _ = block("endif")
            return ("if", _Expression(rest).whole(), body, other)
        if word == "for":
            expression = _Expression(rest)
            name = expression.name()
            expression.need("in")
            values = expression.whole()
            return ("for", name, values, block("endfor")[0])
        if word == "generation":
            return ("generation", block("endgeneration")[0])
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


def fold(node: Node) -> Node:
    """Compute constant parts and join texts that always follow each other."""
    kind = node[0]
    if kind == "block":
        nodes: list[Node] = []
        for child in map(fold, node[1]):
            for part in child[1] if child[0] == "block" else [child]:
                if part[0] == "text" and nodes and nodes[-1][0] == "text":
                    nodes[-1] = ("text", nodes[-1][1] + part[1])
                else:
                    nodes.append(part)
        return ("block", nodes)
    node = tuple(fold(x) if isinstance(x, tuple) else x for x in node)
    constant = [x[1] for x in node[1:] if isinstance(x, tuple) and x[0] == "constant"]
    if kind == "print" and constant:
        return ("text", str(constant[0]))
    if kind == "if" and constant:
        return node[2] if constant[0] else node[3]
    if kind == "not" and constant or kind == "filter" and constant or kind in ("binary", "and", "or") and len(constant) == 2:
        return ("constant", compile_expression(node)({}))
    return node


def compile_expression(node: Node) -> Callable[[Scope], Any]:
    kind = node[0]
    if kind == "constant":
        return lambda scope, value=node[1]: value
    if kind == "name":
        return lambda scope, name=node[1]: scope.get(name, "")
    if kind == "filter":
        return lambda scope, run=FILTERS[node[1]], value=compile_expression(node[2]): run(value(scope))
    if kind == "not":
        return lambda scope, value=compile_expression(node[1]): not value(scope)
    left, right = (compile_expression(x) for x in node[-2:])
    if kind == "binary":
        return lambda scope, run=_BINARY[node[1]]: run(left(scope), right(scope))
    if kind == "and":
        return lambda scope: left(scope) and right(scope)
    if kind == "or":
        return lambda scope: left(scope) or right(scope)

    def item(scope: Scope) -> Any:
        value = left(scope)
        return value.get(right(scope), "") if isinstance(value, dict) else ""

    return item


def compile_node(node: Node) -> Callable[[Scope, Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda scope, out, text=node[1]: out.write(text)
    if kind == "print":
        return lambda scope, out, value=compile_expression(node[1]): out.write(str(value(scope)))
    if kind == "if":
        test, body, other = compile_expression(node[1]), compile_node(node[2]), compile_node(node[3])
        return lambda scope, out: (body if test(scope) else other)(scope, out)
    if kind == "generation":
        inner = compile_node(node[1])

        def marked(scope: Scope, out: Output) -> None:
            start = out.size
            inner(scope, out)
            out.spans.append((start, out.size))

        return marked
    if kind == "for":
        name, values, body = node[1], compile_expression(node[2]), compile_node(node[3])

        def repeat(scope: Scope, out: Output) -> None:
            items = values(scope)
            for i, item in enumerate(items):
                body(scope | {name: item, "loop": {"first": i == 0, "last": i == len(items) - 1, "index": i + 1}}, out)

        return repeat
    nodes = [compile_node(x) for x in node[1]]

    def run_all(scope: Scope, out: Output) -> None:
        for run in nodes:
            run(scope, out)

    return run_all


@lru_cache(maxsize=64)
def compile_template(template: str) -> Callable[[list[dict[str, str]]], Output]:
    """A function that renders a list of messages (``role``, ``text``)."""
    run = compile_node(fold(parse(template)))

    def render(messages: list[dict[str, str]]) -> Output:
        out = Output()
        run({"messages": messages}, out)
        return out

    return render


#: Marks each turn's role, text and end; the model learns the assistant's texts.
TURNS = """\
{% for m in messages %}<|turn|>{{ m.role | escape }}<|text|>\
{% if m.role == "assistant" %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}\
<|end|>
{% endfor %}"""


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation that ``TURNS`` has formatted."""
    turns = (x.removeprefix("<|turn|>").partition("<|text|>") for x in formatted.split("<|end|>\n")[:-1])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def format_conversations(rows: DataFrame, template: str = TURNS) -> DataFrame:
    """Render every conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``spans`` (code point ranges of
    ``formatted`` that a model should learn).  Turns come in the order of
    ``turn``; rows with equal ``turn`` in that of role and text, and repeated
    rows are repeated turns.  A null role or text is empty, and rows with a null
    conv_id form one conversation.  Other columns are not read.
    """
    ship_package(rows.sparkSession)
    compile_template(template)  # errors show here, not in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            outputs = [render(messages.as_py()) for messages in batch.column("messages")]
            spans = [[{"start": a, "end": b} for a, b in out.spans] for out in outputs]
            yield pa.record_batch(
                [
                    batch.column("conv_id"),
                    pa.array(["".join(out.parts) for out in outputs], pa.string()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["conv_id", "formatted", "spans"],
            )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("messages"))
    return grouped.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, formatted string, spans array<struct<start: long, end: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learnt text of formatted conversations, read from the formatted text alone.

    Returns conv_id, n_turns, ``turns`` (each role and text with a line break
    after it), ``learnt`` (all text in ``spans``) and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("formatted").to_pylist(), batch.column("spans").to_pylist()
            turns = [read_turns(text) for text in texts]
            yield pa.record_batch(
                [
                    batch.column("conv_id"),
                    pa.array([len(x) for x in turns], pa.int64()),
                    pa.array(["".join(f"{role}\n{text}\n" for role, text in x) for x in turns], pa.string()),
                    pa.array(["".join(unescape(text[s["start"] : s["end"]]) for s in own) for text, own in zip(texts, spans)], pa.string()),
                    pa.array([len(text) for text in texts], pa.int64()),
                ],
                names=["conv_id", "n_turns", "turns", "learnt", "formatted_chars"],
            )

    schema = f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns string, learnt string, formatted_chars long"
    return formatted.mapInArrow(run, schema)
