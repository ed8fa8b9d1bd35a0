"""Formatting conversations by templates that are compiled to Python closures.

A template is text with `{{ expression }}` and the statements `{% for x in list %}`,
`{% if %}`, `{% elif %}`, `{% else %}`, `{% set name = value %}` and `{% generation %}`,
each block closed by its `{% end... %}`. Expressions have literals, names, `.field`,
`[index]`, `|filter`, `~` to join texts, `==`, `!=`, `in`, `not`, `and` and `or`. They can
reach nothing but the given values and the filters listed here. What a generation block
renders is marked as text that a model learns to produce.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")

#: Each turn between its own markers; what an assistant says is to be learned.
TURNS = (
    "{% for turn in messages %}<s>{{ turn.role | escape }}[INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}"
)

_TO_ESCAPE = re.compile("|".join(map(re.escape, ("\\", *CONTROL))))


def escaped(text: str) -> str:
    """`text` without any control string: each has a backslash after its first character, and backslashes are doubled."""
    return _TO_ESCAPE.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)


FILTERS: Mapping[str, Callable[[Any], Any]] = {
    "escape": escaped,
    "length": len,
    "lower": str.lower,
    "trim": str.strip,
    "upper": str.upper,
}


@dataclass
class Output:
    """Rendered text, and the spans of it that generation blocks made."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class TemplateError(ValueError):
    """A template that cannot be compiled, or that asks for a value that is not there."""


Value = Callable[[dict[str, Any]], Any]
Step = Callable[[dict[str, Any], Output], None]


@dataclass(frozen=True)
class Node:
    """An expression: a constant, or an operation on other expressions."""

    kind: str
    parts: tuple[Node, ...] = ()
    value: Any = None


_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(\d+)|('[^']*'|"[^"]*")|([A-Za-z_]\w*)|(==|!=|[.|~()\[\]]))""")
_OPERATIONS: Mapping[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "in": lambda a, b: a in b,
    "~": lambda a, b: f"{a}{b}",
    "not": lambda a: not a,
}


def _item(holder: Any, key: Any) -> Any:
    if isinstance(holder, dict | list | tuple | str):
        try:
            return holder[key]
        except (KeyError, IndexError, TypeError):
            raise TemplateError(f"no {key!r} in the value") from None
    raise TemplateError(f"{type(holder).__name__} has no fields")


class _Expression:
    """A recursive-descent parser for one expression."""

    _LITERALS: Mapping[str, Any] = {"true": True, "false": False, "none": None}

    def __init__(self, text: str):
        self.tokens, at, text = [], 0, text.strip()
        while at < len(text):
            found = _TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.tokens.append(found)
            at = found.end()
        self.at = 0

    def _next_is(self, *words: str) -> str | None:
        if self.at < len(self.tokens) and (word := self.tokens[self.at][0].strip()) in words:
            self.at += 1
            return word
        return None

    def whole(self) -> Node:
        node = self._either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][0].strip()!r}")
        return node

    def _either(self) -> Node:
        node = self._both()
        while self._next_is("or"):
            node = folded(Node("or", (node, self._both())))
        return node

    def _both(self) -> Node:
        node = self._negated()
        while self._next_is("and"):
            node = folded(Node("and", (node, self._negated())))
        return node

    def _negated(self) -> Node:
        return folded(Node("not", (self._negated(),))) if self._next_is("not") else self._compared()

    def _compared(self) -> Node:
        node = self._text()
        while sign := self._next_is("==", "!=", "in"):
            node = folded(Node(sign, (node, self._text())))
        return node

    def _text(self) -> Node:
        node = self._field()
        while self._next_is("~"):
            node = folded(Node("~", (node, self._field())))
        return node

    def _field(self) -> Node:
        node = self._single()
        while sign := self._next_is(".", "[", "|"):
            if sign == "[":
                node = folded(Node("item", (node, self._either())))
                self._expect("]")
                continue
            name = self._name()
            if sign == ".":
                node = folded(Node("item", (node, Node("constant", value=name))))
            elif name in FILTERS:
                node = folded(Node("filter", (node,), name))
            else:
                raise TemplateError(f"no filter {name!r}")
        return node

    def _single(self) -> Node:
        if self._next_is("("):
            node = self._either()
            self._expect(")")
            return node
        if self.at >= len(self.tokens):
            raise TemplateError("an expression ends early")
        number, text, name, _ = self.tokens[self.at].groups()
        self.at += 1
        if number:
            return Node("constant", value=int(number))
        if text:
            return Node("constant", value=text[1:-1])
        if name:
            return Node("constant", value=self._LITERALS[name]) if name in self._LITERALS else Node("name", value=name)
        raise TemplateError("a value is missing")

    def _name(self) -> str:
        name = self.tokens[self.at][3] if self.at < len(self.tokens) else None
        if not name:
            raise TemplateError("a name is missing")
        self.at += 1
        return name

    def _expect(self, sign: str) -> None:
        if not self._next_is(sign):
            raise TemplateError(f"{sign!r} is missing")


def folded(node: Node) -> Node:
    """The node's value as a constant if all its parts are constants."""
    if all(part.kind == "constant" for part in node.parts):
        return Node("constant", value=evaluator(node)({}))
    return node


def evaluator(node: Node) -> Value:
    """A closure that computes the expression from the values by name."""
    if node.kind == "constant":
        return lambda values, own=node.value: own
    if node.kind == "name":

        def named(values: dict[str, Any], name: str = node.value) -> Any:
            if name not in values:
                raise TemplateError(f"no value {name!r}")
            return values[name]

        return named
    first, *rest = map(evaluator, node.parts)
    if node.kind == "filter":
        return lambda values, use=FILTERS[node.value]: use(first(values))
    if not rest:
        return lambda values, use=_OPERATIONS[node.kind]: use(first(values))
    (second,) = rest
    if node.kind == "or":
        return lambda values: first(values) or second(values)
    if node.kind == "and":
        return lambda values: first(values) and second(values)
    use = _item if node.kind == "item" else _OPERATIONS[node.kind]
    return lambda values: use(first(values), second(values))


class Template:
    """A compiled template; `render` gives the text and its generated spans."""

    def __init__(self, source: str):
        self._pieces: list[tuple[str, str]] = []
        at = 0
        for tag in _TAG.finditer(source):
            self._pieces += [("text", source[at : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("statement", tag[2].strip())]
            at = tag.end()
        self._pieces = [piece for piece in [*self._pieces, ("text", source[at:])] if piece != ("text", "")][::-1]
        self._run, end = self._block()
        if end:
            raise TemplateError(f"unexpected {end!r}")

    def render(self, **values: Any) -> Output:
        out = Output()
        self._run(values, out)
        return out

    def _block(self, *ends: str) -> tuple[Step, str]:
        """The steps up to a statement that begins with one of `ends`, and that statement."""
        steps: list[Step] = []
        while self._pieces:
            kind, text = self._pieces.pop()
            if kind == "statement":
                word = text.split(None, 1)[0] if text else ""
                if word in ends:
                    return _in_order(steps), text
                steps.append(self._statement(word, text[len(word) :].strip()))
                continue
            node = Node("constant", value=text) if kind == "text" else _Expression(text).whole()
            steps.append(_written(node))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return _in_order(steps), ""

    def _statement(self, word: str, rest: str) -> Step:
        if word == "for":
            name, _, items = rest.partition(" in ")
            return self._loop(name.strip(), evaluator(_Expression(items).whole()))
        if word == "if":
            return self._choice(rest)
        if word == "set":
            name, _, value = rest.partition("=")
            own = evaluator(_Expression(value).whole())
            return lambda values, out, name=name.strip(): values.__setitem__(name, own(values))
        if word == "generation":
            inner, _ = self._block("endgeneration")

            def marked(values: dict[str, Any], out: Output) -> None:
                start = out.length
                inner(values, out)
                out.generated.append((start, out.length))

            return marked
        raise TemplateError(f"no statement {word!r}")

    def _loop(self, name: str, items: Value) -> Step:
        inner, _ = self._block("endfor")

        def loop(values: dict[str, Any], out: Output) -> None:
            for item in items(values):
                inner({**values, name: item}, out)

        return loop

    def _choice(self, condition: str) -> Step:
        test = evaluator(_Expression(condition).whole())
        chosen, end = self._block("elif", "else", "endif")
        other: Step = _in_order([])
        if end.startswith("elif"):
            other = self._choice(end[4:])
        elif end == "else":
            other, _ = self._block("endif")
        return lambda values, out: chosen(values, out) if test(values) else other(values, out)


def _written(node: Node) -> Step:
    if node.kind == "constant":
        return lambda values, out, text=str(node.value): out.add(text)
    value = evaluator(node)
    return lambda values, out: out.add(str(value(values)))


def _in_order(steps: list[Step]) -> Step:
    def run(values: dict[str, Any], out: Output) -> None:
        for step in steps:
            step(values, out)

    return run


def formatted_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """conv_id, formatted and generated (spans of characters to learn) for each conversation of `turns`.

    `turns` has conv_id, turn, role and text; the template gets them as `messages`, in
    the order of turn, then role and text, a null turn first. A null role or text is
    empty. Repeated rows are turns of their own. Rows without conv_id are one
    conversation. An empty table gives no rows, and other columns are ignored.
    """
    Template(template)  # a faulty template fails here and not in a task
    own = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("messages"))

    def render(batches):
        compiled = Template(template)
        for batch in batches:
            found = [compiled.render(messages=messages) for messages in batch.column(1).to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in out.generated] for out in found], _SPANS)
            texts = pa.array(["".join(out.parts) for out in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, spans], names=["conv_id", "formatted", "generated"])

    return whole.mapInArrow(render, "conv_id long, formatted string, generated array<struct<start: int, end: int>>")


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def unescaped(text: Column) -> Column:
    """What was given to the `escape` filter."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def read_turns(formatted: Column) -> Column:
    """The turns, as array<struct<role, text>>, in a text that the TURNS template made."""
    turn = F.lit(r"(?s)<s>(.*?)\[INST\](.*?)\[/INST\]</s>")
    roles, texts = (F.transform(F.regexp_extract_all(formatted, turn, F.lit(group)), unescaped) for group in (1, 2))
    return F.arrays_zip(roles.alias("role"), texts.alias("text"))


def generated_text(formatted: Column, generated: Column) -> Column:
    """The text to learn, unescaped, with nothing between its parts."""
    part = F.transform(generated, lambda span: unescaped(F.substring(formatted, span["start"] + 1, span["end"] - span["start"])))
    return F.array_join(part, "")
