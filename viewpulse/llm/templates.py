"""Compile chat templates to Python closures.

A template prints ``{{ expressions }}`` and holds ``{% for x in list %}``, ``{% if %}`` with
``elif`` and ``else``, and ``{% generation %}``, which marks what a model learns to write.
Expressions have names, fields (``turn.text``), strings, ``==``, ``!=``, ``+``, ``and``,
``or``, ``not``, parentheses and filters (``turn.text | escape``). Nothing else can be
reached from a template: fields are keys of dictionaries, and only given filters are called.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKENS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[+|().]))""")
ENDS = {"for": ("endfor",), "if": ("elif", "else", "endif"), "elif": ("elif", "else", "endif"), "else": ("endif",), "generation": ("endgeneration",)}


class TemplateError(ValueError):
    """The template has a fault, or asks for something that isn't there."""


class Node(NamedTuple):
    """A part of the syntax tree: its kind, and what it holds."""

    kind: str
    parts: tuple


def parse_expression(source: str) -> Node:
    tokens, at = [], 0
    while source[at:].strip():
        if not (m := TOKENS.match(source, at)):
            raise TemplateError(f"can't read {source[at:]!r}")
        tokens.append(("text", m[1][1:-1]) if m[1] else ("name", m[2]) if m[2] else ("sign", m[3]))
        at = m.end()
    tokens.append(("end", ""))

    def taken(*wanted: str) -> str | None:
        return tokens.pop(0)[1] if tokens[0][0] != "text" and tokens[0][1] in wanted else None

    def chain(below: Callable[[], Node], *signs: str) -> Node:
        node = below()
        while sign := taken(*signs):
            node = Node(sign, (node, below()))
        return node

    def either() -> Node:
        return chain(lambda: chain(negated, "and"), "or")

    def negated() -> Node:
        return Node("not", (negated(),)) if taken("not") else chain(lambda: chain(filtered, "+"), "==", "!=")

    def filtered() -> Node:
        node = single()
        while taken("|"):
            node = Node("filter", (tokens.pop(0)[1], node))
        return node

    def single() -> Node:
        if taken("("):
            node = either()
            if not taken(")"):
                raise TemplateError(f"a parenthesis stays open in {source!r}")
            return node
        kind, value = tokens.pop(0)
        if kind not in ("text", "name"):
            raise TemplateError(f"{value or 'the end'!r} is out of place in {source!r}")
        node = Node(kind, (value,))
        while kind == "name" and taken("."):
            node = Node("field", (node, tokens.pop(0)[1]))
        return node

    node = either()
    if tokens[0][0] != "end":
        raise TemplateError(f"{tokens[0][1]!r} is out of place in {source!r}")
    return node


def parse(source: str) -> Node:
    """The template's syntax tree."""
    pieces, at = [], 0
    for m in TAGS.finditer(source):
        pieces += [("text", source[at : m.start()]), ("print", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", source[at:]))

    def block(ends: tuple[str, ...]) -> tuple[Node, str]:
        nodes = []
        while pieces:
            kind, value = pieces.pop(0)
            word, _, rest = value.partition(" ")
            if kind == "text":
                nodes.append(Node("text", (value,)))
            elif kind == "print":
                nodes.append(parse_expression(value))
            elif word in ends:
                return Node("block", tuple(nodes)), value
            elif word == "if":
                nodes.append(branch(word, rest))
            elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
                nodes.append(Node("for", (m[1], parse_expression(m[2]), block(ENDS[word])[0])))
            elif word == "generation":
                nodes.append(Node("generation", (block(ENDS[word])[0],)))
            else:
                raise TemplateError(f"{value!r} is out of place")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return Node("block", tuple(nodes)), ""

    def branch(word: str, condition: str) -> Node:
        body, end = block(ENDS[word])
        word, _, rest = end.partition(" ")
        other = branch(word, rest) if word == "elif" else block(ENDS["else"])[0] if word == "else" else Node("text", ("",))
        return Node("if", (parse_expression(condition), body, other))

    return block(())[0]


def fold(node: Node, filters: dict[str, Callable[[str], str]]) -> Node:
    """The tree with everything worked out that no conversation changes."""
    parts = tuple(fold(part, filters) if isinstance(part, Node) else part for part in node.parts)
    fixed = [part.parts[0] for part in parts if isinstance(part, Node) and part.kind == "text"]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (inner for part in parts for inner in (part.parts if part.kind == "block" else (part,))):
            if part.kind == "text" and joined and joined[-1].kind == "text":
                part = Node("text", (joined.pop().parts[0] + part.parts[0],))
            if part != Node("text", ("",)):
                joined.append(part)
        return joined[0] if len(joined) == 1 else Node("block", tuple(joined)) if joined else Node("text", ("",))
    if node.kind == "+" and len(fixed) == 2:
        return Node("text", (fixed[0] + fixed[1],))
    if node.kind == "filter" and fixed and parts[0] in filters:
        return Node("text", (filters[parts[0]](fixed[0]),))
    if node.kind == "if" and parts[0].kind in ("text", "==", "!=") and all(p.kind == "text" for p in parts[0].parts if isinstance(p, Node)):
        return parts[1] if _value(parts[0], filters)({}) else parts[2]
    return Node(node.kind, parts)


def _value(node: Node, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], object]:
    """A closure that works out an expression from the names it is given."""
    kind, parts = node
    if kind == "text":
        return lambda names, text=parts[0]: text
    if kind == "name":
        return lambda names, name=parts[0]: _found(names, name)
    if kind == "field":
        holder = _value(parts[0], filters)
        return lambda names, name=parts[1]: _found(holder(names), name)
    if kind == "filter":
        if parts[0] not in filters:
            raise TemplateError(f"there is no filter {parts[0]!r}")
        change, inner = filters[parts[0]], _value(parts[1], filters)
        return lambda names: change(inner(names))
    a, *b = (_value(part, filters) for part in parts)
    if kind == "not":
        return lambda names: not a(names)
    b = b[0]
    return {
        "==": lambda names: a(names) == b(names),
        "!=": lambda names: a(names) != b(names),
        "+": lambda names: a(names) + b(names),
        "and": lambda names: a(names) and b(names),
        "or": lambda names: a(names) or b(names),
    }[kind]


def _found(names: object, name: str) -> object:
    if not isinstance(names, dict) or name not in names:
        raise TemplateError(f"there is no {name!r}")
    return names[name]


class Output:
    """Text as it is written, and which parts of it a model learns."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _writer(node: Node, filters: dict[str, Callable[[str], str]]) -> Callable[[dict, Output], None]:
    """A closure that writes a part of the template."""
    kind, parts = node
    if kind == "block":
        writers = [_writer(part, filters) for part in parts]

        def block(names: dict, out: Output) -> None:
            for write in writers:
                write(names, out)

        return block
    if kind == "for":
        name, items, body = parts[0], _value(parts[1], filters), _writer(parts[2], filters)

        def loop(names: dict, out: Output) -> None:
            for item in items(names):
                body({**names, name: item}, out)

        return loop
    if kind == "if":
        condition, body, other = _value(parts[0], filters), _writer(parts[1], filters), _writer(parts[2], filters)
        return lambda names, out: (body if condition(names) else other)(names, out)
    if kind == "generation":
        inner = _writer(parts[0], filters)

        def generation(names: dict, out: Output) -> None:
            start = out.size
            inner(names, out)
            out.learned.append((start, out.size))

        return generation
    value = _value(node, filters)
    return lambda names, out: out.write(str(value(names)))


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the text and the ``(start, end)`` characters inside generation markers."""
    write = _writer(fold(parse(source), filters), filters)

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.parts), out.learned

    return render
