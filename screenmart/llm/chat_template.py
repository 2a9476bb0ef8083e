"""A small, sandboxed template language for chat formats, compiled to Python closures.

``{{ expression }}`` prints a value, ``{% for x in list %}``, ``{% if %}`` with
``elif`` and ``else``, and ``{% generation %}``, which marks the text a model is
trained to write, close with ``endfor``, ``endif`` and ``endgeneration``.
Expressions hold names, fields (``turn.text``), quoted strings, ``==``, ``!=``,
``not``, ``and``, ``or``, ``+`` and ``| escape``.  A template reaches nothing but
the values it is given: fields are looked up in mappings only, and there are no
calls and no assignments.

The text is parsed to a syntax tree of tuples, constant parts are folded, and
each node becomes a closure that appends to the output.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKENS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[.|+()]))""")
CLOSERS = {"for": "endfor", "if": "endif", "generation": "endgeneration"}


class TemplateError(ValueError):
    """The template does not follow the language, or reads a value that is not there."""


@dataclass
class Output:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    marked: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Expression:
    """Recursive-descent parser of one expression: or, and, not, comparison, +, filter, field."""

    def __init__(self, text: str) -> None:
        self.tokens, at, text = [], 0, text.rstrip()
        while at < len(text):
            match = TOKENS.match(text, at)
            if not match:
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.tokens.append(next(t for t in match.groups() if t))
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0] in wanted:
            return self.tokens.pop(0)
        return None

    def parse(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = fold(("or", tree, self.both()))
        return tree

    def both(self) -> tuple:
        tree = self.negation()
        while self.take("and"):
            tree = fold(("and", tree, self.negation()))
        return tree

    def negation(self) -> tuple:
        return fold(("not", self.negation())) if self.take("not") else self.comparison()

    def comparison(self) -> tuple:
        tree = self.sum()
        while sign := self.take("==", "!="):
            tree = fold((sign, tree, self.sum()))
        return tree

    def sum(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = fold(("+", tree, self.filtered()))
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while self.take("|"):
            if not self.take("escape"):
                raise TemplateError("the only filter is escape")
            tree = ("escape", tree)
        return tree

    def value(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return tree
        token = self.tokens.pop(0) if self.tokens else ""
        if token[:1] in ("'", '"'):
            return ("constant", token[1:-1])
        if not token.isidentifier():
            raise TemplateError(f"a value is missing before {token!r}")
        tree = ("name", token)
        while self.take("."):
            tree = ("field", tree, self.tokens.pop(0) if self.tokens else "")
        return tree


OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def fold(tree: tuple) -> tuple:
    """An operation on constants as the constant it gives."""
    kind, *args = tree
    if all(a[0] == "constant" for a in args):
        return ("constant", OPERATIONS[kind](*(a[1] for a in args)))
    return tree


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: a list of text, print, for, if and generation nodes."""
    pieces, at = [], 0
    for match in PARTS.finditer(template):
        pieces.append(("text", template[at : match.start()]))
        pieces.append(("print", match[1]) if match[1] is not None else ("tag", match[2].strip()))
        at = match.end()
    pieces.append(("text", template[at:]))
    return block(iter(pieces), ())[0]


def block(pieces, until: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Nodes up to one of the tags ``until``, and that tag."""
    nodes: list[tuple] = []
    for kind, text in pieces:
        word, _, rest = text.strip().partition(" ") if kind == "tag" else ("", "", "")
        if kind == "text":
            add_text(nodes, text)
        elif kind == "print":
            tree = Expression(text).parse()
            if tree[0] == "constant":
                add_text(nodes, str(tree[1]))
            else:
                nodes.append(("print", tree))
        elif word in until:
            return nodes, text.strip()
        elif word == "for":
            name, joined, listed = rest.partition(" in ")
            if not joined or not name.strip().isidentifier():
                raise TemplateError(f"cannot read {text!r}")
            body, _ = block(pieces, ("endfor",))
            nodes.append(("for", name.strip(), Expression(listed).parse(), body))
        elif word == "if":
            for node in branches(pieces, rest):
                add_text(nodes, node[1]) if node[0] == "text" else nodes.append(node)
        elif word == "generation":
            body, _ = block(pieces, ("endgeneration",))
            nodes.append(("generation", body))
        else:
            raise TemplateError(f"unknown or misplaced tag {text!r}")
    if until:
        raise TemplateError(f"{until[-1]} is missing")
    return nodes, ""


def branches(pieces, condition: str) -> list[tuple]:
    """An if with its alternatives; a constant condition leaves only the branch it selects."""
    test = Expression(condition).parse()
    body, closer = block(pieces, ("elif", "else", "endif"))
    other: list[tuple] = []
    if closer.startswith("elif"):
        other = branches(pieces, closer[4:])
    elif closer == "else":
        other, _ = block(pieces, ("endif",))
    if test[0] == "constant":
        return body if test[1] else other
    return [("if", test, body, other)]


def add_text(nodes: list[tuple], text: str) -> None:
    """Text joined to the text node before it."""
    if text and nodes and nodes[-1][0] == "text":
        nodes[-1] = ("text", nodes[-1][1] + text)
    elif text:
        nodes.append(("text", text))


def evaluator(tree: tuple, escape: Callable[[str], str]) -> Callable[[dict], object]:
    kind, *args = tree
    if kind == "constant":
        return lambda scope: args[0]
    if kind == "name":
        return lambda scope: look_up(scope, args[0])
    of = [evaluator(a, escape) if isinstance(a, tuple) else a for a in args]
    if kind == "field":
        return lambda scope: look_up(of[0](scope), args[1])
    if kind == "escape":
        return lambda scope: escape(str(of[0](scope)))
    if kind == "and":
        return lambda scope: of[0](scope) and of[1](scope)
    if kind == "or":
        return lambda scope: of[0](scope) or of[1](scope)
    operation = OPERATIONS[kind]
    return lambda scope: operation(*(f(scope) for f in of))


def look_up(values: object, name: str) -> object:
    if not isinstance(values, dict) or name not in values:
        raise TemplateError(f"there is no {name!r}")
    return values[name]


def renderer(nodes: list[tuple], escape: Callable[[str], str]) -> Callable[[dict, Output], None]:
    steps = [step(node, escape) for node in nodes]

    def run(scope: dict, out: Output) -> None:
        for one in steps:
            one(scope, out)

    return run


def step(node: tuple, escape: Callable[[str], str]) -> Callable[[dict, Output], None]:
    kind, *args = node
    if kind == "text":
        return lambda scope, out: out.write(args[0])
    if kind == "print":
        value = evaluator(args[0], escape)
        return lambda scope, out: out.write(str(value(scope)))
    if kind == "if":
        test, yes, no = evaluator(args[0], escape), renderer(args[1], escape), renderer(args[2], escape)
        return lambda scope, out: (yes if test(scope) else no)(scope, out)
    if kind == "for":
        name, listed, body = args[0], evaluator(args[1], escape), renderer(args[2], escape)

        def loop(scope: dict, out: Output) -> None:
            for item in listed(scope):
                body({**scope, name: item}, out)

        return loop
    body = renderer(args[0], escape)

    def mark(scope: dict, out: Output) -> None:
        start = out.length
        body(scope, out)
        out.marked.append((start, out.length))

    return mark


def compile_template(template: str, escape: Callable[[str], str]) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from a template's values to the formatted text and its generation spans."""
    run = renderer(parse(template), escape)

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(values, out)
        return "".join(out.parts), out.marked

    return render
