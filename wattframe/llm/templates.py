"""A small sandboxed template language for conversations.

Templates hold text, ``{{ expressions }}`` and the statements ``for``, ``if`` /
``elif`` / ``else`` and ``generation``, which marks text that a model should learn
to produce.  Expressions know names, keys of mappings, strings, whole numbers,
``==``, ``!=``, ``+``, ``and``, ``or``, ``not`` and the filters given to the compiler;
there are no calls and no attributes of Python objects.  A template is parsed into
a tree, constant parts are folded, and the tree becomes nested Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """The template cannot be compiled."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Key:
    of: Any
    key: Any


@dataclass(frozen=True)
class Apply:
    name: str
    args: tuple


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class For:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.\[\]()]))""")
_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}
_ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Recursive descent over one expression."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(next((kind, v) for kind, v in zip(("text", "number", "name", "sign"), m.groups()) if v is not None))
            at = m.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("name", "sign") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} is missing before {self.tokens[:1]}")

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def whole(self) -> Any:
        tree = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def binary(self, level: int) -> Any:
        signs = (("or",), ("and",), ("not",), ("==", "!="), ("+",))
        if level == len(signs):
            return self.postfix()
        if signs[level] == ("not",):
            return Apply("not", (self.binary(level),)) if self.take("not") else self.binary(level + 1)
        left = self.binary(level + 1)
        while sign := self.take(*signs[level]):
            left = Apply(sign, (left, self.binary(level + 1)))
        return left

    def postfix(self) -> Any:
        value = self.atom()
        while sign := self.take(".", "[", "|"):
            if sign == ".":
                value = Key(value, Const(self.name()))
            elif sign == "[":
                value = Key(value, self.binary(0))
                self.need("]")
            else:
                value = Apply("|" + self.name(), (value,))
        return value

    def atom(self) -> Any:
        if self.take("("):
            value = self.binary(0)
            self.need(")")
            return value
        if not self.tokens:
            raise TemplateError("an expression ends too early")
        kind, value = self.tokens.pop(0)
        if kind == "text":
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), value[1:-1], flags=re.DOTALL))
        if kind == "number":
            return Const(int(value))
        if kind == "name":
            return Const({"true": True, "false": False, "none": None}[value]) if value in ("true", "false", "none") else Name(value)
        raise TemplateError(f"unexpected {value!r}")


def parse(source: str) -> tuple:
    """The template's syntax tree: a tuple of statements."""
    parts: list[tuple[str, str]] = []
    at = 0
    for m in _TAGS.finditer(source):
        parts.append(("text", source[at:m.start()]))
        parts.append(("show", m[1]) if m[1] is not None else ("tag", m[2].strip()))
        at = m.end()
    parts.append(("text", source[at:]))

    def block(*ends: str) -> tuple[tuple, str]:
        body: list = []
        while parts:
            kind, content = parts.pop(0)
            if kind == "text":
                if content:
                    body.append(Show(Const(content)))
                continue
            if kind == "show":
                body.append(Show(_Expression(content).whole()))
                continue
            word, _, rest = content.partition(" ")
            if word in ends:
                return tuple(body), content
            if word == "for":
                words = _Expression(rest)
                name = words.name()
                words.need("in")
                over = words.whole()
                body.append(For(name, over, block("endfor")[0]))
            elif word == "if":
                body.append(branch(rest))
            elif word == "generation":
                body.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected statement {content!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(body), ""

    def branch(test: str) -> If:
        then, end = block("elif", "else", "endif")
        other: tuple = ()
        if end.startswith("elif"):
            other = (branch(end.partition(" ")[2]),)
        elif end == "else":
            other = block("endif")[0]
        return If(_Expression(test).whole(), then, other)

    return block()[0]


def fold(tree: Any, filters: Mapping[str, Callable]) -> Any:
    """The tree with constant expressions computed, known branches chosen and texts joined."""
    if isinstance(tree, tuple):
        out: list = []
        for node in (fold(x, filters) for x in tree):
            for part in node if isinstance(node, tuple) else (node,):
                if out and all(isinstance(x, Show) and isinstance(x.value, Const) for x in (out[-1], part)):
                    out[-1] = Show(Const(_text(out[-1].value.value) + _text(part.value.value)))
                else:
                    out.append(part)
        return tuple(out)
    if isinstance(tree, Apply):
        args = tuple(fold(a, filters) for a in tree.args)
        if all(isinstance(a, Const) for a in args):
            return Const(_function(tree.name, filters)(*(a.value for a in args)))
        return Apply(tree.name, args)
    if isinstance(tree, Key):
        return Key(fold(tree.of, filters), fold(tree.key, filters))
    if isinstance(tree, Show):
        return Show(fold(tree.value, filters))
    if isinstance(tree, For):
        return For(tree.name, fold(tree.over, filters), fold(tree.body, filters))
    if isinstance(tree, Generation):
        return Generation(fold(tree.body, filters))
    if isinstance(tree, If):
        test = fold(tree.test, filters)
        then, other = fold(tree.then, filters), fold(tree.other, filters)
        return (then if test.value else other) if isinstance(test, Const) else If(test, then, other)
    return tree


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _function(name: str, filters: Mapping[str, Callable]) -> Callable:
    if name.startswith("|"):
        if name[1:] not in filters:
            raise TemplateError(f"unknown filter {name[1:]!r}")
        return filters[name[1:]]
    return _OPERATORS[name]


def _value(tree: Any, filters: Mapping[str, Callable]) -> Callable[[dict], Any]:
    """A closure that computes an expression from the names in scope."""
    if isinstance(tree, Const):
        return lambda scope: tree.value
    if isinstance(tree, Name):
        return lambda scope: scope.get(tree.name)
    if isinstance(tree, Key):
        of, key = _value(tree.of, filters), _value(tree.key, filters)

        def look_up(scope: dict) -> Any:
            holder = of(scope)
            return holder.get(key(scope)) if isinstance(holder, dict) else None

        return look_up
    args = [_value(a, filters) for a in tree.args]
    if tree.name == "and":
        return lambda scope: args[0](scope) and args[1](scope)
    if tree.name == "or":
        return lambda scope: args[0](scope) or args[1](scope)
    function = _function(tree.name, filters)
    return lambda scope: function(*(a(scope) for a in args))


Pieces = Iterator[tuple[str, bool]]


def _writer(tree: Any, filters: Mapping[str, Callable], marked: bool) -> Callable[[dict], Pieces]:
    """A closure that yields a statement's text in pieces, each with whether it is generated."""
    if isinstance(tree, tuple):
        steps = [_writer(t, filters, marked) for t in tree]

        def in_turn(scope: dict) -> Pieces:
            for step in steps:
                yield from step(scope)

        return in_turn
    if isinstance(tree, Show):
        value = _value(tree.value, filters)

        def show(scope: dict) -> Pieces:
            yield _text(value(scope)), marked

        return show
    if isinstance(tree, Generation):
        return _writer(tree.body, filters, True)
    if isinstance(tree, If):
        test = _value(tree.test, filters)
        then, other = _writer(tree.then, filters, marked), _writer(tree.other, filters, marked)
        return lambda scope: then(scope) if test(scope) else other(scope)
    over, body = _value(tree.over, filters), _writer(tree.body, filters, marked)

    def repeat(scope: dict) -> Pieces:
        for i, item in enumerate(over(scope) or ()):
            yield from body({**scope, tree.name: item, "loop": {"index0": i, "index": i + 1, "first": i == 0}})

    return repeat


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., Pieces]:
    """Compile a template to a function of its names that yields ``(text, generated)`` pieces.

    What a ``for`` statement runs over may be any iterable; it is read as the text is made.
    """
    known = {"trim": lambda v: _text(v).strip(), "upper": lambda v: _text(v).upper(), **(filters or {})}
    write = _writer(fold(parse(source), known), known, False)
    return lambda **scope: write(scope)


def render(source: str, filters: Mapping[str, Callable] | None = None, **scope: Iterable) -> str:
    """The text that a template makes."""
    return "".join(text for text, _ in compile_template(source, filters)(**scope))
