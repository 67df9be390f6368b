"""Chat templates, compiled to Python closures.

A template is text with tags:

* ``{{ value }}`` writes a value;
* ``{% for turn in turns %} ... {% endfor %}`` repeats its body;
* ``{% if value %} ... {% elif value %} ... {% else %} ... {% endif %}`` chooses;
* ``{% generation %} ... {% endgeneration %}`` marks what a model is to learn.

Values are quoted strings, whole numbers, ``true``, ``false``, ``none``, names and their fields
(``turn.role``), joined by ``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` and parentheses, and
changed by filters (``turn.text | escape``). There are no calls and no attributes: a template
reads the given values and nothing else, so templates from elsewhere are safe to run.

Compiling parses the template into a tree, works out all that does not depend on the values,
joins neighbouring text, drops branches that cannot be taken, and turns each node into a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
SYMBOL = re.compile(r"""\s*(?:'(?P<single>[^']*)'|"(?P<double>[^"]*)"|(?P<number>\d+)|(?P<name>[^\W\d]\w*)|(?P<mark>==|!=|[|.()+]))""")
#: Marks that begin with these two characters steer the model, so texts must not hold them.
CONTROL = re.compile(r"<(!*)\|")
ESCAPED = re.compile(r"<!(!*)\|")


class TemplateError(ValueError):
    """The template is malformed or names what it may not read."""


def escape(text: str) -> str:
    """``text`` without the beginning of any control mark: ``<|`` becomes ``<!|``, ``<!|`` becomes ``<!!|``."""
    return CONTROL.sub(r"<!\1|", text)


def unescape(text: str) -> str:
    """Reverses ``escape``."""
    return ESCAPED.sub(r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str
    fields: tuple[str, ...] = ()


@dataclass(frozen=True)
class Apply:
    """An operator or filter over values."""

    name: str
    values: tuple


@dataclass(frozen=True)
class Write:
    value: Any


@dataclass(frozen=True)
class Choose:
    value: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Repeat:
    name: str
    value: Any
    body: tuple


@dataclass(frozen=True)
class Learn:
    body: tuple


OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "not": lambda a: not a,
    **{f"|{name}": use for name, use in FILTERS.items()},
}


class Values:
    """Reads the value inside a tag. ``known`` holds the names that it may use."""

    def __init__(self, source: str, known: frozenset[str]) -> None:
        self.known, self.symbols, at = known, [], 0
        source = source.rstrip()
        while at < len(source):
            found = SYMBOL.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.symbols.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.symbols.append(("end", ""))

    def take(self, *texts: str) -> str | None:
        """The next symbol, if it is one of ``texts``."""
        kind, text = self.symbols[0]
        if kind in ("mark", "name") and text in texts:
            self.symbols.pop(0)
            return text
        return None

    def name(self) -> str:
        kind, text = self.symbols.pop(0)
        if kind != "name":
            raise TemplateError(f"a name is missing before {text!r}")
        return text

    def whole(self) -> Any:
        """The value up to the end of the tag."""
        value = self.either()
        if self.symbols[0][0] != "end":
            raise TemplateError(f"unexpected {self.symbols[0][1]!r}")
        return value

    def either(self) -> Any:
        value = self.both()
        while self.take("or"):
            value = Apply("or", (value, self.both()))
        return value

    def both(self) -> Any:
        value = self.compared()
        while self.take("and"):
            value = Apply("and", (value, self.compared()))
        return value

    def compared(self) -> Any:
        if self.take("not"):
            return Apply("not", (self.compared(),))
        value = self.joined()
        while mark := self.take("==", "!="):
            value = Apply(mark, (value, self.joined()))
        return value

    def joined(self) -> Any:
        value = self.filtered()
        while self.take("+"):
            value = Apply("+", (value, self.filtered()))
        return value

    def filtered(self) -> Any:
        value = self.single()
        while self.take("|"):
            name = self.name()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = Apply(f"|{name}", (value,))
        return value

    def single(self) -> Any:
        kind, text = self.symbols.pop(0)
        if kind in ("single", "double"):
            return Constant(text)
        if kind == "number":
            return Constant(int(text))
        if text == "(":
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
            return value
        if kind != "name":
            raise TemplateError(f"a value is missing before {text!r}")
        if text in ("true", "false", "none"):
            return Constant({"true": True, "false": False, "none": None}[text])
        if text not in self.known:
            raise TemplateError(f"unknown name {text!r}")
        fields = []
        while self.take("."):
            fields.append(self.name())
        return Name(text, tuple(fields))


def parse(source: str, names: frozenset[str]) -> tuple:
    """The tree of a template that may read ``names``."""
    parts, at = [], 0
    for found in TAG.finditer(source):
        parts += [("text", source[at : found.start()]), ("value", found[1]) if found[1] is not None else ("tag", found[2].strip())]
        at = found.end()
    rest = iter([*parts, ("text", source[at:]), ("tag", "")])
    body, _ = block(rest, names, ("",))
    return body


def block(rest: Iterator[tuple[str, str]], known: frozenset[str], ends: tuple[str, ...]) -> tuple[tuple, str]:
    """Nodes up to a tag whose first word is one of ``ends``, and that tag."""
    nodes: list = []
    for kind, text in rest:
        if kind == "text":
            nodes.append(Write(Constant(text)))
            continue
        if kind == "value":
            nodes.append(Write(Values(text, known).whole()))
            continue
        word, _, more = text.partition(" ")
        if word in ends:
            return tuple(nodes), text
        if word == "if":
            nodes.append(branches(rest, known, more))
        elif word == "for":
            name, _, value = more.strip().partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"cannot repeat {more!r}")
            body, _ = block(rest, known | {name.strip()}, ("endfor",))
            nodes.append(Repeat(name.strip(), Values(value, known).whole(), body))
        elif word == "generation":
            nodes.append(Learn(block(rest, known, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unexpected tag {text!r}" if text else f"missing {' or '.join(ends)}")
    raise TemplateError(f"missing {' or '.join(ends)}")


def branches(rest: Iterator[tuple[str, str]], known: frozenset[str], condition: str) -> Choose:
    value = Values(condition, known).whole()
    then, end = block(rest, known, ("elif", "else", "endif"))
    word, _, more = end.partition(" ")
    otherwise: tuple = ()
    if word == "elif":
        otherwise = (branches(rest, known, more),)
    elif word == "else":
        otherwise, _ = block(rest, known, ("endif",))
    return Choose(value, then, otherwise)


def folded_value(value: Any) -> Any:
    if not isinstance(value, Apply):
        return value
    values = tuple(map(folded_value, value.values))
    if value.name in ("and", "or") and isinstance(values[0], Constant):
        decided = bool(values[0].value) == (value.name == "or")
        return values[0] if decided else values[1]
    if value.name in OPERATORS and all(isinstance(v, Constant) for v in values):
        try:
            return Constant(OPERATORS[value.name](*[v.value for v in values]))
        except (TypeError, AttributeError) as error:
            raise TemplateError(f"{value.name} does not fit {[v.value for v in values]}") from error
    return Apply(value.name, values)


def folded(nodes: tuple) -> tuple:
    """The same template with constant values worked out, constant branches taken and texts joined."""
    out: list = []
    for node in nodes:
        match node:
            case Write(value):
                new: tuple = (Write(folded_value(value)),)
            case Choose(value, then, otherwise):
                value = folded_value(value)
                if isinstance(value, Constant):
                    new = folded(then if value.value else otherwise)
                else:
                    new = (Choose(value, folded(then), folded(otherwise)),)
            case Repeat(name, value, body):
                new = (Repeat(name, folded_value(value), folded(body)),)
            case Learn(body):
                new = (Learn(folded(body)),)
        for part in new:
            constant = isinstance(part, Write) and isinstance(part.value, Constant)
            text = shown(part.value.value) if constant else None
            if constant and out and isinstance(out[-1], Write) and isinstance(out[-1].value, Constant):
                text = out.pop().value.value + text
            if text != "":
                out.append(part if text is None else Write(Constant(text)))
    return tuple(out)


@dataclass
class Rendered:
    """Text so far, in parts, and the start and end of what is to be learned, in code points."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Scope = Mapping[str, Any]


def shown(value: Any) -> str:
    """A value as text; ``none`` and missing fields are empty."""
    return "" if value is None else str(value)


def value_closure(value: Any) -> Callable[[Scope], Any]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Name(name, ()):
            return lambda scope: scope[name]
        case Name(name, (single,)):
            return lambda scope: scope[name].get(single)
        case Name(name, fields):

            def read(scope: Scope) -> Any:
                found = scope[name]
                for part in fields:
                    found = found.get(part) if isinstance(found, Mapping) else None
                return found

            return read
        case Apply(name, values):
            first, *others = map(value_closure, values)
            if name == "and":
                return lambda scope: first(scope) and others[0](scope)
            if name == "or":
                return lambda scope: first(scope) or others[0](scope)
            use = OPERATORS[name]
            if name.startswith("|"):
                return lambda scope: use(shown(first(scope)))
            if others:
                return lambda scope: use(first(scope), others[0](scope))
            return lambda scope: use(first(scope))
    raise TemplateError(f"cannot compile {value!r}")


def closure(nodes: tuple) -> Callable[[Scope, Rendered], None]:
    """A function that renders ``nodes`` one after the other."""
    steps = tuple(map(node_closure, nodes))
    if len(steps) == 1:
        return steps[0]

    def render(scope: Scope, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return render


def node_closure(node: Any) -> Callable[[Scope, Rendered], None]:
    match node:
        case Write(Constant(text)):
            return lambda scope, out: out.write(text)
        case Write(value):
            read = value_closure(value)
            return lambda scope, out: out.write(shown(read(scope)))
        case Choose(value, then, otherwise):
            test, yes, no = value_closure(value), closure(then), closure(otherwise)
            return lambda scope, out: yes(scope, out) if test(scope) else no(scope, out)
        case Repeat(name, value, body):
            items, once = value_closure(value), closure(body)

            def repeat(scope: Scope, out: Rendered) -> None:
                for item in items(scope) or ():
                    once({**scope, name: item}, out)

            return repeat
        case Learn(body):
            inner = closure(body)

            def learn(scope: Scope, out: Rendered) -> None:
                start = out.length
                inner(scope, out)
                out.learned.append((start, out.length))

            return learn
    raise TemplateError(f"cannot compile {node!r}")


def compile_template(source: str, names: tuple[str, ...] = ("turns",)) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the values of ``names`` that returns the text and the spans to be learned."""
    render = closure(folded(parse(source, frozenset(names))))

    def run(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        render({name: values.get(name) for name in names}, out)
        return "".join(out.parts), out.learned

    return run
