"""Compile chat templates into closures.

A template is text with ``{{ expression }}``, ``{# comments #}`` and the tags ``if``, ``elif``,
``else``, ``for``, ``set`` and ``generation``. The ``generation`` tag marks the text a model is
trained to generate. A ``-`` just inside a delimiter strips the whitespace outside it::

    {{ bos }}
    {%- for message in messages -%}
        {{ upper(message.role) }}: {% generation %}{{ message.content }}{% endgeneration %}
    {%- endfor %}

Expressions use a subset of Python syntax: literals, names, lookups, comparisons, ``+ - %``,
``and or not``, ``a if b else c`` and the functions below. Nothing is passed to ``eval``, and
lookups only index plain mappings and sequences, so templates can't access arbitrary Python objects.

A template iterates over ``messages`` once, in a top-level loop, and variables set in a turn are
local to that turn. Any range of turns can therefore be rendered independently, given its position
in the conversation.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is invalid or references an undefined value."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    arguments: tuple


class Conditional(NamedTuple):
    """A short-circuiting conditional expression, also used to represent ``and`` and ``or``."""

    test: tuple
    then: tuple
    otherwise: tuple


class Emit(NamedTuple):
    value: tuple


class Set(NamedTuple):
    name: str
    value: tuple


class If(NamedTuple):
    test: tuple
    then: list
    otherwise: list


class For(NamedTuple):
    name: str
    items: tuple
    body: list


class Generation(NamedTuple):
    body: list


def _look_up(container: Any, key: Any) -> Any:
    if not isinstance(container, dict | list | tuple | str):
        raise TypeError(f"{container!r} has no entries")
    return container[key]


_FUNCTIONS = {
    "length": len,
    "lower": str.lower,
    "title": str.title,
    "trim": str.strip,
    "upper": str.upper,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_LITERALS = {"true": True, "false": False, "none": None}
_FAILURES = (ArithmeticError, LookupError, TypeError)
_TAG = re.compile(r"(\{\{.*?}}|\{%.*?%}|\{#.*?#})", re.DOTALL)


def parse(source: str) -> list:
    """Parse a template into a syntax tree, represented as a list of statements."""
    body, _ = _parse_block(_tokens(source), closers=())
    return body


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, content) tokens, using ``""`` for text and ``"="`` for output expressions."""
    parts = ["", *_TAG.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag isn't closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "", text.rstrip() if tag[2:3] == "-" else text
        tag_content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "=", tag_content
        elif tag.startswith("{%"):
            keyword, rest = _match_tag(r"(\w+)\s*(.*)", tag_content)
            yield keyword, rest


def _match_tag(pattern: str, text: str) -> tuple[str, ...]:
    if match := re.fullmatch(pattern, text, re.DOTALL):
        return match.groups()
    raise TemplateError(f"cannot read the tag {text!r}")


def _parse_block(
    tokens: Iterator, closers: Sequence[str]
) -> tuple[list, tuple[str, str] | None]:
    """Parse up to a tag in ``closers`` and return the statements and that closing tag."""
    body = []
    for keyword, rest in tokens:
        match keyword:
            case "":
                body.append(Emit(Constant(rest)))
            case "=":
                body.append(Emit(_parse_expression(rest)))
            case "if":
                body.append(_parse_if(rest, tokens))
            case "set":
                name, value = _match_tag(r"(\w+)\s*=(.+)", rest)
                body.append(Set(name, _parse_expression(value)))
            case "for":
                name, items = _match_tag(r"(\w+)\s+in\b(.+)", rest)
                loop_body, _ = _parse_block(tokens, ["endfor"])
                body.append(For(name, _parse_expression(items), loop_body))
            case "generation":
                body.append(Generation(_parse_block(tokens, ["endgeneration"])[0]))
            case _ if keyword in closers:
                return body, (keyword, rest)
            case _:
                raise TemplateError(f"unexpected tag {keyword!r}")
    if closers:
        raise TemplateError(f"{closers[-1]!r} is missing")
    return body, None


def _parse_if(test: str, tokens: Iterator) -> If:
    then, (closer, rest) = _parse_block(tokens, ["elif", "else", "endif"])
    if closer == "elif":
        return If(_parse_expression(test), then, [_parse_if(rest, tokens)])
    otherwise = _parse_block(tokens, ["endif"])[0] if closer == "else" else []
    return If(_parse_expression(test), then, otherwise)


def _parse_expression(text: str) -> tuple:
    try:
        return _convert_ast_node(ast.parse(text.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read the expression {text!r}") from error


def _convert_ast_node(node: ast.expr) -> tuple:
    """Convert a Python AST node to a template node, rejecting unsupported syntax."""
    match node:
        case ast.Constant(value=str() | int() | None):
            return Constant(node.value)
        case ast.Name(name):
            return Name(name)
        case ast.Attribute(container, key):
            return Apply(_look_up, (_convert_ast_node(container), Constant(key)))
        case ast.Subscript(container, key):
            return Apply(
                _look_up, (_convert_ast_node(container), _convert_ast_node(key))
            )
        case ast.List(items) | ast.Tuple(items):
            return Apply(lambda *values: values, tuple(map(_convert_ast_node, items)))
        case ast.Call(ast.Name(name), arguments, []) if name in _FUNCTIONS:
            return Apply(_FUNCTIONS[name], tuple(map(_convert_ast_node, arguments)))
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return Apply(_OPERATORS[type(op)], (_convert_ast_node(operand),))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
            if type(op) in _OPERATORS:
                return Apply(
                    _OPERATORS[type(op)],
                    (_convert_ast_node(left), _convert_ast_node(right)),
                )
        case ast.IfExp(test, then, otherwise):
            return Conditional(
                _convert_ast_node(test),
                _convert_ast_node(then),
                _convert_ast_node(otherwise),
            )
        case ast.BoolOp(op, [first, *others]):
            first = _convert_ast_node(first)
            rest = _convert_ast_node(
                ast.BoolOp(op, others) if len(others) > 1 else others[0]
            )
            branches = (rest, first) if isinstance(op, ast.And) else (first, rest)
            return Conditional(first, *branches)
    raise TemplateError(f"{ast.unparse(node)!r} isn't allowed in a template")


def fold_constants(body: list, bindings: dict[str, tuple]) -> list:
    """Evaluate expressions that don't depend on the conversation and merge adjacent literal text.

    ``bindings`` maps each defined name to a ``Constant`` if its value is known at compile time,
    or to its ``Name`` node otherwise. Assignments in ``body`` update it in place.
    """
    folded = []
    for statement in body:
        for result in _fold_statement(statement, bindings):
            match folded[-1:], result:
                case _, Emit(Constant("")):
                    pass
                case [Emit(Constant(previous_text))], Emit(Constant(text)):
                    folded[-1] = Emit(Constant(f"{previous_text}{text}"))
                case [Emit(Constant())], Set():
                    folded.insert(-1, result)
                case _:
                    folded.append(result)
    return folded


def _fold_statement(statement: tuple, bindings: dict[str, tuple]) -> list:
    match statement:
        case Emit(value):
            return [Emit(_fold_expression(value, bindings))]
        case Generation(body):
            return [Generation(fold_constants(body, bindings))]
        case Set(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return [Set(name, value)]
        case For(name, items, body):
            loop_bindings = bindings | {name: Name(name), "loop": Name("loop")}
            return [
                For(
                    name,
                    _fold_expression(items, bindings),
                    fold_constants(body, loop_bindings),
                )
            ]
        case If(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, bindings)
            then_bindings = dict(bindings)
            else_bindings = dict(bindings)
            result = If(
                test,
                fold_constants(then, then_bindings),
                fold_constants(otherwise, else_bindings),
            )
            for name in then_bindings | else_bindings:
                if then_bindings.get(name) is not else_bindings.get(name):
                    bindings[name] = Name(name)
            return [result]


def _fold_expression(expression: tuple, bindings: Mapping[str, tuple]) -> tuple:
    match expression:
        case Name(name) if name not in bindings:
            raise TemplateError(f"{name!r} doesn't exist here")
        case Name(name):
            return bindings[name]
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, bindings)
            return Conditional(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Apply(function, arguments)
    return expression


class _Output:
    """A buffer for rendered text and the code point spans of its ``generation`` blocks."""

    def __init__(self):
        self.pieces, self.length, self.spans = [], 0, []

    def write(self, value: Any) -> None:
        self.pieces.append(str(value))
        self.length += len(self.pieces[-1])

    def mark(self, body: Callable, scope: dict) -> None:
        start, span_index = self.length, len(self.spans)
        body(scope, self)
        self.spans[span_index:] = [(start, self.length)]


def _compile_expression(expression: tuple) -> Callable[[dict], Any]:
    match expression:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return operator.itemgetter(name)
        case Apply(function, arguments):
            arguments = list(map(_compile_expression, arguments))
            return lambda scope: function(*[argument(scope) for argument in arguments])
        case Conditional():
            test, then, otherwise = map(_compile_expression, expression)
            return lambda scope: (then if test(scope) else otherwise)(scope)


def _compile_block(body: list) -> Callable[[dict, _Output], None]:
    steps = list(map(_compile_statement, body))

    def render(scope: dict, output: _Output) -> None:
        for step in steps:
            step(scope, output)

    return render


def _compile_statement(statement: tuple) -> Callable[[dict, _Output], None]:
    match statement:
        case Emit(value):
            value = _compile_expression(value)
            return lambda scope, output: output.write(value(scope))
        case Set(name, value):
            value = _compile_expression(value)
            return lambda scope, _: scope.update({name: value(scope)})
        case Generation(body):
            body = _compile_block(body)
            return lambda scope, output: output.mark(body, scope)
        case If(test, then, otherwise):
            test = _compile_expression(test)
            then = _compile_block(then)
            otherwise = _compile_block(otherwise)
            return lambda scope, output: (then if test(scope) else otherwise)(
                scope, output
            )
        case For(_, items, _):
            items = _compile_expression(items)
            render_loop = _compile_loop(statement)
            return lambda scope, output: render_loop(
                scope, output, items(scope), 0, None
            )


def _compile_loop(statement: For) -> Callable:
    name = statement.name
    body = _compile_block(statement.body)

    def render_loop(
        scope: dict, output: _Output, items: Sequence, first: int, total: int | None
    ) -> None:
        total = len(items) if total is None else total
        for index, item in enumerate(items, first):
            loop_context = {"index0": index, "index": index + 1, "length": total}
            loop_context |= {"first": index == 0, "last": index + 1 == total}
            body(scope | {name: item, "loop": loop_context}, output)

    return render_loop


class Template:
    """A compiled template. ``constants`` defines additional names, such as special tokens."""

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None):
        self._constants = _LITERALS | dict(constants or {})
        body = parse(source)
        loop_indices = [
            index
            for index, statement in enumerate(body)
            if isinstance(statement, For) and statement.items == Name("messages")
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs one loop over messages, at its top level"
            )
        bindings = {name: Constant(value) for name, value in self._constants.items()}
        index = loop_indices[0]
        try:
            self._opening = _compile_block(fold_constants(body[:index], bindings))
            self._turns = _compile_loop(
                *fold_constants([body[index]._replace(items=Constant(()))], bindings)
            )
            self._closing = _compile_block(fold_constants(body[index + 1 :], bindings))
        except _FAILURES as error:
            raise TemplateError(f"a constant can't be worked out: {error!r}") from error

    def render(
        self, messages: Sequence[dict], first: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render a conversation and return its text and generation spans.

        For a partial conversation, ``first`` is the index of the first turn in ``messages``.
        """
        total = first + len(messages) if total is None else total
        scope, output = dict(self._constants), _Output()
        try:
            self._opening(scope, _Output() if first else output)
            self._turns(scope, output, messages, first, total)
            if first + len(messages) == total:
                self._closing(scope, output)
        except _FAILURES as error:
            raise TemplateError(f"the template failed: {error!r}") from error
        return "".join(output.pieces), output.spans
