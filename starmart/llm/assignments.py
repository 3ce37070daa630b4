"""Language-agnostic parsing of assignments in source code and configuration files.

Supports ``name = value``, also with ``:=``, ``=>``, ``+=`` or a type; keys in JSON, YAML, INI and
environment files; HTTP headers; subscripts; ``#define`` and ``ENV``; command-line flags; XML
elements; name/value entries; calls that set a named value or supply its default; and passwords in
URLs. A value is a concatenation of literals and variable references, or an indented YAML block.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

Span = tuple[int, int]

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGN_OPERATOR = r"""["']? [ \t]*+ [=:] [ \t]*+"""
_TARGET = re.compile(
    rf"""
      (?:\#define|\bENV|\bsetenv) [ \t]++ (?P<directive>{_NAME}) [ \t]++
    | (?<![\w.-]) -- (?P<flag>{_NAME}) (?: = | [ ]++ (?!-) )
    | < (?P<element>{_NAME}) >
    | \b (?:key|name) {_ASSIGN_OPERATOR} ["']? (?P<entry>{_NAME}) ["']? ,? \s*+ ["']? value {_ASSIGN_OPERATOR}
    | \b (?:define|[Ss]et|[Gg]et|[Aa]dd|put|fetch|env) \w*+
      \( \s*+ ["'] (?P<argument>{_NAME}) ["'] \s*+ , \s*+
    | \b (?:[Ss]et|[Ww]ith) (?: _ | (?=[A-Z]) ) (?P<setter>\w++) \( \s*+
    | (?<![\w.-]) (?P<name>{_NAME}) ["']? \]? [ \t]*+
      (?: : [ \t]*+ &?(?i:str|string|bytes|final) [ \t]*+ = | := | => | \+?=(?!=) | :(?![:/]) )
      [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
      (?: \( \s*+ )? [bBfFrRuU@]{0,2} (?P<quote> (?P<long> \"{3} | '{3} ) | ["'`] )
      (?P<quoted> (?: \\. | (?!(?P=quote)) (?(long) [\s\S] | [^\\\n] ) )*+ ) (?P=quote)
    | (?P<call> [\w.$]++ [(\[] )
    | (?: (?:Bearer|Basic) [ ]++ )? (?P<bare> (?: \$\{\w++\} | [^\s"'`,;&<>(){}\[\]] )++ )
    """,
    re.VERBOSE,
)
_BLOCK = re.compile(
    r"[|>][+-]? *+\r?\n(?P<indent> ++)(?P<quoted>.*+(?:\n(?P=indent).*+)*+)"
)
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:(?P<quoted>[^\s/@"']++)@""")
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.(?=[ \t]*+["'$]))\s*+|[ \t]++(?=["'])"""
)
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII)


@dataclass
class Assignment:
    """A target name, the spans of its literals, and indices of the assignments it references."""

    name: str
    quoted: bool = False
    literals: list[Span] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)


class _Statement(NamedTuple):
    """An unresolved assignment. Each operand's last matched group gives its kind and text."""

    name: str
    operands: list[re.Match]
    appends: bool = False
    in_call: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order, then URL passwords. ``sources`` are indices into the result.

    A name resolves to its most recent assignment or, as in configuration files, to a later one.
    An unquoted word with no binding is treated as a literal, unless it is a call argument.
    """
    url_passwords = (
        _Statement("url.password", [password])
        for password in _URL_PASSWORD.finditer(text)
    )
    statements = [*_iter_statements(text), *url_passwords]
    bindings = {
        statement.name: index
        for index, statement in reversed(list(enumerate(statements)))
    }
    assignments = []
    for index, (name, operands, appends, in_call) in enumerate(statements):
        assignment = Assignment(name, sources=[bindings[name]] if appends else [])
        for operand in operands:
            kind = operand.lastgroup
            if kind == "bare" and operand[kind] in bindings:
                assignment.sources.append(bindings[operand[kind]])
            elif kind == "quoted" or (kind == "bare" and not in_call):
                assignment.quoted |= kind == "quoted"
                _parse_interpolation(assignment, text, operand.span(kind), bindings)
        assignments.append(assignment)
        bindings[name] = index
    return assignments


def _iter_statements(text: str) -> Iterator[_Statement]:
    """Yield a statement for each assignment target that is followed by a value.

    Quoted values are scanned too, because connection strings contain their own assignments.
    """
    position = consumed = 0
    while target := _TARGET.search(text, position):
        position, syntax = target.end(), target.lastgroup
        operands = list(_iter_operands(text, position, nested=position < consumed))
        if operands:
            consumed = max(consumed, operands[-1].end())
            position = (
                operands[0].end() if operands[0].lastgroup == "bare" else position
            )
            in_call = syntax in ("argument", "setter")
            yield _Statement(target[syntax], operands, "+=" in target[0], in_call)


def _iter_operands(text: str, position: int, nested: bool) -> Iterator[re.Match]:
    """Yield a value's operands. If ``nested``, yield only the first to limit rescanning."""
    if not nested and (block := _BLOCK.match(text, position)):
        yield block
        return
    while operand := _OPERAND.match(text, position):
        yield operand
        concat_match = (
            None
            if nested or operand["call"]
            else _CONCAT_OPERATOR.match(text, operand.end())
        )
        if not concat_match:
            return
        position = concat_match.end()


def _parse_interpolation(
    assignment: Assignment, text: str, span: Span, bindings: dict[str, int]
) -> None:
    """Split a value into interpolated references and literal spans, added to ``assignment``."""
    start, end = span
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        name = placeholder[1] or placeholder[2]
        if name in bindings:
            assignment.sources.append(bindings[name])
        elif placeholder[2] and placeholder.span() != span:
            continue
        if start < placeholder.start():
            assignment.literals.append((start, placeholder.start()))
        start = placeholder.end()
    if start < end:
        assignment.literals.append((start, end))


def propagate_constants(
    assignments: list[Assignment], target_index: int, visited: set[int]
) -> list[Assignment]:
    """Return the target assignment and its transitive sources, skipping any already ``visited``."""
    reachable, stack = [], [target_index]
    while stack:
        index = stack.pop()
        if index not in visited:
            visited.add(index)
            reachable.append(assignments[index])
            stack += assignments[index].sources
    return reachable
