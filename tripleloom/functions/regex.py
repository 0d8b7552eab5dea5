"""Regular expressions with SPARQL flag and anchor semantics, for strings of any length.

The flags are ``i`` (Unicode case-insensitive), ``s`` (the dot also matches line breaks), ``m``
(``^`` and ``$`` also match at each line feed) and ``x`` (ignore whitespace in the expression).

Most expressions run on Spark's built-in Java engine. That engine recurses on every repetition of a
group, so a long string could overflow the stack and crash the executor, and its case folding is
non-standard for a few letters. Expressions that could hit either problem run on Arrow's linear-time
RE2 engine, or fall back to the ``regex`` package if they need features that RE2 lacks.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, regexp_replace

_FLAGS = frozenset("ismx")
_REGEX_TOKEN = re.compile(
    r"""
      \\Q(?P<quoted>.*?)(?:\\E|\Z) | \\[pPx]\{[^}]*\} | \\k<\w+> | \\.
    | \[(?P<negated>\^?)(?P<members>\]?(?:\\.|[^\]\\])*)\]
    | \(\?(?P<on>[a-zA-Z]*)(?:-(?P<off>[a-zA-Z]+))?(?P<scope>[:)])
    | \(\?P?<\w+>
    | \{[0-9]+(?:,[0-9]*)?\}
    | .
    """,
    re.VERBOSE | re.DOTALL,
)
_DEEP_REPETITION = re.compile(r"\)\s*[*+{]|[0-9]{4}\}")
# Letters, and ranges or escapes that may include them. Digits and common shorthands are caseless.
_MAY_HAVE_CASE = re.compile(r"(?<!\\)[A-Za-z]|\\[^dDsSnrt\W]|[^\x00-\x7f]|-[^0-9]")
# Self-contained escape sequences, and the cap on alternatives expanded during literal extraction.
_PLAIN_ESCAPE = re.compile(r"\\(?:[dDsSwWbBAzZnrtf]|[pPx]\{.*|[^A-Za-z0-9])", re.DOTALL)
_MAX_ALTERNATIVES = 16
# Placeholder for unknown text between literals. A literal containing it is harmlessly split in two.
_LITERAL_SEPARATOR = "\0"
_SHARP_S = frozenset("ßẞ")
# Simple case folding distinguishes dotted from dotless i, but not every engine does.
_I_LETTERS = {"i": "(?-i:[iI])", "I": "(?-i:[iI])", "İ": "(?-i:İ)", "ı": "(?-i:ı)"}


@dataclass(frozen=True)
class _Dialect:
    """Engine-specific syntax for the constructs that differ between regex engines."""

    prefix: str
    line_start: str
    line_end: str
    text_end: str
    named_group: str


_JAVA = _Dialect("(?u)", r"(?:\A|(?<=\n))", r"(?=\n|\z)", r"\z", "(?<")
_RE2 = _Dialect("", "(?m:^)", "(?m:$)", r"\z", "(?P<")
_PYTHON = _Dialect("", r"(?:\A|(?<=\n))", r"(?=\n|\Z)", r"\Z", "(?P<")


def _translate_token(token: str, flags: frozenset[str], dialect: _Dialect) -> str:
    if token == ".":
        return r"[\s\S]" if "s" in flags else r"[^\n\r]"
    if token == "^":
        return dialect.line_start if "m" in flags else r"\A"
    if token in ("$", r"\z"):
        return dialect.line_end if "m" in flags and token == "$" else dialect.text_end
    if token == "{":
        return r"\{"
    if token.startswith(("(?P<", "(?<")):
        return dialect.named_group + token.partition("<")[2]
    if token.startswith(r"\k<") and dialect is _PYTHON:
        return f"(?P={token[3:-1]})"
    if "x" in flags and token in " \t\n\r":
        return ""
    return _I_LETTERS.get(token, token) if "i" in flags else token


def _translate_pattern(expression: str, flags: str, dialect: _Dialect) -> str:
    if not _FLAGS.issuperset(flags):
        raise ValueError(
            f"Regular expression flags must be among i, s, m and x, not {flags!r}"
        )
    flag_stack = [frozenset(flags)]
    parts = [dialect.prefix, "(?i)" if "i" in flags else ""]
    for match in _REGEX_TOKEN.finditer(expression):
        token = match[0]
        if match["members"] is not None:
            members = re.sub(
                r"(\\.)|[\[&]", lambda m: m[1] or "\\" + m[0], match["members"]
            )
            token = f"[{match['negated']}{members}]"
        elif match["quoted"] is not None:
            token = re.escape(match["quoted"])
        elif token.startswith("("):
            group_flags = (
                flag_stack[-1].union(match["on"] or "").difference(match["off"] or "")
            )
            if match["scope"] == ")":
                flag_stack.pop()
            flag_stack.append(group_flags)
        elif token == ")" and len(flag_stack) > 1:
            flag_stack.pop()
        parts.append(_translate_token(token, flag_stack[-1], dialect))
    return "".join(parts)


def to_java_pattern(expression: str, flags: str = "") -> str:
    """Translate the expression to the Java syntax used by Spark's regex functions."""
    return _translate_pattern(expression, flags, _JAVA)


def _is_java_compatible(expression: str, flags: str) -> bool:
    tokens = list(_REGEX_TOKEN.finditer(expression))
    ignores_case = "i" in flags or any("i" in (token["on"] or "") for token in tokens)
    has_unsafe_case_folding = not _SHARP_S.isdisjoint(expression) or any(
        _MAY_HAVE_CASE.search(token["members"] or "") for token in tokens
    )
    return not (
        _DEEP_REPETITION.search(expression) or ignores_case and has_unsafe_case_folding
    )


def _is_re2_compatible(expression: str, flags: str) -> bool:
    try:
        pc.match_substring_regex(
            pa.array([""]), _translate_pattern(expression, flags, _RE2)
        )
    except pa.ArrowInvalid:
        return False
    return True


def matches(text: Column, expression: str, flags: str = "") -> Column:
    """Return whether the expression matches anywhere in the text."""
    if _is_java_compatible(expression, flags):
        return text.rlike(to_java_pattern(expression, flags))
    if _is_re2_compatible(expression, flags):
        pattern = _translate_pattern(expression, flags, _RE2)
        return arrow_udf(
            lambda batch: pc.match_substring_regex(batch, pattern), "boolean"
        )(text)
    compiled = regex.compile(_translate_pattern(expression, flags, _PYTHON))
    return _apply_text_udf(
        lambda value: bool(compiled.search(value)), text, pa.bool_(), "boolean"
    )


def replace(text: Column, expression: str, replacement: str, flags: str = "") -> Column:
    """Replace every match. ``$1`` in the replacement refers to the first capture group."""
    if _is_java_compatible(expression, flags):
        return regexp_replace(text, to_java_pattern(expression, flags), replacement)
    compiled = regex.compile(_translate_pattern(expression, flags, _PYTHON))
    template = re.sub(
        r"\$([0-9])|\\(.)",
        lambda m: rf"\g<{m[1]}>" if m[1] else m[2].replace("\\", r"\\"),
        replacement,
    )
    return _apply_text_udf(
        lambda value: compiled.sub(template, value), text, pa.string(), "string"
    )


def _apply_text_udf(
    func, text: Column, arrow_type: pa.DataType, spark_type: str
) -> Column:
    def apply(batch):
        return pa.array(
            [None if t is None else func(t) for t in batch.to_pylist()], arrow_type
        )

    return arrow_udf(apply, spark_type)(make_valid_utf8(text))


def extract_required_literals(expression: str) -> list[list[str]]:
    """Extract the required literal substrings of a valid expression, as one list per alternative.

    Every match contains all the literals of at least one list. The result is conservative and may
    omit literals. If any list is empty, any text may match.
    """
    tokens = list(_REGEX_TOKEN.finditer(expression))
    has_unsupported_syntax = any(
        "x" in (token["on"] or "")
        or token[0][0] == "\\"
        and not _PLAIN_ESCAPE.fullmatch(token[0])
        for token in tokens
    )
    alternatives = (
        [""] if has_unsupported_syntax else _expand_alternatives(iter(tokens))
    )
    return [list(filter(None, alt.split(_LITERAL_SEPARATOR))) for alt in alternatives]


def _expand_alternatives(tokens: Iterator[re.Match]) -> list[str]:
    """Consume the current group and return each alternative as separator-delimited literals."""
    branches, is_special_group = [[]], False
    for match in tokens:
        token, atoms = match[0], branches[-1]
        if token == ")":
            break
        if token == "|":
            branches.append([])
        elif token[0] == "(":
            atoms.append(
                [_LITERAL_SEPARATOR]
                if match["scope"] == ")"
                else _expand_alternatives(tokens)
            )
        elif token[0] in "?*+{" and not atoms:
            # Start of a lookaround or similar special group.
            is_special_group = True
        elif token[0] in "?*+{":
            is_required = re.match(r"\+|\{0*[1-9]", token)
            atoms[-1] = (
                [alt + _LITERAL_SEPARATOR for alt in atoms[-1]]
                if is_required
                else [_LITERAL_SEPARATOR]
            )
        elif token[0] == "\\":
            atoms.append(
                [token[1] if token[1] in string.punctuation else _LITERAL_SEPARATOR]
            )
        else:
            atoms.append([_LITERAL_SEPARATOR if token[0] in "[.^$" else token])
    alternatives = [
        alt for atoms in branches for alt in reduce(_concat_alternatives, atoms, [""])
    ]
    return (
        [_LITERAL_SEPARATOR]
        if is_special_group or len(alternatives) > _MAX_ALTERNATIVES
        else alternatives
    )


def _concat_alternatives(heads: list[str], tails: list[str]) -> list[str]:
    tails = (
        tails if len(heads) * len(tails) <= _MAX_ALTERNATIVES else [_LITERAL_SEPARATOR]
    )
    return [head + tail for head in heads for tail in tails]


def find_syntax_error(
    spark: SparkSession, expression: str, flags: str = ""
) -> str | None:
    """Return the expression's syntax error message, or None if it is valid. Runs no Spark job."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(to_java_pattern(expression, flags))
        if not _is_java_compatible(expression, flags) and not _is_re2_compatible(
            expression, flags
        ):
            regex.compile(_translate_pattern(expression, flags, _PYTHON))
    except (IllegalArgumentException, regex.error) as error:
        return re.split(r" near index| at position|\n", str(error), maxsplit=1)[0]
    return None
