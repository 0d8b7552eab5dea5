"""A slow reference Turtle parser that follows the published grammar directly.

It shares no parsing code with the library. The lexer uses longest match, and brackets are reduced
innermost first by running regexes over a string with a one-character type code per token.
"""

import re
from itertools import count
from urllib.parse import urljoin

from tripleloom import RDF, XSD

_BASE = (
    r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-˿Ͱ-ͽͿ-῿‌-‍⁰-↏"
    r"Ⰰ-⿯、-퟿豈-﷏ﷰ-�\U00010000-\U000effff]"
)
_CHARS = rf"({_BASE}|[-_0-9\xb7̀-ͯ‿-⁀])"
_PLX = r"%[0-9A-Fa-f]{2}|\\[-_~.!$&'()*+,;=/?#@%]"
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_ESCAPE = rf"""\\[tbnrf"'\\]|{_UCHAR}"""
_NAMESPACE = rf"({_BASE}(({_CHARS}|\.)*{_CHARS})?)?:"
_LOCAL = rf"({_BASE}|[_:0-9]|{_PLX})(({_CHARS}|[.:]|{_PLX})*({_CHARS}|:|{_PLX}))?"
# (type code, regex) for each terminal in the grammar.
_TERMINALS = [
    (" ", r"[ \t\r\n]+|#[^\r\n]*"),
    ("I", rf'<([^\x00-\x20<>"{{}}|^`\\]|{_UCHAR})*>'),
    ("P", _NAMESPACE),
    ("Q", _NAMESPACE + _LOCAL),
    ("B", rf"_:({_BASE}|[_0-9])(({_CHARS}|\.)*{_CHARS})?"),
    *(("S", rf"{q}([^{q}\\\n\r]|{_ESCAPE})*{q}") for q in "\"'"),
    *(("S", rf"{q * 3}(({q}|{q}{q})?([^{q}\\]|{_ESCAPE}))*{q * 3}") for q in "\"'"),
    ("p", "@prefix"),
    ("b", "@base"),
    ("T", "@[a-zA-Z]+(-[a-zA-Z0-9]+)*"),
    ("i", "[+-]?[0-9]+"),
    ("d", r"[+-]?[0-9]*\.[0-9]+"),
    ("e", r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)[eE][+-]?[0-9]+"),
    ("f", "(true|false)(?![A-Za-z])"),
    ("a", "a(?![A-Za-z])"),
    ("x", "(?i:prefix)"),
    ("y", "(?i:base)"),
    ("^", r"\^\^"),
    *((symbol, re.escape(symbol)) for symbol in ".;,[]()"),
]
_BARE_LITERAL_DATATYPES = {
    "i": XSD.integer,
    "d": XSD.decimal,
    "e": XSD.double,
    "f": XSD.boolean,
}
# Type codes after term parsing: R = IRI, B = blank node, L = literal, C = collection,
# N = blank node property list.
_OBJECTS = "[Ra][RBLCN](?:,[RBLCN])*"
_PROPERTIES = f"{_OBJECTS}(?:;(?:{_OBJECTS})?)*"


def _tokenize(text: str) -> list[tuple[str, str]]:
    patterns = [(code, re.compile(pattern)) for code, pattern in _TERMINALS]
    tokens, pos = [], 0
    while pos < len(text):
        candidates = [
            (code, m[0])
            for code, pattern in patterns
            if (m := pattern.match(text, pos))
        ]
        tokens.append(max(candidates, key=lambda token: len(token[1])))
        pos += len(tokens[-1][1])
    return [token for token in tokens if token[0] != " "]


def _decode_escapes(text: str) -> str:
    return (
        re.sub(_ESCAPE, lambda m: m[0].encode().decode("unicode_escape"), text)
        .encode()
        .decode()
    )


def _parse_terms(
    tokens: list[tuple[str, str]], base: str
) -> list[tuple[str, tuple | None]]:
    """Convert names and literals to RDF terms, applying each directive and replacing it with a D item."""
    prefixes, items = {}, []

    def resolve_iri(lexeme: str) -> str:
        if not lexeme.startswith("<"):
            prefix, local = lexeme.split(":", 1)
            return prefixes[prefix + ":"] + re.sub(r"\\(.)", r"\1", local)
        text = _decode_escapes(lexeme[1:-1])
        if re.search(r'[\x00-\x20<>"{}|^`\\]', text):
            raise ValueError(text)
        if re.match("[A-Za-z][A-Za-z0-9+.-]*:", text):
            return text
        # urljoin rejects stray square brackets, so temporarily replace them with braces.
        escaped = (part.translate(str.maketrans("[]", "{}")) for part in (base, text))
        return urljoin(*escaped).translate(str.maketrans("{}", "[]"))

    type_codes = "".join(code for code, _ in tokens)
    for match in re.finditer(r"pPI\.|xPI|bI\.|yI|S\^[IPQ]|S[Tpb]|.", type_codes):
        codes = match[0]
        lexemes = [lexeme for _, lexeme in tokens[match.start() : match.end()]]
        if codes in ("pPI.", "xPI"):
            prefixes[lexemes[1]], item = resolve_iri(lexemes[2]), ("D", None)
        elif codes in ("bI.", "yI"):
            base, item = resolve_iri(lexemes[1]), ("D", None)
        elif codes[0] == "S":
            quote_len = (
                3 if len(lexemes[0]) > 5 and len(set(lexemes[0][:3])) == 1 else 1
            )
            lang_tag = lexemes[1][1:].lower() if len(lexemes) == 2 else ""
            datatype = (
                resolve_iri(lexemes[2])
                if lexemes[2:]
                else RDF.langString if lang_tag else XSD.string
            )
            item = "L", (
                _decode_escapes(lexemes[0][quote_len:-quote_len]),
                3,
                datatype,
                lang_tag,
            )
        elif codes in _BARE_LITERAL_DATATYPES:
            item = "L", (lexemes[0], 3, _BARE_LITERAL_DATATYPES[codes], "")
        elif codes in "IPQ":
            item = "R", (resolve_iri(lexemes[0]), 2, "", "")
        else:
            item = codes, (RDF.type if codes == "a" else lexemes[0], 1, "", "")
        items.append(item)
    return items


def _parse_triples(items: list) -> set[tuple]:
    triples, blank_node_ids = set(), count()

    def add_triples(subject: tuple, properties: list) -> None:
        for match in re.finditer(_OBJECTS, "".join(code for code, _ in properties)):
            predicate, *objects = (
                term for _, term in properties[match.start() : match.end()]
            )
            triples.update((subject[0], predicate[0], *obj) for obj in objects[::2])

    def get_type_codes() -> str:
        return "".join(code for code, _ in items)

    while match := re.search(rf"\[(?:{_PROPERTIES})?\]|\([RBLCN]*\)", get_type_codes()):
        inner_items = items[match.start() + 1 : match.end() - 1]
        if match[0][0] == "[":
            reduced = "N" if inner_items else "B", (
                f"_:{next(blank_node_ids)} ",
                1,
                "",
                "",
            )
            add_triples(reduced[1], inner_items)
        else:
            list_nodes = [
                (f"_:{next(blank_node_ids)} ", 1, "", "") for _ in inner_items
            ] + [(RDF.nil, 2, "", "")]
            for node, (_, member), rest in zip(list_nodes, inner_items, list_nodes[1:]):
                triples |= {(node[0], RDF.first, *member), (node[0], RDF.rest, *rest)}
            reduced = "C", list_nodes[0]
        items[match.start() : match.end()] = [reduced]

    statement_pattern = rf"D|N\.|[RBCN]{_PROPERTIES}\."
    if not re.fullmatch(f"(?:{statement_pattern})*", get_type_codes()):
        raise ValueError(get_type_codes())
    for match in re.finditer(statement_pattern, get_type_codes()):
        add_triples(items[match.start()][1], items[match.start() + 1 : match.end()])
    return triples


def read(text: str, base: str) -> set[tuple] | None:
    """Parse a Turtle document into a set of triples, or return None if it is invalid."""
    try:
        return _parse_triples(_parse_terms(_tokenize(text), base))
    except (KeyError, ValueError):
        return None
