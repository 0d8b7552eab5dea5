"""Tests for reading and writing Turtle. The invalid documents are deliberately malformed."""

import json
import random
import re
from collections import Counter

import pytest
from tests.support import (
    EX,
    row_multiset,
    make_triple_row,
    typed_literal,
    read_output_rows,
)
from tests.untidy_tables import TURTLE_DOCS
from tripleloom import RDF, Literal
from tripleloom.plans import loading
from tripleloom.plans.inputs import KG
from tripleloom.sources.feeds import TITLE_PREDICATE
from tripleloom.storage.outputs import Outputs

BASE = "http://a/b/c/d;p?q"
HEADER = "@prefix : <http://example.org/> .\n"
BLANK = "_:"

OBJECTS = {
    "07": typed_literal("07", "integer"),
    "-.5": typed_literal("-.5", "decimal"),
    "+1.e-3": typed_literal("+1.e-3", "double"),
    "true": typed_literal("true", "boolean"),
    "''": Literal(""),
    '""""""': Literal(""),
    "'it\\'s \"so\"'": Literal('it\'s "so"'),
    '"""a "b" ""c"" \\"\r\n# d .\n"""': Literal('a "b" ""c"" "\r\n# d .\n'),
    "''''a'''": Literal("'a"),
    '"\\\\n\\t\\b\\f\\u00e9\\U0001F989"': Literal("\\n\t\b\fé🦉"),
    '"x" @EN-gb': Literal("x", lang="en-gb"),
    '"x"@prefix': Literal("x", lang="prefix"),
    '"x" ^^ :type': Literal("x", EX.type),
    ":": str(EX),
    ":1a.b:c": EX["1a.b:c"],
    ":a\\.\\#%41": EX["a.#%41"],
    ":é·🦉": EX["é·🦉"],
    "<\\u0067>": "http://a/b/c/g",
    "( )": RDF.nil,
    # Reference resolution examples from RFC 3986, section 5.4.
    "<g:h>": "g:h",
    "<./g>": "http://a/b/c/g",
    "<g/>": "http://a/b/c/g/",
    "</g>": "http://a/g",
    "<//g>": "http://g",
    "<?y>": "http://a/b/c/d;p?y",
    "<#s>": "http://a/b/c/d;p?q#s",
    "<>": "http://a/b/c/d;p?q",
    "<.>": "http://a/b/c/",
    "<../..>": "http://a/",
    "<../../../g>": "http://a/g",
    "<g..>": "http://a/b/c/g..",
    "<g;x=1/../y>": "http://a/b/c/y",
    "<g?y/../x>": "http://a/b/c/g?y/../x",
    "<g//h#>": "http://a/b/c/g//h#",
}
DOCUMENTS = {
    "": [],
    "# only a comment": [],
    ":s a :o;;:p 1,1;.": [
        (EX.s, RDF.type, EX.o),
        (EX.s, EX.p, typed_literal("1", "integer")),
    ],
    ":s :p 1.:s :p :o.": [
        (EX.s, EX.p, typed_literal("1", "integer")),
        (EX.s, EX.p, EX.o),
    ],
    "pReFiX a: <x/> BASE <e/> @base <f/>. a:s a: <o> .": [
        ("http://a/b/c/x/s", "http://a/b/c/x/", "http://a/b/c/e/f/o")
    ],
    "@prefix true: <a:> . :s :p true:o . @prefix : <b:> . :s :p :o .": [
        (EX.s, EX.p, "a:o"),
        ("b:s", "b:p", "b:o"),
    ],
    "[ :p :o ] .": [(BLANK, EX.p, EX.o)],
    "[ # comment\n ] :p [], [] .": [(BLANK, EX.p, BLANK)] * 2,
    "_:a.b :p _:c, _:c.": [(BLANK, EX.p, BLANK)],
    "(:a ()) :p :o .": [
        (BLANK, RDF.first, EX.a),
        (BLANK, RDF.rest, BLANK),
        (BLANK, RDF.first, RDF.nil),
        (BLANK, RDF.rest, RDF.nil),
        (BLANK, EX.p, EX.o),
    ],
    **{f":s :p {text} .": [(EX.s, EX.p, term)] for text, term in OBJECTS.items()},
}
INVALID_DOCUMENTS = [
    *[
        ":s :p :o",
        ":s :p .",
        ":s :p :o :o .",
        ":s :p :o , .",
        ":s ; :p :o .",
        ":s :p :o . .",
        ".",
    ],
    *[
        "[] .",
        "() .",
        "(:a) .",
        "[ :p :o .",
        ":s :p ( :o .",
        ":s :p :o ] .",
        "[ ; ] :p :o .",
    ],
    *[
        "1 :p :o .",
        "'s' :p :o .",
        "true :p :o .",
        "a :p :o .",
        ":s _:p :o .",
        ":s [] :o .",
    ],
    *[
        ":s :p a .",
        ":s A :o .",
        ":s :p TRUE .",
        ":s :p x:o .",
        ":s :p :-o .",
        ":s :p :o%4 .",
    ],
    *[
        ":s :p 1e .",
        ":s :p +-1 .",
        ":s :p 0x1 .",
        ":s :p _: .",
        ":s :p <a b> .",
        ":s :p <a\\n> .",
    ],
    *[
        ":s :p <a\\u0020b> .",
        ':s :p "\\uD800" .',
        ':s :p "\\U00110000" .',
        ':s :p "\\q" .',
    ],
    *[
        ':s :p "a\nb" .',
        ':s :p """a .',
        ':s :p """a"""" .',
        ':s :p "a"@1 .',
        ':s :p "a"@en^^:t .',
    ],
    *[':s :p "a"^^"t" .', ':s :p "a"^^_:t .'],
    *["@prefix a: <a:>", "PREFIX a: <a:> .", "@BASE <a:> ."],
    *[
        "@prefix a <a:> .",
        "@prefix a:b <a:> .",
        "@prefix a: :b .",
        "@prefix",
        "{ :s :p :o } .",
    ],
]


def strip_blank_labels(triples) -> Counter:
    return Counter(
        (
            BLANK if s.startswith(BLANK) else s,
            p,
            BLANK if kind == 1 else o,
            kind,
            datatype,
            lang,
        )
        for s, p, o, kind, datatype, lang in triples
    )


def test_validate_and_load_dirty_documents(spark, untidy_dir, tmp_path):
    assert row_multiset(
        loading.validate_turtle_docs(spark, untidy_dir).drop("reason")
    ) == row_multiset(
        [
            ("one.ttl", "ok", 8, 4),
            ("copy é.ttl", "ok", 8, 4),
            ("title.ttl", "ok", 1, 0),
            ("empty.ttl", "ok", 0, 0),
            ("late fault.ttl", "invalid", None, None),
            ("missing.ttl", "missing", None, None),
        ]
    )
    expected = [
        (KG.rel, EX.p, typed_literal("07", "integer")),
        ("http://news.example/1", TITLE_PREDICATE, Literal("One")),
    ]
    for blank_node in ("_:one.ttl", "_:copy é.ttl"):
        expected += [(blank_node, p, blank_node) for p in (EX.p, EX.q, RDF.rest)]
        expected += [(blank_node, EX.p, KG.rel), (blank_node, RDF.rest, RDF.nil)]
        members = typed_literal("1", "integer"), Literal("a", lang="en")
        expected += [(blank_node, RDF.first, member) for member in members]
    loaded_df = loading.load_turtle_graph(spark, untidy_dir, str(tmp_path))
    assert row_multiset(loaded_df) == row_multiset(
        (*make_triple_row(*triple), 1) for triple in expected
    )
    quarantined = {
        row["doc_id"]: row for row in read_output_rows(tmp_path / "quarantine/turtle")
    }
    assert quarantined.keys() == {"late fault.ttl", "missing.ttl"}
    assert "nowhere:" in quarantined["late fault.ttl"]["reason"]
    assert quarantined["late fault.ttl"]["text"] == TURTLE_DOCS["late fault.ttl"]


def test_load_from_directory(spark, tmp_path):
    source_dir = tmp_path / "in put"
    (source_dir / "sub").mkdir(parents=True)
    for name in ("a+b c.ttl", "sub/a+b c.ttl"):
        (source_dir / name).write_text(
            "\ufeff" + HEADER + "_:x :p :o . :s :p :o .", "utf-8"
        )
    outputs = Outputs(spark, tmp_path / "out")
    assert loading.load_turtle(str(source_dir), outputs) == 3
    initial_rows = row_multiset(outputs.graph().read())

    (source_dir / "sub/bad one.ttl").write_text(HEADER + ":s :p :new . :s :p")
    (source_dir / "latin.ttl").write_bytes(b'<a:s> <a:p> "caf\xe9" .')
    with pytest.raises(Exception, match="Cannot load Turtle document"):
        loading.load_turtle(str(source_dir), outputs)
    assert row_multiset(outputs.graph().read()) == initial_rows

    assert loading.load_turtle(str(source_dir), outputs, strict=False) == 3
    assert row_multiset(outputs.graph().read()) == initial_rows
    quarantined = read_output_rows(tmp_path / "out/quarantine/turtle")
    assert {row["doc_id"] for row in quarantined} == {"sub/bad one.ttl", "latin.ttl"}
    with pytest.raises(FileNotFoundError):
        loading.load_turtle(str(tmp_path / "absent"), outputs, strict=False)


def generate_context_dependent_turtle(seed: int) -> str:
    """Generate statements that depend on all prior text. Each ~ becomes a space or a newline."""
    rng = random.Random(seed)
    members = "~".join(
        ["1", "'x'~@base", "[~]", "(~)", "'y'~^^~:t", "[~:q~(~2~3~)~]", "<m>"] * 4
    )
    templates = [
        "@prefix~:~<p{n}/>~.",
        "BASE~<b{n}/>",
        "@base <http://host{n}/> .",
        "prefix q: <http://q{n}/>",
        ':s{n} :p """\n:not :a :triple .\n@prefix : <wrong> .\r\n\'\'\'\n"""~@en ;\n q:base <o> .',
        "<s{n}> :p '''\n\"\"\" .\né\\''' .\n''', \"a . # '''\" .",
        '# """ BASE <wrong> .',
        "_:same :p [~:q 1.5,~:a\\. , :b\\' ]~;~;~:r ( 'x'@base <it's#{n}> ).",
        ":again :p :o .# end",
        ":s~:p~:o{n}.<t>~a~<u>.",
        f"(~{members}~)~:p~(~{members}~)~,~1~,~2~,~3~;~:q~4~,~5~;~:r~[~]~.",
        "(~)~:p~1~.~[~]~:p~2~.~[~:p~[~:q~1~;~:r~2~;~]~]~.~[~:p~1~]~:q~2~,~3~.",
    ]
    body = "\n".join(rng.choice(templates).format(n=i) for i in range(150))
    return HEADER + "PREFIX q: <q:>\n" + re.sub("~", lambda _: rng.choice(" \n"), body)


LARGE_DOCUMENTS = {
    "comments after full stops": (
        "".join(f"<s{n}>\n <p> 1, 2\n.# end\n" for n in range(900)),
        1800,
    ),
    "IRIs after full stops": (
        "<s> " + "".join(f"<p>\n{n} .<s>\n" for n in range(900)) + "a <c>.",
        901,
    ),
    "one subject": ("<s>" + "".join(f" <p{n}> 1 ;\n" for n in range(900)) + ".", 900),
    "one predicate": (
        "<s> <p> [ <q>" + ",\n".join(f" {n}" for n in range(1900)) + " ] .",
        1901,
    ),
    "one collection": ("<s> <p> (" + "'member'\n" * 900 + ") .", 1801),
    "a string that never closes": ('<s> <p> """\n' + "<s> <p> <o> .\n" * 900, 0),
}


def generate_single_line_turtle(
    seed: int, separator: str, comment_end: str = ""
) -> str:
    """Generate statements whose strings and comments contain text that looks like Turtle syntax."""
    rng = random.Random(seed)
    inner = f"a{separator}.{separator}<s>{separator}#{separator}@base{separator}<x:>{separator}".replace(
        "\r", " "
    )
    objects = [
        f'"{inner}\'{inner}"@en',
        f"'{inner}\\'\"{inner}'^^<t#{seed}>",
        '""',
        "1.5",
    ]
    objects += [f'"""{inner}"{inner}\'\'\'{inner}"""', f"'''{inner}''{inner}'''"]
    objects += [f"({separator}1{separator}2)", ":a\\#b"]
    tokens = ["@prefix", ":", "<http://example.org/>", "."]
    for i in range(300):
        tokens += [f":s{i % 7}", ":p", "[", ":q", rng.choice(objects), "]", "."]
        if comment_end and i % 9 == 0:
            tokens.append(f'# it\'s """ {inner}{comment_end}')
    return separator.join([*tokens, f'# the " end {inner}'])


def test_every_file_in_directory_is_loaded_reported_or_rejected(spark, tmp_path):
    for name in ("a", "_b", ".c", "_sub/d", "_SUCCESS", ".a2.crc", "k=v/e"):
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / "in" / name).write_text("<a:s> <a:p> <a:o> .")
    (tmp_path / "in/empty").touch()
    hidden_files = "_b", ".c", "_sub/d"

    report_df = loading.validate_turtle_docs(spark, str(tmp_path), "in").drop(
        "blank_nodes", "reason"
    )
    readable_rows = [("a", "ok", 1), ("k=v/e", "ok", 1), ("empty", "ok", 0)]
    assert row_multiset(report_df) == row_multiset(
        readable_rows + [(name, "invalid", None) for name in hidden_files]
    )
    report_df = loading.validate_ntriples_dump(spark, str(tmp_path), "in")
    readable_rows = [("a", 1, 0), ("k=v/e", 1, 0), ("empty", 0, 0)]
    expected = readable_rows + [(name, 1, 1) for name in hidden_files]
    assert row_multiset(
        report_df.select("file_name", "lines", "rejected")
    ) == row_multiset(expected)
    for load in (loading.load_turtle_graph, loading.load_ntriples_dump):
        with pytest.raises(Exception, match="so rename it"):
            load(spark, "unused", source=str(tmp_path / "in"), strict=True)


def test_build_fails_before_writing_if_an_input_is_missing(spark, untidy_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.build_graph(
            spark,
            f"{untidy_dir}/turtle_docs.parquet",
            f"{untidy_dir}/absent",
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
