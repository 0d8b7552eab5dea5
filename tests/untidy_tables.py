"""Small synthetic input tables made up mostly of edge cases and dirty data."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_triple_row, typed_literal
from tripleloom import OWL, RDF, RDFS, Literal
from tripleloom.plans.inputs import (
    KG,
    MUSIC_ENDPOINT,
    PLACES_ENDPOINT,
    REMOTE,
    REVIEWS_ENDPOINT,
)
from tripleloom.sources.feeds import TITLE_PREDICATE

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
TRIPLE_FIELDS = {
    "s": TEXT,
    "p": TEXT,
    "o": TEXT,
    "o_kind": pa.int8(),
    "o_dt": TEXT,
    "o_lang": TEXT,
}
TABLE_SCHEMAS = {
    "triples": TRIPLE_FIELDS,
    "triple_arrivals": {"arrival_id": NUMBER, "sent_at": TIME} | TRIPLE_FIELDS,
    "endpoint_triples": {"endpoint": TEXT} | TRIPLE_FIELDS,
    "graph_versions": {"version": TEXT} | TRIPLE_FIELDS,
    "turtle_docs": {"doc_id": TEXT, "text": TEXT},
    "dump_lines": {"file_name": TEXT, "line_no": NUMBER, "line": TEXT},
    "turtle_lines": {"file_name": TEXT, "line_no": NUMBER, "line": TEXT},
    "feed_fetches": {
        "fetch_id": NUMBER,
        "url": TEXT,
        "fetched_at": TIME,
        "content": TEXT,
    },
    "asked_subjects": {"subject": TEXT},
    "search_terms": {"term_id": NUMBER, "search_term": TEXT},
    "prompt_requests": {"request_id": NUMBER, "session_id": NUMBER, "asked_at": TIME}
    | dict.fromkeys(["endpoint", "prompt", "query_text", "result_text"], TEXT),
    "documents": {"doc_id": NUMBER, "text": TEXT},
    "nation": {"n_nationkey": pa.int32(), "n_name": TEXT},
    "customer": {"c_custkey": NUMBER, "c_name": TEXT, "c_nationkey": pa.int32()}
    | {"c_acctbal": pa.float64(), "c_mktsegment": TEXT},
    "orders": {"o_orderkey": NUMBER, "o_custkey": NUMBER}
    | {"o_totalprice": pa.float64(), "o_orderdate": TIME},
    "lineitem": {"l_orderkey": NUMBER, "l_partkey": NUMBER},
}

NUMBERS = [
    *(
        typed_literal(t, "integer")
        for t in ["7", "07", "+7", "0", "-0", "500", "501", "7.0", "7\n", "٧"]
    ),
    *(
        typed_literal(t, "integer")
        for t in ["9223372036854775807", "-9223372036854775809", "9" * 400]
    ),
    *(
        typed_literal(t, "decimal")
        for t in ["7.", ".5", "-2.5", "2.5", "500.00", "", " 1", "1e3", "."]
    ),
    *(
        typed_literal(t, "decimal")
        for t in ["0.49999999999999994", "0." + "9" * 45, "-0.0000000000005"]
    ),
    *(typed_literal(t, "double") for t in ["7E0", "1.185E+02", "1d", "1e-400"]),
    *(typed_literal(t, "double") for t in ["INF", "-INF", "NaN", "+INF"]),
    *(
        typed_literal(t, "float")
        for t in ["7.5", "1e39", "0e99", "Infinity", "4503599627370497"]
    ),
]
TIMES = [
    *(
        typed_literal(t, "date")
        for t in ["2024-06-01", "2024-02-29", "1900-02-29", "0000-01-01"]
    ),
    *(
        typed_literal(t, "date")
        for t in ["0001-01-01", "1582-10-10", "2024-6-1", "2024-06-01Z"]
    ),
    *(
        typed_literal(t, "dateTime")
        for t in [
            "2024-06-01T00:00:00",
            "2024-06-01T00:00:00Z",
            "2024-06-15T10:00:00-05:00",
            "2024-05-31T23:00:00-09:30",
            "2024-07-01T01:00:00+14:00",
            "2024-06-30T23:59:59.9999999Z",
            "2024-07-01T00:00:00-00:00",
            "2024-03-10T02:30:00",
            "2024-06-15T24:00:00Z",
            "2024-06-15T10:00:00+14:01",
            "2024-06-31T10:00:00Z",
            "2024-06-15 10:00:00",
        ]
    ),
]
TEXTS = [
    *map(
        Literal,
        ["", " ", "7", " 42\n", "-3.75", "1e3", "true", "TRUE", "0", "NaN", "_:b0"],
    ),
    *map(
        Literal,
        ["Sales", "sales", 'say "a|b"\\n', "Quél\r\nQu", "a\nB", "quél\ro", "QUÉLMO"],
    ),
    *map(
        Literal,
        ["city_7\n", "Straße ΟΔΟΣ İ", "a*b~c+d e", "ｚ", "🦉 a", "x\u2028\x00\x85y"],
    ),
    *map(
        Literal,
        ["2024-06-15T10:00:00+01:00 ", KG.n1, KG.Customer, KG.catalog, "a\n\nb"],
    ),
    *(
        Literal(text, lang=tag)
        for text in ["Sales", "7"]
        for tag in ["en", "en-gb", "enm"]
    ),
    *(typed_literal(t, "boolean") for t in ["true", "1", "false", "0", "yes"]),
    typed_literal("Sales", "token"),
    Literal("odd", "no scheme"),
]
NODES = [
    *(KG[f"n{i}"] for i in range(16)),
    *(f"_:b{i}" for i in range(5)),
    *[
        KG.city_capital,
        KG.city_17,
        KG.product_staple,
        KG.catalog,
        KG.Customer,
        KG.knows,
    ],
    *[KG["🦉"], KG["ｚ"], KG["a|b"], "www.example", 'A:"quoted"\\'],
]
ALL_TERMS = NUMBERS + TIMES + TEXTS + NODES
CLASSES = [
    *[
        KG.Customer,
        KG.Customer,
        KG.Employee,
        KG.Product,
        KG.Order,
        KG.OptOut,
        KG.Division,
    ],
    *[
        KG.PriceBand,
        OWL.Class,
        RDFS.Class,
        RDF.Property,
        OWL.ObjectProperty,
        OWL.DatatypeProperty,
    ],
]
CONTACTS = [
    Literal("a"),
    Literal("A"),
    Literal("b"),
    Literal("c"),
    Literal("a", lang="en"),
]
LINK_PREDICATES = (
    "orderedBy shipTo locatedIn memberOf reportsTo address category components".split()
)

# Maps each predicate to (typical objects, maximum number of objects per subject).
VOCABULARY = {
    **{KG[name]: (NODES, 2) for name in LINK_PREDICATES},
    **{
        KG[name]: (NUMBERS, 3)
        for name in "total price weight balance creditLimit".split()
    },
    **{KG[name]: (NUMBERS, 4) for name in ["minPrice", "maxPrice"]},
    **{KG[name]: (TEXTS, 4) for name in ["tag", "street", "description"]},
    KG.contains: (NODES, 5),
    KG.knows: (NODES, 8),
    KG.orderDate: (TIMES, 4),
    KG.birthDate: (TIMES, 4),
    KG.email: (CONTACTS, 2),
    KG.phone: (CONTACTS, 1),
    KG.segment: ([Literal("retail"), Literal("trade"), Literal("trade", lang="en")], 2),
    KG.channel: ([Literal("web"), Literal("shop"), Literal("Shop")], 2),
    KG.note: (ALL_TERMS, 20),
    RDF.type: (CLASSES, 8),
    RDF.first: (ALL_TERMS, 2),
    RDF.rest: (NODES, 2),
    RDFS.label: (TEXTS, 20),
    RDFS.subClassOf: (NODES, 2),
    OWL.sameAs: (NODES, 1),
}
REMOTE_VOCABULARY = {
    RDF.type: ([REMOTE.Song, Literal(REMOTE.Song)], 2),
    RDFS.label: (
        [Literal("Brindosk Zulthe"), Literal("Brindosk Zulthe", lang="en")],
        2,
    ),
    REMOTE.performer: (NODES, 2),
    REMOTE.author: (NODES, 5),
    REMOTE.stars: (NUMBERS, 3),
    REMOTE.population: (NUMBERS, 3),
}

# Several of these documents, lines and feeds are intentionally malformed.
TURTLE_DOCS = {
    "one.ttl": '@prefix : <http://example.org/> . _:x :p [ :q (1 "a"@EN) ], <rel> . <rel> :p 07 .',
    "copy é.ttl": 'PREFIX : <http://example.org/> _:x :p [ :q (1 "a"@en) ], <rel> . <rel> :p 07 .',
    "title.ttl": '<http://news.example/1> <http://example.org/title> "One", "One" .',
    "empty.ttl": "",
    "late fault.ttl": "<a> <b> <c> . <a> <b> nowhere:c .",
    "missing.ttl": None,
}
DUMP_LINES = [
    "<a:s> <a:p> <a:o> .",
    "\t<a:s><a:p><a:\\u006F>.# the same",
    '_:x <a:p> "tab\\there \\"\\\\n\\\' \\u00E9\\U0001F989\\uFEFF"@EN-gb .',
    '_:x.y-é <a:p> "" .',
    '_:x.y-é <a:p> ""^^<http://www.w3.org/2001/XMLSchema#string> .',
    '<a:s> <a:p> "# <a:o> . $1"^^<a:type> . # comment',
    '<a:s> <a:p> "_:x" .',
    "<a:s> <a:p> _:x.",
    "",
    " \t# <a:s> <a:p> <a:o> .",
    "<a:s> <a:p> <relative> .",
    '<a:s> <a:p> "x"^^<> .',
    '<a:s> <a:p> "x"^^<relative> .',
    '<a:s> <a:p> "\\q" .',
    '<a:s> <a:p> "\\u00G1" .',
    '<a:s> <a:p> "\\uD800" .',
    '<a:s> <a:p> "\\U00110000" .',
    '<a:s> <a:p> "x"@ .',
    "<a:s> <a:p> 'x' .",
    "<a:s> <a:p> 1 .",
    "<a:s> _:p <a:o> .",
    "<a:s> <a:p> <a:o\\u0020o> .",
    "<a:s> <a:p> <a:o> . <a:s> <a:p> <a:o> .",
    "<a:s> <a:p> <a:o>",
]


def make_rss_feed(*items: str) -> str:
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    return f'<rss xmlns:m="urn:m"><channel><title>Channel</title>{items_xml}</channel></rss>'


def make_rss_item(item_id: int, title: str) -> str:
    return f"<link>http://news.example/{item_id}</link><title>{title}</title>"


FEEDS = [
    make_rss_feed(
        *(
            make_rss_item(item_id, "One" if item_id == 1 else "More")
            for item_id in range(1, 8)
        )
    ),
    make_rss_feed(
        *[
            make_rss_item(1, "Changed"),
            "<title>No link</title>",
            make_rss_item(2, " \n"),
            "",
            make_rss_item(3, "More"),
        ],
        make_rss_item(9, "Sixth"),
    ),
    make_rss_feed(
        "<m:title>No</m:title>"
        + make_rss_item(4, "\n <![CDATA[a &amp; <b>]]> &amp;amp; &#233;\u00a0 ")
    ),
    make_rss_feed(make_rss_item(5, 'A "<i>b</i>"\\&#13;\nc') + "<title>Second</title>"),
    make_rss_feed(
        "<link>_:b0</link><title>Odd</title>",
        "<link>no scheme</link><title>Odd</title>",
    ),
    '<?xml version="1.0" encoding="ISO-8859-1"?>'
    + make_rss_feed(make_rss_item(6, "Åsa 🦉")),
    '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>Atom</title>'
    '<link rel="self" href="a:self"/><link href=" a:page?a&amp;b "/></entry>'
    '<entry><title>Empty</title><link rel="alternate"/><link href="a:late"/></entry></feed>',
    '<m:feed xmlns:m="urn:m"><entry/></m:feed>',
    "<rss><item>" + make_rss_item(7, "Outside a channel") + "</item></rss>",
    '\ufeff<?xml version="1.0" encoding="Shift_JIS"?>'
    + make_rss_feed(make_rss_item(10, "嵐")),
    ' <?xml version="1.0"?>' + make_rss_feed(make_rss_item(8, "Late declaration")),
    '<!DOCTYPE rss [<!ENTITY own "Own">]>'
    + make_rss_feed(make_rss_item(11, "&own;<!-- not this -->")),
    make_rss_feed(),
    make_rss_feed(make_rss_item(8, "Cut"))[:-3],
    make_rss_feed(make_rss_item(8, "Trailing")) + "<more/>",
    make_rss_feed(make_rss_item(8, "&nbsp;")),
    "<html><body>Moved</body></html>",
    "",
    None,
]
PROMPTS = [
    None,
    "",
    "hel",
    "lo",
    "hello world",
    " \n\n  é 🦉\t",
    "<|endoftext|>",
    "it's  'll ",
]
SEARCHES = [
    "quélm.",
    "^sales$",
    "^SALES$",
    "^sales$",
    "7$",
    "^_:b",
    "",
    "🦉",
    "οδοσ",
    "(open",
    None,
]
AMOUNTS = [
    2.675,
    -0.001,
    -0.005,
    1e16,
    9e15,
    1e-7,
    1234567.125,
    float("nan"),
    float("inf"),
    None,
]


def _generate_statements(rng: random.Random, vocabulary: dict) -> list[tuple]:
    rows = [
        make_triple_row(
            subject,
            predicate,
            rng.choice(typical_objects if rng.random() < 0.85 else ALL_TERMS),
        )
        for subject in NODES
        for predicate, (typical_objects, max_count) in vocabulary.items()
        if rng.random() < 0.85
        for _ in range(rng.randint(0, max_count))
    ]
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    triples = _generate_statements(rng, VOCABULARY) + [
        make_triple_row("http://news.example/1", TITLE_PREDICATE, Literal("One")),
        make_triple_row(
            "http://news.example/2", TITLE_PREDICATE, Literal("More", lang="en")
        ),
        *(make_triple_row(KG.everything, KG.note, term) for term in ALL_TERMS),
        *(make_triple_row(node, KG.shipTo, KG.city_capital) for node in NODES[::4]),
        *(make_triple_row(node, OWL.sameAs, rng.choice(NODES)) for node in NODES[::2]),
        *(make_triple_row(node, KG.orderedBy, rng.choice(NODES[:3])) for node in NODES),
        *(
            make_triple_row(
                n, KG.orderDate, typed_literal("2024-06-02T00:00:00", "dateTime")
            )
            for n in NODES[::3]
        ),
        *(make_triple_row(node, RDF.type, KG.Division) for node in NODES[::2]),
        *(make_triple_row(node, RDF.type, KG.Product) for node in NODES[1::2]),
    ]
    incoming_rows = rng.sample(triples, 20) + rng.sample(
        _generate_statements(rng, VOCABULARY), 60
    )
    incoming_rows += incoming_rows[:30] + [
        (*row[:n], None, *row[n + 1 :]) for n, row in enumerate(incoming_rows[:6])
    ]
    arrivals = [
        (arrival_id, None, *row) for arrival_id, row in enumerate(incoming_rows)
    ]
    fetches = [
        (n, f"http://feed{n % 3}.example/%d", None, text)
        for n, text in enumerate(FEEDS)
    ]
    prompt_query_pairs = [
        (prompt, query) for prompt in PROMPTS for query in PROMPTS[:4]
    ]
    prompt_query_pairs += [(" a" * 9_999, " a"), (" a" * 10_000, " a")]
    requests = [
        (
            request_id,
            [None, 1, 2][request_id % 3],
            None,
            None,
            *pair,
            rng.choice(PROMPTS),
        )
        for request_id, pair in enumerate(prompt_query_pairs)
    ] + [(100, 3, None, None, " b" * 10_001, None, "never run")]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        None,
    ]
    return {
        "triples": triples,
        "triple_arrivals": arrivals + arrivals[::3],
        "endpoint_triples": [
            (endpoint, *row)
            for endpoint in (MUSIC_ENDPOINT, PLACES_ENDPOINT, REVIEWS_ENDPOINT)
            for row in _generate_statements(rng, REMOTE_VOCABULARY)
        ]
        + [
            (name, *make_triple_row(KG.lone, OWL.sameAs, KG.lone))
            for name in ["", "é\n/ =" * 80]
        ],
        "graph_versions": [
            (version, *row)
            for version, rows in {
                "v1": triples[40:],
                "v2": triples[:-9],
                "v3": triples[:3],
            }.items()
            for row in rows
        ],
        "turtle_docs": list(TURTLE_DOCS.items()),
        "dump_lines": [
            (name, line_no, line)
            for name, lines in {
                "all é.nt": DUMP_LINES,
                "good.nt": DUMP_LINES[:8],
                "": [""],
            }.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "turtle_lines": [
            (name, 7 * i - 20, line)
            for name, text in TURTLE_DOCS.items()
            for i, line in enumerate((text or "#").replace(" ", "\r ").split(" "))
        ][::-1],
        "feed_fetches": fetches + fetches[::2],
        "asked_subjects": [
            (s,) for s in [*NODES[::2], *NODES[::4], None, "", " " + KG.n1, KG.N1]
        ],
        "search_terms": list(enumerate(SEARCHES)),
        "prompt_requests": requests + requests[::2],
        "documents": list(enumerate(PROMPTS + PROMPTS)),
        "nation": [(1, ""), (1, ""), (1, "Other"), (2, None)],
        "customer": [
            (n, ["A", None][n % 2], [1, None, 9][n % 3], x, "")
            for n, x in enumerate(AMOUNTS)
        ],
        "orders": [
            (n, [1, None][n % 2], x, timestamps[n % 3]) for n, x in enumerate(AMOUNTS)
        ],
        "lineitem": [(1, 1), (1, 1), (1, None), (99, -2)],
    }


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)


def write(folder: Path, *, seed: int = 1, empty: bool = False) -> str:
    for name, rows in _generate_tables(seed).items():
        write_table(folder / f"{name}.parquet", name, [] if empty else rows)
    return str(folder)
