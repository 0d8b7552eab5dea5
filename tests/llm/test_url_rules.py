import random
import re
from hashlib import sha256
from itertools import count

from tests.llm.samples import with_clashes
from tests.support import row_multiset, get_physical_plan
from tripleloom.frames import create_local_df
from tripleloom.llm.jobs import URL_RULES
from tripleloom.llm.url_rules import judge_urls


def apply_url_rules(spark, pages, rules, **options):
    pages = create_local_df(spark, list(pages), "page_id long, url string")
    rules = create_local_df(spark, rules, "host string, path string, verdict string")
    return judge_urls(with_clashes(pages), rules, **options).drop("url")


def test_known_urls_get_expected_verdicts(spark):
    cases = [
        (
            "https://A.Example.ORG/es/X?q=/#f",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        (
            "x://" + "a." * 10**5 + "org/" + "b" * 10**6,
            "a." * 10**5 + "org",
            "/" + "b" * 10**6,
            "org/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = apply_url_rules(spark, enumerate(case[0] for case in cases), URL_RULES)
    assert row_multiset(result) == row_multiset(
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_many_rules_match_brute_force_without_broadcast(spark, as_if_large):
    rng = random.Random(1)

    def generate_address(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("x/y", k=rng.randrange(max_parts)))

    rules = [(*generate_address(4), rng.choice(["allow", "block"])) for _ in range(80)]
    addresses = [generate_address(6) for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = enumerate(f"http://{host}{path}" for host, path in addresses)
    result = apply_url_rules(spark, pages, rules, default="block")
    assert row_multiset(result) == row_multiset(expected)
    assert "Broadcast" not in get_physical_plan(result)


def test_hash_prefix_collision_does_not_match(spark):
    hosts_by_prefix = {}
    for host in (f"h{i}" for i in count()):
        colliding_host = hosts_by_prefix.setdefault(
            sha256(f"{host}?/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    result = apply_url_rules(
        spark,
        [(0, f"x://{host}/"), (1, f"x://{colliding_host}/")],
        [(colliding_host, "/", "block")],
    )
    assert row_multiset(result.select("page_id", "verdict")) == row_multiset(
        [(0, "allow"), (1, "block")]
    )


def test_handles_invalid_rules_nulls_and_duplicate_rows(spark):
    rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
        ("B", None, "block"),
    ]
    pages = [(None, "x://a/"), (1, "x://b"), (1, "x://b"), (1, "x://a/")]
    expected = [
        (None, "a", "/", None, "allow"),
        (1, "b", "", "b", "block"),
        (1, "a", "/", None, "allow"),
    ]
    assert row_multiset(apply_url_rules(spark, pages, rules)) == row_multiset(expected)
    assert row_multiset(apply_url_rules(spark, pages[:1], [])) == row_multiset(
        expected[:1]
    )
