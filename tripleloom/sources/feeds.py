"""Parse fetched RSS and Atom documents into title triples, in batch or streaming mode."""

from functools import lru_cache, partial
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    format_string,
    posexplode_outer,
    when,
)

from tripleloom.functions import terms
from tripleloom.sources.records import triples_from_records
from tripleloom.workers import Rows, map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

TITLE_PREDICATE = "http://example.org/title"
DEFAULT_MAX_ENTRIES = 5

_PARSED_SCHEMA = (
    "fetch_id bigint, url string, format string, entries int, "
    "taken array<struct<link string, title string>>, fault string, content string"
)
_WHITESPACE = " \t\n\r"


def _parse_xml_root(content: str) -> Element:
    # Spark's from_xml is not designed to validate documents, and its xpath fails on malformed XML.
    # Expat checks well-formedness, keeps namespace prefixes and does not fetch external entities.
    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(content, True)
    return builder.close()


def _get_child_text(entry: Element, name: str) -> str:
    child = entry.find(name)
    return "" if child is None else "".join(child.itertext()).strip(_WHITESPACE)


def _get_atom_link(entry: Element) -> str:
    alternate_links = (
        link
        for link in entry.findall("link")
        if link.get("rel", "alternate") == "alternate"
    )
    return next((link.get("href", "") for link in alternate_links), "").strip(
        _WHITESPACE
    )


def _parse_feed(content: str | None, max_entries: int | None) -> dict:
    empty_result = {"entries": 0, "taken": []}
    if content is None:
        return empty_result | {"format": "missing", "fault": "The fetch failed"}
    try:
        root = _parse_xml_root(content)
    except expat.ExpatError as error:
        return empty_result | {
            "format": "broken",
            "fault": f"Not well-formed XML: {error}",
        }
    if root.tag == "rss":
        feed_format, entries, get_link = (
            "rss",
            root.findall("channel/item"),
            partial(_get_child_text, name="link"),
        )
    elif root.tag == "feed":
        feed_format, entries, get_link = "atom", root.findall("entry"), _get_atom_link
    else:
        return empty_result | {
            "format": "other",
            "fault": f"Not a feed but <{root.tag}>",
        }
    selected_entries = [
        (get_link(entry), _get_child_text(entry, "title"))
        for entry in entries[:max_entries]
    ]
    return {
        "format": feed_format,
        "entries": len(entries),
        "taken": selected_entries,
        "content": None,
    }


def _parse_feed_partition(fetches: Rows, max_entries: int | None) -> Rows:
    # Cache parse results, since a feed is often unchanged between fetches.
    parse_cached = lru_cache(maxsize=64)(_parse_feed)
    return (fetch | parse_cached(fetch["content"], max_entries) for fetch in fetches)


def parse_fetches(
    fetches: DataFrame, max_entries: int | None = DEFAULT_MAX_ENTRIES
) -> DataFrame:
    """Parse each fetch into its ``format``, ``entries`` count and first entries (``taken``).

    An invalid feed gets an error message in ``fault``. Only invalid feeds retain their ``content``.
    """
    parse_partition = partial(_parse_feed_partition, max_entries=max_entries)
    return map_rows(
        fetches.select("fetch_id", "url", "content"), parse_partition, _PARSED_SCHEMA
    )


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per selected entry or unparseable document, with a ``reason`` if rejected."""
    reason = (
        when(col("fault").isNotNull(), col("fault"))
        .when(col("entry.link") == "", "The entry has no link")
        .when(col("entry.title") == "", "The entry has no title")
    )
    position = expr("index + 1 AS position")
    return (
        parsed_df.select("*", posexplode_outer("taken").alias("index", "entry"))
        .where("entry IS NOT NULL OR fault IS NOT NULL")
        .select(
            "fetch_id", "url", position, "entry.*", reason.alias("reason"), "content"
        )
    )


def build_title_triples(entries_df: DataFrame) -> DataFrame:
    """Build a triple from link to title for each valid entry, without deduplicating."""
    valid_df = entries_df.where("reason IS NULL")
    return triples_from_records(
        valid_df, col("link"), {TITLE_PREDICATE: terms.literal(col("title"))}
    )


def get_rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return the incomplete entries and unparseable documents to quarantine."""
    return entries_df.where("reason IS NOT NULL")


def build_fetch_report(parsed_df: DataFrame) -> DataFrame:
    """Report the format and the total, selected and rejected entry counts per distinct fetch."""
    selected_count = array_size("taken")
    message = format_string(
        "Added %d entries from %s to feed_graph", selected_count, "url"
    )
    return parsed_df.select(
        "fetch_id",
        "url",
        "format",
        "entries",
        selected_count.alias("taken"),
        expr(
            "array_size(filter(taken, entry -> '' IN (entry.link, entry.title))) AS rejected"
        ),
        when(~col("format").isin("missing", "broken"), message).alias("message"),
    ).distinct()
