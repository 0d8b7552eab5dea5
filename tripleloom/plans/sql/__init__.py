"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

Each job has one file, which queries the input tables as views. ``_graph.sql`` defines the shared
relations, and placeholders such as ``{kg}`` and ``{rdf}`` expand to namespace IRIs.
"""

from __future__ import annotations

from importlib.resources import files

from tripleloom.plans.inputs import KG, REMOTE
from tripleloom.vocabulary import OWL, RDF, RDFS, XSD

_NAMESPACES = {
    "kg": KG,
    "rem": REMOTE,
    "rdf": RDF,
    "rdfs": RDFS,
    "owl": OWL,
    "xsd": XSD,
}


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = (path.name for path in files(__package__).iterdir())
    return sorted(
        n.removesuffix(".sql") for n in file_names if n.endswith(".sql") and n[0] != "_"
    )


def build_statement(name: str) -> str:
    """Build the complete, executable SQL statement for a job."""
    shared_sql, job_sql = (
        files(__package__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in ("_graph", name)
    )
    statement = f"{shared_sql}SELECT * FROM (\n{job_sql})"
    for prefix, namespace in _NAMESPACES.items():
        statement = statement.replace(f"{{{prefix}}}", str(namespace))
    return statement
