"""Brute-force DuckDB SQL reference implementations that tests compare with some jobs' output."""

from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    file_names = (path.name for path in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_statement(job: str) -> str:
    return resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
