"""What some of the queries compute, stated in DuckDB's SQL over the same tables. The tests compare the two."""

from importlib.resources import files


def statement(name: str) -> str:
    """The text of ``<name>.sql``."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
