"""Reference DuckDB SQL that tests run to get each query's expected result. Written for clarity, not scale."""

import re
from importlib.resources import files


def load_spec_sql(name: str) -> str:
    """The statement named like ``"delivery/speed"``, with each ``${domain/name}`` replaced by that statement."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: load_spec_sql(match[1]), sql)


def has_spec(name: str) -> bool:
    """Return whether a query has a SQL spec. Approximations and fitted models have no exact expected result."""
    return files(__package__).joinpath(f"{name}.sql").is_file()
