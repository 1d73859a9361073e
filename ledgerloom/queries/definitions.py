"""The results of the queries stated in DuckDB SQL, against which the tests compare them.

A statement expects the tables as views under their names. Within a file, ``$name`` stands for the
subquery in ``name.sql``. DuckDB divides decimals as floats, so a rounded quotient is written as a
whole-number division that keeps one digit more than is wanted.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files("ledgerloom.queries") / "sql"


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    subqueries = {
        used: f"(\n{load_sql_definition(used)})" for used in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
