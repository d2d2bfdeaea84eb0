"""Reference implementations of each job in plain DuckDB SQL, not optimized for scale.

`sql/<job>.sql` reads the landing tables by name, along with the cleaned tables defined in
`sql/_cleaned_tables.sql`. Two macros are expanded here so that each statement is self-contained.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_SQL_MACROS = {
    # DuckDB has no UTF-16 encoding, so convert each character to one or two little-endian code units manually.
    ".hashed()": (
        ".regexp_extract_all('(?s).').list_transform(lambda c: unicode(c))"
        ".list_transform(lambda p: if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + p % 1024])).flatten()"
        ".list_transform(lambda u: printf('%02x%02x', u % 256, u // 256))"
        ".array_to_string('').concat('').unhex().md5().upper()"
    ),
    ".as_text()": ".strftime('%Y-%m-%d %H:%M:%S.%f')",
}


def load_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Return each SQL file's expanded statement, keyed by file stem. Files starting with `_` are skipped."""
    return {
        path.stem: expand_query(path.read_text())
        for path in sorted(sql_dir.glob("[!_]*.sql"))
    }


def expand_query(query: str) -> str:
    """Prepend the cleaned table definitions to a query and expand its macros."""
    statement = (
        f"{(SQL_FOLDER / '_cleaned_tables.sql').read_text()}SELECT * FROM (\n{query})"
    )
    for macro, expansion in _SQL_MACROS.items():
        statement = statement.replace(macro, expansion)
    return statement
