from halfstar.sources.lines import (
    accepted_ratings,
    parse_film_lines,
    parse_rating_lines,
    resolve_film_lines,
)
from halfstar.sources.tables import (
    FILMS_SCHEMA,
    RATINGS_SCHEMA,
    read_films_table,
    read_lines_table,
    read_ratings_table,
    read_table,
    read_text_lines,
    table_path,
)

__all__ = [
    "FILMS_SCHEMA",
    "RATINGS_SCHEMA",
    "accepted_ratings",
    "parse_film_lines",
    "parse_rating_lines",
    "read_films_table",
    "read_lines_table",
    "read_ratings_table",
    "read_table",
    "read_text_lines",
    "resolve_film_lines",
    "table_path",
]
