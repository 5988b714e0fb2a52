from halfstar.functions.columns import (
    RATING_SCALE,
    centered_bin,
    draw_hash,
    genre_list,
    on_scale,
    release_year,
    snap,
)

__all__ = [
    "RATING_SCALE",
    "centered_bin",
    "draw_hash",
    "genre_list",
    "on_scale",
    "release_year",
    "snap",
]
