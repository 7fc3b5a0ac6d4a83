"""Column expressions shared by loaders and reports."""

from gamelake.functions.columns import (
    build_label,
    cs_per_min,
    game_mode,
    local_wall_time,
    match_datetime,
    normalize_name,
    patch_id,
    rate,
    rune_label,
    time_label,
    total_cs,
    win_flag,
)

__all__ = [
    "build_label",
    "cs_per_min",
    "game_mode",
    "local_wall_time",
    "match_datetime",
    "normalize_name",
    "patch_id",
    "rate",
    "rune_label",
    "time_label",
    "total_cs",
    "win_flag",
]
