"""Table schemas, declared as ordered mappings of column name to Spark SQL type."""

from rinkcast.export_columns import SOURCE_COLUMNS, SOURCE_HEADERS

ColumnTypes = dict[str, str]

# Game and shot IDs reset each season, so the season is part of every key.
GAME_ID_COLUMNS = ("season", "game_id")
SHOT_KEY_COLUMNS = (*GAME_ID_COLUMNS, "shot_id")
GAME_KEY = "game_id_unique"
STATE_KEY_COLUMNS = (GAME_KEY, "shot_id")
FEATURE_KEY_COLUMNS = ("split", *STATE_KEY_COLUMNS)
PLAY_ORDER = ("time_elapsed", "shot_id")
TARGET = "target_home_win"
SIDES = ("home", "away")

SHOT_FILES_SCHEMA: ColumnTypes = {
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
    "content": "string",
}

RAW_SHOTS_SCHEMA: ColumnTypes = dict.fromkeys(SOURCE_HEADERS, "string")

CLEANED_SHOTS_SCHEMA: ColumnTypes = {
    **{column.name: column.type for column in SOURCE_COLUMNS},
    "is_toi_data_unavailable": "boolean",
    "game_state": "string",
    "game_seconds_elapsed": "int",
    "time_in_period_seconds": "int",
    "time_in_period_minutes": "double",
    "game_seconds_remaining": "int",
    "time_decay_factor": "double",
    "strength_state": "string",
    "is_even_strength": "boolean",
    "is_power_play": "boolean",
    "is_empty_net": "boolean",
    "is_3v3": "boolean",
    "game_id_unique": "bigint",
    "target_home_win": "boolean",
}

SHOTS_SCHEMA: ColumnTypes = {
    "shot_id": "bigint",
    "game_id": "bigint",
    "season": "int",
    "is_playoff_game": "boolean",
    "home_team_won": "boolean",
    "time_elapsed": "int",
    "period": "int",
    "home_team_code": "string",
    "away_team_code": "string",
    "team": "string",
    "team_code": "string",
    "home_team_goals": "int",
    "away_team_goals": "int",
    "event": "string",
    "is_goal": "boolean",
    "shot_type": "string",
    "x_coord": "double",
    "y_coord": "double",
    "shot_distance": "double",
    "shot_angle": "double",
    "x_goal": "double",
    "home_skaters_on_ice": "int",
    "away_skaters_on_ice": "int",
    "shooter_player_id": "bigint",
    "shooter_name": "string",
    "goaltender_player_id": "bigint",
}

SHOT_CORRECTIONS_SCHEMA: ColumnTypes = {
    "correction_id": "bigint",
    "issued_at": "timestamp_ntz",
    "is_deleted": "boolean",
    **SHOTS_SCHEMA,
}

SHOT_FEED_SCHEMA: ColumnTypes = {
    "shot_id": "bigint",
    "game_id": "bigint",
    "season": "int",
    "event_ts": "timestamp_ntz",
    "sent_at": "timestamp_ntz",
    "is_playoff_game": "boolean",
    "period": "int",
    "time_elapsed": "int",
    "time_remaining_seconds": "int",
    "home_team_code": "string",
    "away_team_code": "string",
    "team": "string",
    "home_team_goals": "int",
    "away_team_goals": "int",
    "is_goal": "boolean",
    "x_goal": "double",
    "home_skaters_on_ice": "int",
    "away_skaters_on_ice": "int",
}

# Output schema of the game state builder.
BUILT_STATES_SCHEMA: ColumnTypes = {
    "game_id": "bigint",
    "game_id_unique": "bigint",
    "shot_id": "bigint",
    "season": "int",
    "is_playoff_game": "boolean",
    "period": "int",
    "time_elapsed": "int",
    "game_seconds_elapsed": "int",
    "time_in_period_seconds": "int",
    "time_in_period_minutes": "double",
    "game_seconds_remaining": "int",
    "home_team_code": "string",
    "away_team_code": "string",
    "home_team_goals": "int",
    "away_team_goals": "int",
    "score_differential": "int",
    "strength_state": "string",
    "game_state": "string",
    "is_even_strength": "boolean",
    "is_power_play": "boolean",
    "is_empty_net": "boolean",
    "is_3v3": "boolean",
    "x_coord": "double",
    "y_coord": "double",
    "shot_distance": "double",
    "shot_angle": "double",
    "cumulative_home_xg": "double",
    "cumulative_away_xg": "double",
    "xg_differential": "double",
    "cumulative_home_shots": "int",
    "cumulative_away_shots": "int",
    "shot_differential": "int",
    "shots_last_2min_home": "int",
    "shots_last_2min_away": "int",
    "shots_last_5min_home": "int",
    "shots_last_5min_away": "int",
    "target_home_win": "boolean",
}

# The archived subset of the game state columns; downstream jobs need only these.
GAME_STATES_SCHEMA: ColumnTypes = {
    "game_id_unique": "bigint",
    "shot_id": "bigint",
    "game_id": "bigint",
    "season": "int",
    "is_playoff_game": "boolean",
    "period": "int",
    "time_elapsed": "int",
    "game_seconds_remaining": "int",
    "home_team_code": "string",
    "away_team_code": "string",
    "home_team_goals": "int",
    "away_team_goals": "int",
    "score_differential": "int",
    "strength_state": "string",
    "is_even_strength": "boolean",
    "is_power_play": "boolean",
    "is_empty_net": "boolean",
    "cumulative_home_xg": "double",
    "cumulative_away_xg": "double",
    "cumulative_home_shots": "int",
    "cumulative_away_shots": "int",
    "target_home_win": "boolean",
}

# All features available to a model. IDs, the season and the label are never inputs.
MODEL_INPUTS_SCHEMA: ColumnTypes = {
    "period": "int",
    "time_elapsed": "int",
    "game_seconds_remaining": "int",
    "is_playoff_game": "boolean",
    "score_differential": "int",
    "strength_state": "string",
    "is_even_strength": "boolean",
    "is_power_play": "boolean",
    "is_empty_net": "boolean",
    "xg_differential": "double",
    "shot_differential": "int",
    "time_remaining_normalized": "double",
    "is_late_game": "int",
    "is_close_game": "int",
    "is_period_1": "int",
    "is_period_2": "int",
    "is_period_3plus": "int",
    "game_phase": "double",
    "score_time_interaction": "double",
    "xg_time_interaction": "double",
    "is_clutch_moment": "int",
    "powerplay_score_interaction": "int",
}

NUMERIC_INPUTS = tuple(
    name for name, dtype in MODEL_INPUTS_SCHEMA.items() if dtype in ("int", "double")
)

FEATURE_ROWS_SCHEMA: ColumnTypes = {
    "game_id_unique": "bigint",
    "shot_id": "bigint",
    "split": "string",
    "game_id": "bigint",
    "season": "int",
    "target_home_win": "boolean",
    **MODEL_INPUTS_SCHEMA,
}

PREDICTIONS_SCHEMA: ColumnTypes = {
    "game_id_unique": "bigint",
    "shot_id": "bigint",
    "model": "string",
    "split": "string",
    "label": "int",
    "p": "double",
}

MOMENT_REQUESTS_SCHEMA: ColumnTypes = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "game_id_unique": "bigint",
    "game_minute": "int",
}

MODEL_NODES_SCHEMA: ColumnTypes = {
    "node_id": "bigint",
    "model": "string",
    "tree_no": "int",
    "node_depth": "int",
    "feature": "string",
    "threshold": "double",
    "yes_id": "bigint",
    "no_id": "bigint",
    "leaf_value": "double",
    "gain": "double",
    "cover": "double",
}

MODEL_TERMS_SCHEMA: ColumnTypes = {
    "feature": "string",
    "center": "double",
    "spread": "double",
    "coefficient": "double",
}

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "shot_files": SHOT_FILES_SCHEMA,
    "raw_shots": RAW_SHOTS_SCHEMA,
    "shots": SHOTS_SCHEMA,
    "shot_corrections": SHOT_CORRECTIONS_SCHEMA,
    "shot_feed": SHOT_FEED_SCHEMA,
    "game_states": GAME_STATES_SCHEMA,
    "feature_rows": FEATURE_ROWS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "moment_requests": MOMENT_REQUESTS_SCHEMA,
    "model_nodes": MODEL_NODES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
}


def to_ddl(schema: ColumnTypes) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def find_missing_columns(actual: ColumnTypes, expected: ColumnTypes) -> list[str]:
    """Return the expected columns that are missing from the actual schema."""
    return [name for name in expected if name not in actual]


def find_mistyped_columns(actual: ColumnTypes, expected: ColumnTypes) -> list[str]:
    """Return the columns whose actual type differs from the expected type."""
    return [
        name for name, dtype in expected.items() if actual.get(name, dtype) != dtype
    ]
