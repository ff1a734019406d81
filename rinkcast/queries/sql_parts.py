"""DuckDB SQL fragments shared by multiple queries.

These reference implementations favour simplicity over scalability and never run on Spark.
Functions return either a SELECT over the given relation or an expression over the given columns.
"""

from rinkcast.schemas import MODEL_INPUTS_SCHEMA

DISTINCT_LABELLED_FORECASTS = (
    "(SELECT DISTINCT * FROM predictions WHERE label IN (0, 1) AND p BETWEEN 0 AND 1)"
)
DISTINCT_STATES = "(SELECT DISTINCT * FROM game_states)"
DISTINCT_SHOTS = "(SELECT DISTINCT * FROM shots)"
TIMED_FEED = """(
    SELECT DISTINCT *, home_team_goals - away_team_goals AS score_differential
    FROM shot_feed WHERE period IS NOT NULL AND time_elapsed IS NOT NULL
)"""
SEASON_FILES = """(
    SELECT file_name, delivered_at,
        string_split_regex(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') AS lines
    FROM shot_files WHERE starts_with(file_name, 'shots_') AND ends_with(file_name, '.csv')
)"""

# One row per data line of a season file, with list columns `header` and `fields`.
SEASON_LINES = f"""(
    SELECT file_name, header,
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (
        SELECT file_name, string_split(lower(lines[1]), ',') AS header, unnest(lines[2:]) AS line
        FROM {SEASON_FILES}
    ) WHERE line <> ''
)"""

_EPSILON = "2.220446049250313e-16"


def parse_as(text_expr: str, data_type: str) -> str:
    """Parse the raw string `text_expr` as `data_type`, yielding null if it is empty or invalid."""
    if data_type == "string":
        return f"nullif({text_expr}, '')"
    trimmed = f"trim({text_expr}, ' ')"
    is_number = f"regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"try_cast({trimmed} AS double)"
    finite_value = f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"
    if data_type == "double":
        return finite_value
    if data_type == "boolean":
        literal_cases = "WHEN 'true' THEN true WHEN 'false' THEN false"
        return f"CASE lower({trimmed}) {literal_cases} ELSE {finite_value} <> 0 END"
    return f"CASE WHEN {finite_value} = floor({value}) THEN try_cast({value} AS {data_type}) END"


def value_profile(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{column}' AS column_name, count(x) AS n_filled, count(*) - count(x) AS n_null,
            count(*) FILTER (x = 0) AS n_zero, count(*) FILTER (x > 0) AS n_positive,
            count(DISTINCT if(x = 0, 0, x)) AS n_distinct,
            min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
        FROM (SELECT {column}::double AS x FROM {table})""" for column in columns)


def strength_state(home: str, away: str) -> str:
    return f"""CASE
        WHEN NOT coalesce({home} BETWEEN 3 AND 6 AND {away} BETWEEN 3 AND 6, false) THEN 'UNKNOWN'
        WHEN {home} = 6 THEN '6v5_HOME' WHEN {away} = 6 THEN '5v6_AWAY'
        WHEN {home} = {away} THEN {home} || 'v' || {away}
        WHEN {home} > {away} THEN '5v4_HOME' ELSE '5v4_AWAY' END"""


def with_situation_columns(shots: str) -> str:
    """Add game key, stage, clock and strength columns to `shots`."""
    skater_counts = (
        "coalesce(home_skaters_on_ice, 5)",
        "coalesce(away_skaters_on_ice, 5)",
    )
    return f"""
        SELECT *, season::bigint * 100000 + game_id AS game_id_unique,
            CASE WHEN period <= 3 THEN 'REG' WHEN is_playoff_game THEN 'PLAYOFF_OT'
                ELSE 'RS_OT_3V3' END AS game_state,
            time_elapsed AS game_seconds_elapsed,
            greatest(0, least(1200, time_elapsed - (period - 1) * 1200)) AS time_in_period_seconds,
            time_in_period_seconds / 60 AS time_in_period_minutes,
            if(period <= 3, 3600 - time_elapsed, greatest(0, 9600 - time_elapsed))
                AS game_seconds_remaining,
            greatest(0, least(1, game_seconds_remaining / 3600)) AS time_decay_factor,
            {strength_state(*skater_counts)} AS strength_state,
            strength_state = '5v5' AS is_even_strength,
            strength_state IN ('5v4_HOME', '5v4_AWAY') AS is_power_play,
            strength_state IN ('6v5_HOME', '5v6_AWAY') AS is_empty_net,
            strength_state = '3v3' AS is_3v3
        FROM {shots}"""


def timelines(shots: str, *, past_only: bool = False) -> str:
    """Add cumulative and rolling totals to deduplicated `shots` via a self-join on the game key."""
    up_to_current_shot = "(b.time_elapsed, b.shot_id) <= (a.time_elapsed, a.shot_id)"
    upper_bound = (
        up_to_current_shot if past_only else "b.time_elapsed <= a.time_elapsed"
    )
    agg_exprs = []
    for side in ("home", "away"):
        window_conditions = {f"cumulative_{side}_{{}}": up_to_current_shot}
        for minutes in (2, 5):
            in_window = (
                f"{upper_bound} AND b.time_elapsed >= a.time_elapsed - {minutes * 60}"
            )
            window_conditions[f"{{}}_last_{minutes}min_{side}"] = in_window
        for alias_template, condition in window_conditions.items():
            filter_clause = f"FILTER (b.team = '{side.upper()}' AND {condition})"
            agg_exprs.append(
                f"(count(*) {filter_clause})::int AS {alias_template.format('shots')}"
            )
            agg_exprs.append(
                f"coalesce(sum(b.x_goal) {filter_clause}, 0) AS {alias_template.format('xg')}"
            )
    return f"""
        SELECT * FROM {shots} JOIN (
            SELECT season, game_id, a.shot_id, {", ".join(agg_exprs)}
            FROM {shots} a JOIN {shots} b USING (season, game_id) GROUP BY 1, 2, 3
        ) USING (season, game_id, shot_id)"""


def model_inputs(states: str) -> str:
    """Add the train/test split and derived model features to `states`."""
    return f"""
        SELECT *, if(season < 2024, 'train', 'test') AS split,
            cumulative_home_xg - cumulative_away_xg AS xg_differential,
            cumulative_home_shots - cumulative_away_shots AS shot_differential,
            game_seconds_remaining / 3600 AS time_remaining_normalized,
            (game_seconds_remaining < 300)::int AS is_late_game,
            (abs(score_differential) <= 1)::int AS is_close_game,
            (period = 1)::int AS is_period_1, (period = 2)::int AS is_period_2,
            (period >= 3)::int AS is_period_3plus,
            if(time_elapsed > 0, time_elapsed / 3600, 0) AS game_phase,
            score_differential * time_remaining_normalized AS score_time_interaction,
            xg_differential * time_remaining_normalized AS xg_time_interaction,
            is_late_game * is_close_game AS is_clutch_moment,
            is_power_play::int * score_differential AS powerplay_score_interaction
        FROM {states}"""


def model_input_by_name(feature_col: str) -> str:
    """Look up each row's value for the numeric feature named in `feature_col`, defaulting to 0."""
    cases = (
        f"WHEN '{name}' THEN {name}::double"
        for name, data_type in MODEL_INPUTS_SCHEMA.items()
        if data_type != "string"
    )
    return f"coalesce(CASE {feature_col} {' '.join(cases)} END, 0)"


def tree_scores(rows: str) -> str:
    """Score deduplicated `rows` with each stored tree model, adding `model`, `margin` and `p`."""
    return f"""
        WITH RECURSIVE walk AS (
            SELECT r.*, n.node_id FROM {rows} r, model_nodes n WHERE n.node_depth = 0
            UNION ALL
            SELECT w.* REPLACE (
                if({model_input_by_name("n.feature")} < n.threshold, n.yes_id, n.no_id) AS node_id)
            FROM walk w JOIN model_nodes n ON n.node_id = w.node_id WHERE n.feature IS NOT NULL
        )
        SELECT *, 1 / (1 + exp(-margin)) AS p FROM (
            SELECT w.* EXCLUDE (node_id), n.model, sum(n.leaf_value) AS margin
            FROM walk w JOIN model_nodes n ON n.node_id = w.node_id GROUP BY ALL
        )"""


def log_loss(p: str) -> str:
    """Compute the mean log loss of the probabilities `p` against `label`."""
    clipped_p = f"least(greatest({p}, {_EPSILON}), 1 - {_EPSILON})"
    return f"-avg(ln(if(label = 1, {clipped_p}, 1 - {clipped_p})))"


def binary_metrics(forecasts: str, group_cols: str) -> str:
    """Compute binary classification metrics per group, using the rank-sum formula for ROC AUC."""
    return f"""
        SELECT {group_cols}, n, log_loss, brier,
            (ranks - wins * (wins + 1) / 2) / nullif(wins * (n - wins), 0) AS roc_auc,
            (tp + tn) / n AS accuracy,
            coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
            coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
            coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
            coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
        FROM (
            SELECT {group_cols}, count(*) AS n, {log_loss("p")} AS log_loss, avg((p - label) ^ 2) AS brier,
                sum(label) AS wins, sum(label * midrank) AS ranks,
                count(*) FILTER (p >= 0.5 AND label = 1) AS tp,
                count(*) FILTER (p >= 0.5 AND label = 0) AS fp,
                count(*) FILTER (p < 0.5 AND label = 0) AS tn,
                count(*) FILTER (p < 0.5 AND label = 1) AS fn
            FROM (
                SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY p)
                    + (count(*) OVER (PARTITION BY {group_cols}, p) - 1) / 2 AS midrank
                FROM {forecasts}
            ) GROUP BY {group_cols}
        )"""


# Bin number of `p` among ten equal-width bins, with an inclusive upper or lower bound respectively.
UPPER_CLOSED_BIN = "(1 + len([k FOR k IN range(1, 10) IF p > k / 10]))::int"
LOWER_CLOSED_BIN = "(1 + len([k FOR k IN range(1, 11) IF p >= k / 10]))::int"


def calibration_errors(forecasts: str, group_cols: str) -> str:
    return f"""
        SELECT {group_cols}, n, coalesce(missed, 0) / n AS ece, ece_standard, mce
        FROM (
            SELECT {group_cols}, sum(size)::bigint AS n, sum(size * gap) / sum(size) AS ece_standard,
                max(gap) AS mce
            FROM (
                SELECT {group_cols}, count(*) AS size, abs(avg(label) - avg(p)) AS gap
                FROM {forecasts} GROUP BY {group_cols}, {UPPER_CLOSED_BIN}
            ) GROUP BY {group_cols}
        ) LEFT JOIN (
            SELECT {group_cols}, sum(gap) AS missed
            FROM (
                SELECT {group_cols}, count(*) * abs(avg(((label = 1) = (p > 0.5))::int) - avg(p)) AS gap
                FROM {forecasts} WHERE p < 1 GROUP BY {group_cols}, {LOWER_CLOSED_BIN}
            ) GROUP BY {group_cols}
        ) USING ({group_cols})"""


def isotonic(fit_data: str, target: str) -> str:
    """Fit isotonic regression per model on `fit_data` and add `calibrated_p` to `target`.

    The fitted values are the slopes of the lower convex hull of cumulative wins against cumulative
    forecast counts. A recursive CTE builds the hull one vertex at a time.
    """
    return f"""
        WITH RECURSIVE sums AS (
            SELECT model, p, (sum(count(*)) OVER w)::bigint AS x, (sum(sum(label)) OVER w)::bigint y
            FROM {fit_data} GROUP BY model, p WINDOW w AS (PARTITION BY model ORDER BY p)
        ), hull AS (
            SELECT DISTINCT model, 0::bigint AS x, 0::bigint AS y, 0::double AS slope FROM sums
            UNION ALL
            SELECT model, corner.x, corner.y, corner.slope FROM (
                SELECT s.model, min({{'slope': (s.y - h.y) / (s.x - h.x), 'far': -s.x,
                    'x': s.x, 'y': s.y}}) AS corner
                FROM hull h JOIN sums s ON s.model = h.model AND s.x > h.x GROUP BY s.model
            )
        ), knots AS (
            SELECT s.model, s.p, h.slope AS fit
            FROM sums s ASOF JOIN hull h ON s.model = h.model AND s.x <= h.x
        )
        SELECT t.*, coalesce(
            lo.fit + (hi.fit - lo.fit) * (t.p - lo.p) / (hi.p - lo.p), lo.fit, hi.fit
        ) AS calibrated_p
        FROM {target} t
        ASOF LEFT JOIN knots lo ON t.model = lo.model AND t.p >= lo.p
        ASOF LEFT JOIN knots hi ON t.model = hi.model AND t.p < hi.p
        WHERE coalesce(lo.fit, hi.fit) IS NOT NULL"""


def sigmoid(fit_data: str, target: str) -> str:
    """Fit a sigmoid per model on `fit_data` by Newton's method and add `calibrated_p` to `target`."""
    return f"""
        WITH RECURSIVE newton AS (
            SELECT model, 0 AS step, 0::double AS a, 0::double AS b FROM {fit_data} GROUP BY model
            HAVING min(p) FILTER (label = 1) < max(p) FILTER (label = 0)
                AND min(p) FILTER (label = 0) < max(p) FILTER (label = 1)
            UNION ALL
            SELECT model, step + 1, a + (hbb * ga - hab * gb) / (haa * hbb - hab * hab),
                b + (haa * gb - hab * ga) / (haa * hbb - hab * hab)
            FROM (
                SELECT model, step, a, b, sum((label - q) * p) AS ga, sum(label - q) AS gb,
                    sum(q * (1 - q) * p * p) AS haa, sum(q * (1 - q) * p) AS hab,
                    sum(q * (1 - q)) AS hbb
                FROM (
                    SELECT n.*, f.p, f.label, 1 / (1 + exp(-a * f.p - b)) AS q
                    FROM newton n JOIN {fit_data} f ON f.model = n.model WHERE step < 25
                ) GROUP BY ALL
            )
        )
        SELECT t.*, 1 / (1 + exp(-a * t.p - b)) AS calibrated_p
        FROM {target} t JOIN newton n ON n.model = t.model AND step = 25"""


def nearest_states(moments: str) -> str:
    """Inner join each row of deduplicated `moments` to its game's nearest state in time."""
    return f"""
        SELECT * FROM {moments} m JOIN {DISTINCT_STATES} s USING (game_id_unique)
        WHERE game_minute IS NOT NULL
        QUALIFY rank() OVER (
            PARTITION BY game_id_unique, game_minute
            ORDER BY abs(time_elapsed - 60 * game_minute::bigint), time_elapsed, shot_id) = 1"""
