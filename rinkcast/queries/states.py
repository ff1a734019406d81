"""Queries that validate and summarize stored game states."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators import state_checks
from rinkcast.operators.moments import empirical_win_rates
from rinkcast.operators.profiles import value_profile
from rinkcast.plans import validation
from rinkcast.queries import sql_parts as sql
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import load_table, table_path


def game_integrity_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List games with a non-monotonic clock, missing periods, or decreasing or implausible scores."""
    audit_df = state_checks.audit_games(load_table(spark, data_dir, "game_states"))
    return state_checks.integrity_issues(audit_df)


GAME_INTEGRITY_ISSUES_SQL = f"""
    WITH judged AS (
        SELECT game_id_unique, shot_id,
            time_elapsed < lag(time_elapsed) OVER (PARTITION BY game_id_unique ORDER BY shot_id)
                AS non_monotonic_time,
            game_seconds_remaining > lag(game_seconds_remaining) OVER play
                AS invalid_time_remaining,
            home_team_goals < lag(home_team_goals IGNORE NULLS) OVER play AS home_score_decrease,
            away_team_goals < lag(away_team_goals IGNORE NULLS) OVER play AS away_score_decrease,
            home_team_goals > 15 OR away_team_goals > 15 AS unreasonable_score
        FROM {sql.DISTINCT_STATES}
        WINDOW play AS (PARTITION BY game_id_unique ORDER BY time_elapsed, shot_id)
    ), gaps AS (
        SELECT game_id_unique, unnest(range(1, max(period) + 1))::int AS period
        FROM game_states GROUP BY game_id_unique
        EXCEPT SELECT game_id_unique, period FROM game_states
    )
    SELECT game_id_unique, issue, count(*) AS n_found, min(shot_id) AS first_shot_id,
        NULL::int[] AS missing_periods
    FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (game_id_unique, shot_id)) INTO NAME issue VALUE bad)
    WHERE bad GROUP BY game_id_unique, issue
    UNION ALL
    SELECT game_id_unique, 'missing_periods', count(*), NULL, list(period ORDER BY period)
    FROM gaps GROUP BY game_id_unique"""


def validate_game_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the stored game states and write the validation report."""
    states_path = table_path(data_dir, "game_states")
    return validation.validate_game_states(
        spark, states_path, new_work_folder(spark, "state-gate")
    )


VALIDATE_GAME_STATES_SQL = f"""
    WITH issues AS ({GAME_INTEGRITY_ISSUES_SQL}), checks(check_name, n_issues, tolerated) AS (
        SELECT 'temporal_monotonicity', count(*), 0 FROM issues WHERE issue = 'non_monotonic_time'
        UNION ALL
        SELECT 'period_consistency', count(*), 0 FROM (
            SELECT 1 FROM game_states GROUP BY game_id_unique
            HAVING list_sort(list(DISTINCT period)) <> range(1, max(period) + 1))
        UNION ALL
        SELECT 'time_remaining', count(*), 0 FROM issues WHERE issue = 'invalid_time_remaining'
        UNION ALL
        SELECT 'strength_state', count(*) FILTER (strength_state = 'UNKNOWN'), count(*) // 100
        FROM game_states
        UNION ALL
        SELECT 'score_consistency', count(*), 0 FROM game_states
        WHERE (score_differential = home_team_goals - away_team_goals) IS NOT TRUE
        UNION ALL
        SELECT 'score_monotonicity', count(*), 0 FROM issues WHERE issue LIKE '%score_decrease'
    )
    SELECT check_name, if(n_issues > tolerated, 'WARNING', 'OK') AS status, n_issues FROM checks
    UNION ALL SELECT 'skater_count', 'SKIPPED', NULL"""


def lead_changes_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the lead changes in each game."""
    states_path = table_path(data_dir, "game_states")
    return validation.count_lead_changes(
        spark, states_path, new_work_folder(spark, "lead-changes")
    )


LEAD_CHANGES_PER_GAME_SQL = f"""
    SELECT game_id_unique, count(leader) AS n_states,
        count(*) FILTER (leader <> earlier) AS lead_changes
    FROM (
        SELECT game_id_unique, sign(score_differential) AS leader,
            lag(sign(score_differential) IGNORE NULLS) OVER (
                PARTITION BY game_id_unique ORDER BY time_elapsed, shot_id) AS earlier
        FROM {sql.DISTINCT_STATES}
    ) GROUP BY game_id_unique"""


def game_states_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored states: row count, win rates, and playoff vs. regular season games."""
    return state_checks.states_summary(load_table(spark, data_dir, "game_states"))


GAME_STATES_SUMMARY_SQL = """
    SELECT count(*) AS total_states, count(DISTINCT game_id_unique) AS total_games,
        total_states / nullif(total_games, 0) AS states_per_game,
        count(*) FILTER (target_home_win) / nullif(total_states, 0) AS home_win_rate,
        count(*) FILTER (NOT target_home_win) / nullif(total_states, 0) AS away_win_rate,
        count(DISTINCT game_id_unique) FILTER (is_playoff) AS playoff_games,
        total_games - playoff_games AS regular_games,
        100 * playoff_games / nullif(total_games, 0) AS playoff_pct,
        100 * regular_games / nullif(total_games, 0) AS regular_pct
    FROM game_states JOIN (
        SELECT game_id_unique, first(is_playoff_game ORDER BY time_elapsed, shot_id)
            FILTER (is_playoff_game IS NOT NULL) AS is_playoff
        FROM game_states GROUP BY ALL
    ) USING (game_id_unique)"""


def power_play_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten power play flag vs. strength state mismatches, with the total count."""
    return state_checks.power_play_mismatches(
        load_table(spark, data_dir, "game_states")
    )


POWER_PLAY_MISMATCHES_SQL = f"""
    SELECT game_id_unique, shot_id, time_elapsed, strength_state,
        count(*) OVER () AS total_mismatches
    FROM {sql.DISTINCT_STATES}
    WHERE is_power_play AND strength_state NOT IN
        ('5v4_HOME', '5v4_AWAY', '4v5_HOME', '4v5_AWAY', '6v5_HOME', '5v6_AWAY')
    ORDER BY game_id_unique, time_elapsed, shot_id LIMIT 10"""


def empty_net_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, score differential and home win rate of empty-net states."""
    return state_checks.empty_net_report(load_table(spark, data_dir, "game_states"))


EMPTY_NET_REPORT_SQL = """
    SELECT if(count(*) > 0, 'OK', 'WARNING') AS status, count(*) AS n_empty_net,
        100 * count(*) / nullif((SELECT count(*) FROM game_states), 0) AS pct_of_states,
        avg(target_home_win::int) AS home_win_rate,
        avg(score_differential) AS mean_score_differential,
        count(*) FILTER (score_differential < 0) AS when_trailing,
        count(*) FILTER (score_differential > 0) AS when_leading,
        count(*) FILTER (score_differential = 0) AS when_tied
    FROM game_states WHERE is_empty_net"""


def cumulative_xg_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag games whose cumulative xG is missing, all zero or identical for both teams."""
    return state_checks.cumulative_xg_sanity(load_table(spark, data_dir, "game_states"))


CUMULATIVE_XG_SANITY_SQL = f"""
    SELECT game_id_unique, count(*) AS n_states, count(home + away) AS n_checked,
        count(*) FILTER (home = away) AS n_equal,
        max(home) FILTER (away IS NOT NULL) AS max_home_xg,
        max(away) FILTER (home IS NOT NULL) AS max_away_xg,
        CASE WHEN n_checked = 0 THEN 'NO_DATA' WHEN max(abs(home) + abs(away)) = 0 THEN 'ALL_ZERO'
            WHEN n_equal = n_checked THEN 'IDENTICAL' ELSE 'OK' END AS verdict
    FROM (
        SELECT game_id_unique, cumulative_home_xg AS home, cumulative_away_xg AS away
        FROM {sql.DISTINCT_STATES}
    ) GROUP BY game_id_unique"""


def running_total_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cumulative xG and shot columns across all games to verify they are populated."""
    return value_profile(load_table(spark, data_dir, "game_states"), ["cumulative_*"])


RUNNING_TOTAL_PROFILE_SQL = sql.value_profile(
    "game_states",
    (
        "cumulative_home_xg",
        "cumulative_away_xg",
        "cumulative_home_shots",
        "cumulative_away_shots",
    ),
)


def empirical_win_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical home win rate by regulation minute and score differential."""
    return empirical_win_rates(load_table(spark, data_dir, "game_states"))


EMPIRICAL_WIN_TABLE_SQL = """
    SELECT game_minute::int AS game_minute, score_differential, count(*) AS n_games,
        count(*) FILTER (target_home_win) AS home_wins, home_wins / n_games AS home_win_rate
    FROM (
        SELECT * FROM game_states JOIN range(1, 61) minutes(game_minute)
            ON time_elapsed <= 60 * game_minute
        WHERE score_differential IS NOT NULL AND target_home_win IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY game_id_unique, game_minute ORDER BY time_elapsed DESC, shot_id DESC) = 1
    ) GROUP BY 1, 2"""
