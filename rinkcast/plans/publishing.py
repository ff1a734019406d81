"""Jobs that build the dashboard tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import union_all
from rinkcast.functions.clock import minutes_elapsed
from rinkcast.functions.games import game_key
from rinkcast.functions.probability import NEUTRAL_PROBABILITY
from rinkcast.joins import broadcast_if_few, look_up
from rinkcast.models.calibration import CalibratedScorer
from rinkcast.models.inspection import explain_linear, explain_trees
from rinkcast.models.stored import WinModel, find_model
from rinkcast.models.trees import TreeEnsemble
from rinkcast.operators import clubs, game_views, moments
from rinkcast.operators.features import INPUT_SOURCES, with_model_inputs
from rinkcast.plans.preparation import build_game_states
from rinkcast.plans.reports import (
    TABLE_SUMMARY_FILE,
    get_triggered_messages,
    write_and_log_report,
)
from rinkcast.schemas import (
    GAME_KEY,
    GAME_STATES_SCHEMA,
    PLAY_ORDER,
    SHOTS_SCHEMA,
    STATE_KEY_COLUMNS,
)
from rinkcast.session import map_concurrently, new_work_folder, new_observation_session
from rinkcast.sources.tables import read_back, read_table, write_table


def publish_win_probabilities(
    spark: SparkSession,
    states: str,
    model: str,
    output: str,
    *,
    model_name: str | None = None,
    known_distinct: bool = False,
) -> DataFrame:
    """Score every stored state and publish the result, partitioned by season.

    `model` is the path to any saved model or calibrated scorer. If none is found, the job warns and
    publishes probabilities of 0.5 so the dashboard's other charts still work. Set `known_distinct`
    to skip the deduplication shuffle for states that are already unique, e.g. freshly built ones.
    """
    states_df = read_table(
        new_observation_session(spark), states, needs=GAME_STATES_SCHEMA
    ).selectExpr(*GAME_STATES_SCHEMA)
    if states_df.isEmpty():
        raise InputError(f"no states at {states}")
    scorer = _find_scorer(spark, model, model_name)
    features_df = with_model_inputs(
        states_df if known_distinct else states_df.distinct()
    )
    scored_df = (scorer or TreeEnsemble.coin_flip()).score(features_df, "home_win_prob")
    home_win_prob = F.col("home_win_prob")
    probabilities_df = scored_df.select(
        *STATE_KEY_COLUMNS,
        "season",
        "period",
        "time_elapsed",
        minutes_elapsed(),
        "home_team_code",
        "away_team_code",
        "score_differential",
        "strength_state",
        F.col("cumulative_home_xg").alias("home_xg"),
        F.col("cumulative_away_xg").alias("away_xg"),
        home_win_prob,
        (1 - home_win_prob).alias("away_win_prob"),
    )
    observation = Observation()
    count_exprs = (
        F.count("*").alias("states"),
        F.count_if(home_win_prob == NEUTRAL_PROBABILITY).alias("even_chances"),
    )
    sorted_df = probabilities_df.observe(
        observation, *count_exprs
    ).sortWithinPartitions("season", GAME_KEY, *PLAY_ORDER)
    written_df = write_table(sorted_df, output, partition_by=["season"])
    metrics = observation.get
    warnings = {
        f"there is no such model at {model}": scorer is None,
        "all probabilities are 0.5": metrics["even_chances"] == metrics["states"],
    }
    write_and_log_report(
        spark,
        f"{output}/{TABLE_SUMMARY_FILE}",
        {**metrics, "warnings": get_triggered_messages(warnings)},
    )
    return read_back(spark, output, written_df)


def publish_dashboard(
    spark: SparkSession,
    shots: str,
    model: str,
    output: str,
    *,
    model_name: str | None = None,
) -> DataFrame:
    """Publish the dashboard tables for all games and return each table's name and row count.

    All tables derive from `shots`, are partitioned by season and identify games by
    `game_id_unique`. Displaying a game only filters each table, with no inference at request time.
    """
    scorer = _find_scorer(spark, model, model_name) or TreeEnsemble.coin_flip()
    work_dir = new_work_folder(spark, "dashboard")
    states_df = build_game_states(
        spark, shots, f"{work_dir}/states", set_aside=f"{work_dir}/set_aside"
    )
    probabilities_df = publish_win_probabilities(
        spark,
        f"{work_dir}/states",
        model,
        f"{output}/win_probabilities",
        model_name=model_name,
        known_distinct=True,
    )
    predictions_df = probabilities_df.selectExpr(
        *STATE_KEY_COLUMNS, "'published' AS model", "home_win_prob AS p"
    )
    # Passing pre-scored states to a view avoids a join that would shuffle both sides.
    narrow_scored_df = probabilities_df.withColumnRenamed("home_win_prob", "p")
    wide_scored_df = scorer.score(with_model_inputs(states_df))
    season_lookup_df = broadcast_if_few(
        states_df.groupBy(GAME_KEY).agg(F.min("season").alias("season"))
    )

    def publish_view(name: str, view_df: DataFrame) -> DataFrame:
        with_season_df = (
            view_df
            if "season" in view_df.columns
            else look_up(view_df, season_lookup_df, [GAME_KEY])
        )
        return write_table(with_season_df, f"{output}/{name}", partition_by=["season"])

    snapshots_df = publish_view(
        "minutes", moments.build_minute_snapshots(narrow_scored_df, None, "published")
    )
    goals_df = game_views.goal_markers(read_table(spark, shots, needs=SHOTS_SCHEMA))
    views = {
        "seasons": game_views.season_directory(states_df),
        "clubs": clubs.club_games(states_df),
        "games": game_views.game_directory(states_df),
        "states": game_views.state_table(wide_scored_df, None, "published"),
        "scorecards": game_views.scorecards(states_df, predictions_df, "published"),
        "turning_points": game_views.turning_points(
            narrow_scored_df, None, "published"
        ),
        "charts": game_views.chart_points(states_df),
        "goals": goals_df.withColumn(GAME_KEY, game_key()).join(
            states_df, list(STATE_KEY_COLUMNS), "left_semi"
        ),
        "explanations": _explain_states(states_df, snapshots_df, scorer),
    }
    written_dfs = map_concurrently(
        spark, lambda name: publish_view(name, views[name]), views
    )
    tables = {
        "win_probabilities": probabilities_df,
        "minutes": snapshots_df,
        **dict(zip(views, written_dfs)),
    }
    row_count_dfs = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return union_all(row_count_dfs)


def _explain_states(
    states: DataFrame, snapshots_df: DataFrame, scorer: CalibratedScorer | WinModel
) -> DataFrame:
    """Return the top features for each state in the minute snapshots, per scorer `member`."""
    is_ensemble = isinstance(scorer, CalibratedScorer)
    models = [model for model, _ in scorer.members] if is_ensemble else [scorer]
    # Join the season here, before each state is expanded into ten rows.
    passthrough_columns = (*STATE_KEY_COLUMNS, "season")
    snapshot_keys_df = snapshots_df.select(*passthrough_columns).dropDuplicates(
        list(STATE_KEY_COLUMNS)
    )
    snapshot_states_df = states.select(*STATE_KEY_COLUMNS, *INPUT_SOURCES).join(
        snapshot_keys_df, list(STATE_KEY_COLUMNS)
    )

    def explain_member(member_index: int, model: WinModel) -> DataFrame:
        explain = explain_trees if isinstance(model, TreeEnsemble) else explain_linear
        return explain(
            with_model_inputs(snapshot_states_df), model, passthrough_columns
        ).withColumn("member", F.lit(member_index))

    return union_all(
        explain_member(*indexed_model) for indexed_model in enumerate(models)
    )


def _find_scorer(
    spark: SparkSession, location: str, name: str | None
) -> CalibratedScorer | WinModel | None:
    if CalibratedScorer.is_saved_at(spark, location):
        return CalibratedScorer.load(spark, location)
    return find_model(spark, location, name)
