"""Shot export schema: source headers, normalized column names and data types."""

from typing import NamedTuple


class SourceColumn(NamedTuple):
    header: str
    name: str
    type: str


# The 106 known columns, in export order. Headers are matched in lowercase.
SOURCE_COLUMNS = (
    SourceColumn("shotid", "shot_id", "bigint"),
    SourceColumn("game_id", "game_id", "bigint"),
    SourceColumn("id", "event_id", "bigint"),
    SourceColumn("season", "season", "int"),
    SourceColumn("isplayoffgame", "is_playoff_game", "boolean"),
    SourceColumn("hometeamwon", "home_team_won", "boolean"),
    SourceColumn("time", "time_elapsed", "int"),
    SourceColumn("period", "period", "int"),
    SourceColumn("timeuntilnextevent", "time_until_next_event", "double"),
    SourceColumn("timesincelastevent", "time_since_last_event", "double"),
    SourceColumn("timesincefaceoff", "time_since_faceoff", "double"),
    SourceColumn("hometeamcode", "home_team_code", "string"),
    SourceColumn("awayteamcode", "away_team_code", "string"),
    SourceColumn("team", "team", "string"),
    SourceColumn("teamcode", "team_code", "string"),
    SourceColumn("hometeamgoals", "home_team_goals", "int"),
    SourceColumn("awayteamgoals", "away_team_goals", "int"),
    SourceColumn("event", "event", "string"),
    SourceColumn("goal", "is_goal", "boolean"),
    SourceColumn("shottype", "shot_type", "string"),
    SourceColumn("shotonemptynet", "shot_on_empty_net", "boolean"),
    SourceColumn("shotrebound", "shot_rebound", "boolean"),
    SourceColumn("shotrush", "shot_rush", "boolean"),
    SourceColumn("offwing", "off_wing", "boolean"),
    SourceColumn("xcord", "x_coord", "double"),
    SourceColumn("ycord", "y_coord", "double"),
    SourceColumn("xcordadjusted", "x_coord_adjusted", "double"),
    SourceColumn("ycordadjusted", "y_coord_adjusted", "double"),
    SourceColumn("arenaadjustedxcord", "arena_adjusted_x_coord", "double"),
    SourceColumn("arenaadjustedycord", "arena_adjusted_y_coord", "double"),
    SourceColumn("arenaadjustedycordabs", "arena_adjusted_y_coord_abs", "double"),
    SourceColumn("arenaadjustedshotdistance", "arena_adjusted_shot_distance", "double"),
    SourceColumn("shotdistance", "shot_distance", "double"),
    SourceColumn("lasteventxcord", "last_event_x_coord", "double"),
    SourceColumn("lasteventycord", "last_event_y_coord", "double"),
    SourceColumn("lasteventxcord_adjusted", "last_event_x_coord_adjusted", "double"),
    SourceColumn("lasteventycord_adjusted", "last_event_y_coord_adjusted", "double"),
    SourceColumn("shotangle", "shot_angle", "double"),
    SourceColumn("shotangleadjusted", "shot_angle_adjusted", "double"),
    SourceColumn("shotangleplusrebound", "shot_angle_plus_rebound", "double"),
    SourceColumn(
        "shotangleplusreboundspeed", "shot_angle_plus_rebound_speed", "double"
    ),
    SourceColumn(
        "shotanglereboundroyalroad", "shot_angle_rebound_royal_road", "boolean"
    ),
    SourceColumn("lasteventshotangle", "last_event_shot_angle", "double"),
    SourceColumn("lasteventshotdistance", "last_event_shot_distance", "double"),
    SourceColumn("xgoal", "x_goal", "double"),
    SourceColumn("xfroze", "x_froze", "double"),
    SourceColumn("xrebound", "x_rebound", "double"),
    SourceColumn("xplaycontinuedinzone", "x_play_continued_in_zone", "double"),
    SourceColumn(
        "xplaycontinuedoutsidezone", "x_play_continued_outside_zone", "double"
    ),
    SourceColumn("xplaystopped", "x_play_stopped", "double"),
    SourceColumn("xshotwasongoal", "x_shot_was_on_goal", "double"),
    SourceColumn("shotplaycontinuedinzone", "play_continued_in_zone", "boolean"),
    SourceColumn(
        "shotplaycontinuedoutsidezone", "play_continued_outside_zone", "boolean"
    ),
    SourceColumn("shotgoaliefroze", "goalie_froze", "boolean"),
    SourceColumn("shotplaystopped", "play_stopped", "boolean"),
    SourceColumn("shotgeneratedrebound", "generated_rebound", "boolean"),
    SourceColumn("location", "location", "string"),
    SourceColumn("locationzone", "location_zone", "string"),
    SourceColumn("homeskatersonice", "home_skaters_on_ice", "int"),
    SourceColumn("awayskatersonice", "away_skaters_on_ice", "int"),
    SourceColumn("homeemptynet", "home_empty_net", "boolean"),
    SourceColumn("awayemptynet", "away_empty_net", "boolean"),
    SourceColumn("homepenalty1timeleft", "home_penalty_1_time_left", "int"),
    SourceColumn("homepenalty1length", "home_penalty_1_length", "int"),
    SourceColumn("awaypenalty1timeleft", "away_penalty_1_time_left", "int"),
    SourceColumn("awaypenalty1length", "away_penalty_1_length", "int"),
    SourceColumn("shooterplayerid", "shooter_player_id", "bigint"),
    SourceColumn("shootername", "shooter_name", "string"),
    SourceColumn("shooterleftright", "shooter_left_right", "string"),
    SourceColumn("shootertimeonice", "shooter_time_on_ice", "double"),
    SourceColumn(
        "shootertimeonicesincefaceoff", "shooter_time_on_ice_since_faceoff", "double"
    ),
    SourceColumn("playerpositionthatdidevent", "player_position", "string"),
    SourceColumn("playernumthatdidevent", "player_number", "int"),
    SourceColumn("goalieidforshot", "goaltender_player_id", "bigint"),
    SourceColumn("goalienameforshot", "goaltender_name", "string"),
    SourceColumn("lasteventcategory", "last_event_category", "string"),
    SourceColumn("lasteventteam", "last_event_team", "string"),
    SourceColumn("distancefromlastevent", "distance_from_last_event", "double"),
    SourceColumn("speedfromlastevent", "speed_from_last_event", "double"),
    SourceColumn("playernumthatdidlastevent", "last_event_player_number", "int"),
    SourceColumn("shootingteamforwardsonice", "shooting_team_forwards_on_ice", "int"),
    SourceColumn(
        "shootingteamdefencemenonice", "shooting_team_defencemen_on_ice", "int"
    ),
    SourceColumn("shootingteamaveragetimeonice", "shooting_team_avg_toi", "double"),
    SourceColumn(
        "shootingteamaveragetimeoniceofforwards",
        "shooting_team_avg_toi_forwards",
        "double",
    ),
    SourceColumn(
        "shootingteamaveragetimeoniceofdefencemen",
        "shooting_team_avg_toi_defencemen",
        "double",
    ),
    SourceColumn("shootingteammaxtimeonice", "shooting_team_max_toi", "double"),
    SourceColumn(
        "shootingteammaxtimeoniceofforwards", "shooting_team_max_toi_forwards", "double"
    ),
    SourceColumn(
        "shootingteammaxtimeoniceofdefencemen",
        "shooting_team_max_toi_defencemen",
        "double",
    ),
    SourceColumn("shootingteammintimeonice", "shooting_team_min_toi", "double"),
    SourceColumn(
        "shootingteammintimeoniceofforwards", "shooting_team_min_toi_forwards", "double"
    ),
    SourceColumn(
        "shootingteammintimeoniceofdefencemen",
        "shooting_team_min_toi_defencemen",
        "double",
    ),
    SourceColumn("defendingteamforwardsonice", "defending_team_forwards_on_ice", "int"),
    SourceColumn(
        "defendingteamdefencemenonice", "defending_team_defencemen_on_ice", "int"
    ),
    SourceColumn("defendingteamaveragetimeonice", "defending_team_avg_toi", "double"),
    SourceColumn(
        "defendingteamaveragetimeoniceofforwards",
        "defending_team_avg_toi_forwards",
        "double",
    ),
    SourceColumn(
        "defendingteamaveragetimeoniceofdefencemen",
        "defending_team_avg_toi_defencemen",
        "double",
    ),
    SourceColumn("defendingteammaxtimeonice", "defending_team_max_toi", "double"),
    SourceColumn(
        "defendingteammaxtimeoniceofforwards",
        "defending_team_max_toi_forwards",
        "double",
    ),
    SourceColumn(
        "defendingteammaxtimeoniceofdefencemen",
        "defending_team_max_toi_defencemen",
        "double",
    ),
    SourceColumn("defendingteammintimeonice", "defending_team_min_toi", "double"),
    SourceColumn(
        "defendingteammintimeoniceofforwards",
        "defending_team_min_toi_forwards",
        "double",
    ),
    SourceColumn(
        "defendingteammintimeoniceofdefencemen",
        "defending_team_min_toi_defencemen",
        "double",
    ),
    SourceColumn("timedifferencesincechange", "time_difference_since_change", "double"),
    SourceColumn("averagerestdifference", "average_rest_difference", "double"),
    SourceColumn("ishometeam", "is_home_team", "boolean"),
    SourceColumn("shotwasongoal", "shot_was_on_goal", "boolean"),
)

SOURCE_HEADERS = tuple(column.header for column in SOURCE_COLUMNS)

# Headers required to build game states.
REQUIRED_HEADERS = (
    "shotid",
    "game_id",
    "season",
    "period",
    "time",
    "isplayoffgame",
    "hometeamwon",
    "team",
    "hometeamgoals",
    "awayteamgoals",
    "homeskatersonice",
    "awayskatersonice",
    "xgoal",
)
