"""Small synthetic test tables, deliberately much dirtier than real data.

They include a skewed game with a third of the rows, a row with hundreds of duplicates, many shots
in the same second, out-of-order game clocks, nulls in every nullable column, and malformed text.
"""

import csv
import io
import math
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

from rinkcast.export_columns import SOURCE_COLUMNS, SOURCE_HEADERS
from rinkcast.schemas import (
    MODEL_INPUTS_SCHEMA,
    SHOT_FEED_SCHEMA,
    SHOTS_SCHEMA,
    TABLE_SCHEMAS,
)
from tests.support import write_rows

CLUBS = ("AAA", "BBB", "CCC", "A.A", "aaa")
NAMES = (
    "Ola Nordmann",
    'Zoë "Ace" Ünal, Jr.',
    "🏒" * 19,
    "x" * 20,
    " padded ",
    "back\\slash",
    "",
)
STRENGTHS = (
    *["5v5"] * 6,
    "4v4",
    "5v4_HOME",
    "5v4_AWAY",
    "6v5_HOME",
    "5v6_AWAY",
    "UNKNOWN",
    "5v5 ",
)
GARBLED = (
    *(
        "",
        " ",
        "NA",
        "NaN",
        "inf",
        "-Infinity",
        "?",
        "0,5",
        "12s",
        "1d",
        "2f",
        "0x1p1",
        "١",
        "1\t",
    ),
    *(
        "3.5",
        " 3 ",
        "+2",
        "2.",
        ".5",
        "1e0",
        "20e-1",
        "1e999",
        "1e-999",
        "-0",
        "TRUE",
        " false ",
    ),
    *("yes", "99999999999", "1e30", "1e", "--1", "999", "999.0"),
)
START = datetime(2024, 3, 10, 0, 30)

_ALWAYS_KNOWN = {
    "season",
    "game_id",
    "game_id_unique",
    "shot_id",
    "period",
    "time_elapsed",
}


def shots(seed: int = 1) -> list[dict]:
    random, rows = Random(seed), []
    games = [
        (season, game_id, 25)
        for season in (2022, 2023, 2024)
        for game_id in range(1, 8)
    ]
    games += [(2022, 100_009, 20), (2023, 9, 20), (2025, 1, 1), (2024, 50, 290)]
    for index, (season, game_id, n_shots) in enumerate(games):
        rows += _make_game_rows(
            random, season, game_id, n_shots, first_shot=index * 1000
        )
    return _inject_duplicates(
        random, [_inject_nulls(random, row, _ALWAYS_KNOWN) for row in rows]
    )


def raw_shots() -> list[dict]:
    random, rows = Random(2), []
    for shot in shots(seed=2):
        raw_row = {}
        for header, name, dtype in SOURCE_COLUMNS:
            value = shot.get(name, "L" if dtype == "string" else shot["shot_id"] % 2)
            raw_row[header] = None if value is None else str(value)
            if random.random() < 0.015:
                raw_row[header] = random.choice(GARBLED)
        rows.append(raw_row)
    return rows + rows[:40]


def shot_files() -> list[dict]:
    random, raw_rows, contents = Random(3), raw_shots(), {}
    for file_index in range(12):
        known_headers = random.sample(
            SOURCE_HEADERS, random.choice((20, 100, 106, 106))
        )
        header = known_headers + random.choice(([], ["scorerNote", " time"]))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=random.choice(("\n", "\r\n")))
        writer.writerow(name.title() for name in header)
        for row in random.sample(raw_rows, 25):
            fields = [row.get(name, 'a, "b"') for name in header]
            complete = [fields]
            truncated = [fields[:5]]
            with_extra_field = [[*fields, "x"]]
            writer.writerows(
                random.choice((complete, truncated, with_extra_field, [fields, []]))
            )
        bom = random.choice(("", "\N{BYTE ORDER MARK}"))
        contents[f"shots_{file_index}.csv"] = bom + buffer.getvalue()
    contents |= {
        "shots_empty.csv": "",
        "shots_header.csv": "shotID,time",
        "shots_blank first+line%.csv": "\nshotID\n1\n",
        "shots_echo.csv": 'shotID,team\n1,""\n   \nshotID,team\n,\n"2","HOME"',
        "shots_0.csv.bak": contents["shots_0.csv"],
        "SHOTS_1.csv": contents["shots_1.csv"],
    }
    return [
        {
            "file_name": name,
            "delivered_at": START + timedelta(days=day),
            "content": content,
        }
        for day, (name, content) in enumerate(contents.items())
    ]


def shot_corrections() -> list[dict]:
    random = Random(4)
    originals = shots()
    ids = count()
    changes = [
        {
            **shot,
            "time_elapsed": random.randrange(3600),
            "is_deleted": random.random() < 0.3,
        }
        for shot in random.choices(
            [s for s in originals if s["game_id"] in (1, 2, 50)][:30], k=70
        )
    ]
    changes += [{**originals[0], "game_id": 77, "is_deleted": False}]
    changes += [{**originals[0], "game_id": 78, "is_deleted": True}]
    changes += [
        {**shot, "is_deleted": True} for shot in originals if shot["game_id"] == 9
    ]
    random.shuffle(changes)
    timestamps = (START + timedelta(hours=random.randrange(3)) for _ in changes)
    rows = [
        {**c, "correction_id": next(ids), "issued_at": ts}
        for c, ts in zip(changes, timestamps)
    ]
    return _inject_duplicates(random, rows)


def shot_feed() -> list[dict]:
    random, rows = Random(5), {}
    for shot in shots(seed=5):
        event_ts = START + timedelta(
            hours=shot["game_id"] % 5, seconds=shot["time_elapsed"]
        )
        delay = timedelta(seconds=random.choice((1, 2, 300, 300.001, 200_000)))
        message = {name: shot.get(name) for name in SHOT_FEED_SCHEMA}
        message |= {"event_ts": event_ts, "sent_at": event_ts + delay}
        message["time_remaining_seconds"] = random.choice((0, 700, 1200, 1300, None))
        for clock_column in ("period", "time_elapsed"):
            if random.random() < 0.1:
                message[clock_column] = None
        rows[shot["shot_id"]] = message
    return _inject_duplicates(random, list(rows.values()))


def game_states() -> list[dict]:
    random, rows = Random(6), {}
    for shot in shots(seed=6):
        time = shot["time_elapsed"]
        goals = (shot["home_team_goals"], shot["away_team_goals"])
        xg_overrides = {3: (0.0, -0.0), 4: (time / 999, time / 999), 5: (None, 1.0)}
        home_xg, away_xg = xg_overrides.get(shot["game_id"], (time / 1200, time / 1500))
        state = {
            "game_id_unique": shot["season"] * 100_000 + shot["game_id"],
            "game_seconds_remaining": (3600 if shot["period"] <= 3 else 9600) - time,
            "strength_state": random.choice(STRENGTHS),
            "is_even_strength": random.random() < 0.7,
            "is_power_play": random.random() < 0.2,
            "is_empty_net": random.random() < 0.1,
            "cumulative_home_shots": max(time, 0) // 100,
            "cumulative_away_shots": max(time, 0) // 130,
        }
        nullable_fields = {
            "score_differential": 1 if None in goals else goals[0] - goals[1],
            "cumulative_home_xg": home_xg,
            "cumulative_away_xg": away_xg,
            "target_home_win": shot["home_team_won"],
        }
        rows[shot["shot_id"]] = shot | state | _inject_nulls(random, nullable_fields)
    return _inject_duplicates(random, list(rows.values()))


def feature_rows(n_games: int = 60, seed: int = 7) -> list[dict]:
    """Generate games whose score correlates with the label, a third of them in the test split."""
    random, rows = Random(seed), []
    required = _ALWAYS_KNOWN | {"split", "game_seconds_remaining", "strength_state"}
    for game_id in range(n_games):
        season, lead, states = 2020 + game_id % 6, 0, []
        for shot_id in range(20):
            lead += random.choice((0, 0, 0, 0, 1, -1))
            states.append(
                _make_model_inputs(random, 180 * shot_id + random.randrange(200), lead)
            )
        game_fields = {
            "game_id_unique": season * 100_000 + game_id,
            "game_id": game_id,
            "season": season,
            "split": "train" if season < 2024 else "test",
            "target_home_win": lead + random.random() > 0.5,
        }
        for shot_id, inputs in enumerate(states):
            rows.append(
                _inject_nulls(
                    random, game_fields | inputs | {"shot_id": shot_id}, required, 0.02
                )
            )
    leaked_rows = [
        row | {"split": "test", "strength_state": "4v5_HOME"} for row in rows[:20]
    ]
    return _inject_duplicates(random, rows + leaked_rows)


def predictions() -> list[dict]:
    random, rows = Random(8), {}
    unmatched_rows = [
        {"game_id_unique": 1, "shot_id": 1, "season": 2024, "score_differential": 0}
    ]
    for state in game_states() + unmatched_rows:
        split = {2022: "train", 2023: "val"}.get(state["season"], "test")
        for model, decimals in (("boost_v2", 6), ("boost_v1", 1), ("logit/v1", 2)):
            win_prob = 1 / (
                1 + math.exp(random.gauss(0, 1) - (state["score_differential"] or 0))
            )
            key = {
                "game_id_unique": state["game_id_unique"],
                "shot_id": state["shot_id"],
            }
            forecast = {
                "label": random.choice(
                    (int(random.random() < win_prob),) * 20 + (None, 2)
                ),
                "p": random.choice(
                    (round(win_prob, decimals),) * 30 + (None, -1, 1.5, 0, 0.5, 1)
                ),
            }
            if random.random() < 0.9:
                rows[*key.values(), model] = (
                    key | forecast | {"model": model, "split": split}
                )
    perfect_predictions = [
        {
            "game_id_unique": 2,
            "shot_id": i,
            "model": "sure",
            "split": split,
            "label": y,
            "p": y,
        }
        for i, (split, y) in enumerate(
            (("val", 0), ("val", 1), ("test", 1), ("test", 1))
        )
    ]
    return _inject_duplicates(random, [*rows.values(), *perfect_predictions])


def moment_requests() -> list[dict]:
    random = Random(9)
    game_ids = [state["game_id_unique"] for state in game_states()] + [None, 5] * 30
    minutes = [*range(-3, 70), None, 500, 2**31 - 1, -(2**31)]
    rows = [
        {
            "request_id": request_id,
            "requested_at": START,
            "game_id_unique": random.choice(game_ids),
            "game_minute": random.choice(minutes),
        }
        for request_id in range(400)
    ]
    return _inject_duplicates(random, rows)


def model_nodes() -> list[dict]:
    """Generate unbalanced trees that often split on the same feature twice along a path."""
    random, ids, rows = Random(10), count(1), []
    thresholds = {
        "score_differential": (-1.0, 0.0, 0.5, 2.0),
        "time_elapsed": (600.0, 1800.0, 3000.0),
        "xg_differential": (-0.2, 0.1),
        **dict.fromkeys(
            ("is_power_play", "is_playoff_game", "is_late_game", "is_period_2"), [0.5]
        ),
        **dict.fromkeys(("period", "shot_differential"), (2.0,)),
        **dict.fromkeys(("game_phase", "score_time_interaction"), (0.3, 0.7)),
    }

    def add_subtree(model: str, tree_no: int, depth: int) -> int:
        node = {
            "node_id": next(ids),
            "model": model,
            "tree_no": tree_no,
            "node_depth": depth,
        }
        node["cover"] = random.uniform(1, 50)
        rows.append(node)
        if depth == min(tree_no, 4) or random.random() < 0.15:
            node["leaf_value"] = round(random.gauss(0, 0.3), 6)
        else:
            node["feature"] = random.choice([*thresholds, *["score_differential"] * 4])
            node["threshold"] = random.choice(thresholds[node["feature"]])
            node["gain"] = random.choice((None, 1.5, 20.0))
            node["yes_id"], node["no_id"] = (
                add_subtree(model, tree_no, depth + 1) for _ in range(2)
            )
        return node["node_id"]

    for model, n_trees in (("baseline", 3), ("tuned", 9)):
        for tree_no in range(n_trees):
            add_subtree(model, tree_no, 0)
    return rows


def model_terms() -> list[dict]:
    random = Random(11)
    return [
        {
            "feature": name,
            "center": 0.5,
            "spread": 0.5,
            "coefficient": random.choice((0, 1e-5, -2)),
        }
        for name, dtype in MODEL_INPUTS_SCHEMA.items()
        if dtype != "string"
    ]


def write_tables(data_dir: Path) -> str:
    """Write all tables to `data_dir`, using the names that the queries expect."""
    builders = (
        *(shot_files, raw_shots, shots, shot_corrections, shot_feed, game_states),
        *(feature_rows, predictions, moment_requests, model_nodes, model_terms),
    )
    for build in builders:
        write_rows(
            data_dir / f"{build.__name__}.parquet",
            build(),
            TABLE_SCHEMAS[build.__name__],
        )
    return str(data_dir)


def _make_game_rows(
    random: Random, season: int, game_id: int, n_shots: int, first_shot: int
) -> list[dict]:
    home, away = random.choices(CLUBS, k=2)
    game_fields = {
        "season": season,
        "game_id": game_id,
        "home_team_code": home,
        "away_team_code": away,
    }
    is_playoff = random.choice((True, False, False, None))
    home_won = random.choice((True, False))
    duration = random.choice((1500, 3600, 3600, 3900, 5400))
    steps = (random.choice((60, 30, 1)) for _ in range(n_shots))
    times = sorted(step * random.randrange(duration) % duration for step in steps)
    goals = {"HOME": random.choice((0, 0, 0, 15)), "AWAY": 0}
    rows = []
    for index, time in enumerate(times):
        time -= 200 if random.random() < 0.02 else 0
        team = random.choice(("HOME", "AWAY") * 8 + ("home", "AWAY "))
        is_goal = random.random() < 0.15
        shot = dict.fromkeys(SHOTS_SCHEMA) | game_fields
        shot |= {
            "shot_id": first_shot + index,
            "is_playoff_game": is_playoff if random.random() < 0.98 else True,
            "home_team_won": (
                None if game_id == 6 else home_won != (random.random() < 0.1)
            ),
            "time_elapsed": time,
            "period": time // 1200 + 1 + (game_id == 7 and time >= 1200),
            "team": team,
            "home_team_goals": goals["HOME"] - (random.random() < 0.02),
            "away_team_goals": goals["AWAY"] - (random.random() < 0.02),
            "is_goal": is_goal,
            "x_coord": random.choice((0.0, -0.0, 30.0, -55.0)),
            "shot_distance": float(random.randrange(60)),
            "x_goal": random.choice(
                (0.0, round(random.random(), 4), round(random.random(), 4))
            ),
            "home_skaters_on_ice": random.choice((5,) * 8 + (0, 3, 4, 4, 6, 7)),
            "away_skaters_on_ice": random.choice((5,) * 8 + (2, 3, 4, 4, 6)),
            "shooter_player_id": random.randrange(300),
            "shooter_name": random.choice(NAMES),
            "goaltender_player_id": None if season == 2025 else random.randrange(9),
        }
        rows.append(shot)
        if is_goal and team in goals:
            goals[team] += 1
    return rows


def _make_model_inputs(random: Random, time: int, lead: int) -> dict:
    period = min(time // 1200 + 1, 3)
    time_decay = (3600 - time) / 3600
    xg_lead = round(random.gauss(0, 0.7), 4)
    strength = random.choice(STRENGTHS)
    is_late = int(time > 3300)
    is_close = int(abs(lead) <= 1)
    is_power_play = "5v4" in strength
    values = (
        *(
            period,
            time,
            3600 - time,
            False,
            lead,
            strength,
            strength == "5v5",
            is_power_play,
        ),
        *("6" in strength, xg_lead, round(8 * xg_lead), time_decay, is_late, is_close),
        *(
            int(period == 1),
            int(period == 2),
            int(period == 3),
            time / 3600,
            lead * time_decay,
        ),
        *(xg_lead * time_decay, is_late * is_close, is_power_play * lead),
    )
    return dict(zip(MODEL_INPUTS_SCHEMA, values, strict=True))


def _inject_nulls(
    random: Random, row: dict, required: set = frozenset(), share: float = 0.05
) -> dict:
    return {
        k: None if k not in required and random.random() < share else v
        for k, v in row.items()
    }


def _inject_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows
        + random.sample(rows, len(rows) // 10)
        + [random.choice(rows)] * (len(rows) // 3)
    )
    random.shuffle(with_duplicates)
    return with_duplicates
