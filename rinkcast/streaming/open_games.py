"""Per-game streaming state and the stateful function that emits game log rows."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTUM_SECONDS = 300

_PASSTHROUGH_SCHEMA = {
    "season": "int",
    "game_id": "bigint",
    "shot_id": "bigint",
    "sent_at": "timestamp_ntz",
}
_SUM_COLUMNS = ["home_xg", "away_xg", "home_shots", "away_shots"]

# Running statistics of an open game as of each shot.
RUNNING_STATS_SCHEMA = {
    "game_clock": "int",
    "cumulative_home_xg": "double",
    "cumulative_away_xg": "double",
    "cumulative_home_shots": "int",
    "cumulative_away_shots": "int",
    "shots_last_5min_home": "int",
    "shots_last_5min_away": "int",
}
GAME_LOG_SCHEMA = {**_PASSTHROUGH_SCHEMA, "status": "string", **RUNNING_STATS_SCHEMA}

STATE_SCHEMA = """
    last_sent long, is_closed boolean, furthest array<long>, totals array<double>,
    recent array<array<long>>
"""


@dataclass(frozen=True)
class StateTimeouts:
    """The idle timeout, watermark delay and state TTL, all measured by the feed's `sent_at`.

    A message may lag the newest one by up to `disorder_seconds` and is logged in arrival order. One
    that lags further is treated as a duplicate and dropped with a warning. A closed game keeps only
    a tombstone, either indefinitely or for `forget_days`, after which a late shot would reopen it.
    """

    idle_seconds: int = 7200
    disorder_seconds: int = 3600
    forget_days: int | None = None


class GameState(NamedTuple):
    """Per-game state, bounded in size regardless of the number of shots.

    `last_sent` is in microseconds. `furthest` is the time and id of the last shot in play order.
    `recent` holds per-second home and away shot counts within the momentum window.
    """

    last_sent: int
    is_closed: bool = False
    furthest: list[int] = []
    totals: list[float] = []
    recent: list[list[int]] = []


@dataclass(frozen=True)
class GameLogger:
    limits: StateTimeouts

    def log(
        self, _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Yield log rows for one game's deduplicated shots in a micro-batch, or none on timeout."""
        if state.hasTimedOut:
            self._remember(
                GameState(GameState(*state.get).last_sent, is_closed=True), state
            )
            return
        shots = pd.concat(pdf_iter).sort_values(
            ["sent_at", "shot_id"], ignore_index=True
        )
        sent_us = shots.sent_at.to_numpy("datetime64[us]").astype(np.int64)
        game = GameState(*state.get) if state.exists else GameState(int(sent_us[0]))
        max_sent_us = np.maximum.accumulate(np.append(game.last_sent, sent_us))
        gap_indices = np.flatnonzero(
            np.diff(max_sent_us) > self.limits.idle_seconds * 10**6
        )
        n_open = 0 if game.is_closed else min(gap_indices, default=len(shots))

        status = np.full(len(shots), "closed", object)
        stats = np.zeros((len(shots), len(RUNNING_STATS_SCHEMA)))
        if n_open:
            status[:n_open], stats[:n_open], game = _process_shots(game, shots[:n_open])
        if n_open < len(shots):
            game = GameState(game.last_sent, is_closed=True)
        self._remember(game._replace(last_sent=int(max_sent_us[-1])), state)
        yield shots[list(_PASSTHROUGH_SCHEMA)].assign(
            status=status, **dict(zip(RUNNING_STATS_SCHEMA, stats.T))
        )

    def _remember(self, game: GameState, state: GroupState) -> None:
        """Update the state and set a timeout to close the game, or evict it if already closed."""
        state.update(tuple(game))
        timeout_seconds = self.limits.idle_seconds
        if game.is_closed:
            if self.limits.forget_days is None:
                return
            timeout_seconds += self.limits.forget_days * 86_400
        expiry_ms = game.last_sent // 1000 + timeout_seconds * 1000
        watermark_ms = state.getCurrentWatermarkMs()
        if game.is_closed and expiry_ms < watermark_ms:
            state.remove()
        else:
            state.setTimeoutTimestamp(max(expiry_ms, watermark_ms) + 1)


def _process_shots(
    game: GameState, shots: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray, GameState]:
    """Return each shot's status and `RUNNING_STATS_SCHEMA` values, and the open game's new state."""
    sort_keys = shots[["time_elapsed", "shot_id"]].to_numpy(np.int64)
    all_keys = np.vstack([game.furthest or sort_keys[0], sort_keys])
    ordered_keys, ranks = np.unique(all_keys, axis=0, return_inverse=True)
    max_ranks = np.maximum.accumulate(ranks.ravel())[1:]
    status = np.where(ranks.ravel()[1:] < max_ranks, "late", "current")
    clock = ordered_keys[max_ranks, 0]
    previous_totals = game.totals or [0.0] * len(_SUM_COLUMNS)
    totals = np.vstack([previous_totals, shots[_SUM_COLUMNS].to_numpy(float)]).cumsum(
        axis=0
    )[1:]

    # A shot counts for momentum from its arrival until it leaves the sliding game-clock window.
    events = shots[["time_elapsed", "home_shots", "away_shots"]].to_numpy(np.int64)
    events = np.vstack([*game.recent, events])
    arrival_idx = np.maximum(np.arange(len(events)) - len(game.recent), 0)
    expiry_idx = np.maximum(
        arrival_idx, np.searchsorted(clock, events[:, 0] + MOMENTUM_SECONDS, "right")
    )
    deltas = np.zeros((len(shots) + 1, 2), np.int64)
    np.add.at(deltas, arrival_idx, events[:, 1:])
    np.subtract.at(deltas, expiry_idx, events[:, 1:])
    unexpired = events[expiry_idx == len(shots)]
    seconds, bucket_idx = np.unique(unexpired[:, 0], return_inverse=True)
    side_counts = (
        np.bincount(bucket_idx, counts).astype(np.int64) for counts in unexpired.T[1:]
    )

    updated_game = game._replace(
        furthest=ordered_keys[-1].tolist(),
        totals=totals[-1].tolist(),
        recent=np.column_stack([seconds, *side_counts]).tolist(),
    )
    return (
        status,
        np.column_stack([clock, totals, deltas.cumsum(axis=0)[:-1]]),
        updated_game,
    )
