"""Supply and market cap of a coin whose block reward halves at fixed intervals."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnOrName, as_column
from barloom.functions.numbers import clamp, round_half_away
from barloom.settings import MONEY_PLACES


@dataclass(frozen=True, eq=False)
class IssuanceSchedule:
    """Issuance parameters, as constants or columns. Defaults cover Bitcoin's first six epochs."""

    genesis_date: date | Column = date(2009, 1, 3)
    blocks_per_day: int | Column = 144
    first_reward: float | Column = 50.0
    epoch_blocks: int | Column = 210_000
    epochs: int | Column = 6

    @classmethod
    def from_columns(cls) -> IssuanceSchedule:
        """Build a per-row schedule that reads each field from the column of the same name."""
        return cls(**{field.name: F.col(field.name) for field in fields(cls)})


DEFAULT_SCHEDULE = IssuanceSchedule()


def estimated_block_height(
    day: ColumnOrName, schedule: IssuanceSchedule = DEFAULT_SCHEDULE
) -> Column:
    """Estimate the blocks mined before a date at the nominal rate; negative before genesis."""
    return (
        F.datediff(day, F.lit(schedule.genesis_date)).cast("long")
        * schedule.blocks_per_day
    )


def reward_epoch(
    height: ColumnOrName, schedule: IssuanceSchedule = DEFAULT_SCHEDULE
) -> Column:
    """Return the halving count at a block height, from 0 to ``epochs`` (issuance has ended)."""
    return clamp(F.floor(as_column(height) / schedule.epoch_blocks), 0, schedule.epochs)


def circulating_supply(
    height: ColumnOrName, schedule: IssuanceSchedule = DEFAULT_SCHEDULE
) -> Column:
    """Return the unrounded number of coins issued up to a block height.

    Completed epochs form a geometric series, so the cost is independent of the epoch count.
    """
    epoch_blocks = F.lit(schedule.epoch_blocks).cast("double")
    rewarded_blocks = clamp(height, 0, epoch_blocks * schedule.epochs)
    reward_multiplier = F.pow(F.lit(0.5), F.floor(rewarded_blocks / epoch_blocks))
    completed_epochs_term = 2 * epoch_blocks * (1 - reward_multiplier)
    current_epoch_term = (rewarded_blocks % epoch_blocks) * reward_multiplier
    return (completed_epochs_term + current_epoch_term) * schedule.first_reward


def market_cap(supply: ColumnOrName, price: ColumnOrName) -> Column:
    """Return supply times price, rounded to cents."""
    return round_half_away(as_column(supply) * as_column(price), MONEY_PLACES)
