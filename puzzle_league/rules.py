"""Game rules shared by every job: the keyword, the penalty and the week calendar."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Constants of a puzzle league.

    keyword      word that opens a posted result, matched in any letter case
    max_guesses  a solved puzzle scores 1..max_guesses guesses
    penalty      score of a failed puzzle (X) and of a missed day
    week_base    a puzzle number that falls on a Sunday; puzzle 1860 is a Thursday,
                 so 1856 is the Sunday before it and every week starts on 1 mod 7
    week_length  days per week
    day_zero     the day of puzzle 0; puzzle n is played n days later
    sender_chunk export lines per chunk when carrying senders down a file
    """

    keyword: str = "Wordle"
    max_guesses: int = 6
    penalty: int = 7
    week_base: int = 1856
    week_length: int = 7
    day_zero: dt.date = dt.date(2021, 6, 19)
    sender_chunk: int = 16384


DEFAULT_RULES = Rules()
