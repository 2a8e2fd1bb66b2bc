"""Raw posting fields by platform, as Column expressions over a VARIANT ``p``.

Each takes the boards to tell apart, by default all of ``boardwalk.boards``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..boards import BOARDS, Board
from ..functions import json as J

Boards = tuple[Board, ...]


def P() -> Column:
    """The raw posting (VARIANT)."""
    return F.col("p")


def PLATFORM() -> Column:
    return F.col("platform")


def of_board(boards: Boards, value: Callable[[Board], Column | None], default: Column | None = None) -> Column:
    """``CASE platform WHEN … THEN …`` over the boards for which ``value`` gives an expression."""
    expr = None
    for board in boards:
        own = value(board)
        if own is not None:
            ours = PLATFORM() == board.name
            expr = F.when(ours, own) if expr is None else expr.when(ours, own)
    if expr is None:
        return F.lit(None) if default is None else default
    return expr if default is None else expr.otherwise(default)


def title(boards: Boards = BOARDS) -> Column:
    return of_board(boards, lambda b: J.get(P(), b.title))


def posting_id(boards: Boards = BOARDS) -> Column:
    """Platform posting id as text; where the platform may leave it out, an absent one is ''."""
    return of_board(boards, lambda b: J.get(P(), b.id) if b.id_required else J.text_or_default(P(), b.id, ""))


def url(boards: Boards = BOARDS) -> Column:
    return of_board(boards, lambda b: J.get(P(), b.url))


def location(boards: Boards = BOARDS) -> Column:
    """The location a posting shows."""

    def own(b: Board) -> Column:
        text = J.text_or_default(P(), b.location, "") if b.location_required else J.get(P(), b.location)
        return text if b.location_in is None else F.when(J.is_object(J.node(P(), b.location_in)), text).otherwise(F.lit(""))

    return of_board(boards, own)


def is_text(path: str) -> Column:
    """The value at ``path`` is a JSON string."""
    return F.coalesce(J.kind(J.node(P(), path)) == "STRING", F.lit(False))


def place(number: int, boards: Boards = BOARDS) -> Column:
    """The first or second text that may name the wanted country (NULL when there is none)."""

    def own(b: Board) -> Column | None:
        if number >= len(b.places):
            return None
        text = J.get(P(), b.places[number])
        return F.when(is_text(b.places[number]), text) if b.place_optional else text

    return of_board(boards, own).cast("string")
