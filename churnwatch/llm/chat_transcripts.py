"""Recovering the speakers of plain-text chat transcripts.

Transcripts mark speakers in many ways, and leave marks out.  A hidden Markov
model reads a transcript line by line.  Its states are the role that speaks and
whether the line starts a turn.  It sees the line's marker, whether the line is
long, and whether a blank line stands before it.  The Viterbi path gives the
turns, which are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
_NAMES = {"system": "system instruction instructions context", "user": "user human customer client me q question prompt",
          "assistant": "assistant ai bot agent support a answer response model"}
_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in _NAMES[role].split()}
_MARKER = re.compile(r"\s*(?:[#*>\-]+\s*)?[<\[(|*]*\s*(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                     + r")\s*(?:\*\*\s*:|:\s*\*\*|[|\])>]+\s*:?|:|(?=\s*$))\s*", re.IGNORECASE)
_LONG_LINE = 160
# How likely a line that starts a turn has its role's marker, none, or another's; other lines rarely have any.
_MARKED, _UNMARKED, _WRONG, _STRAY = 0.8, 0.19, 0.005, 0.002


def learn_turns(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> dict[str, np.ndarray]:
    """How roles follow each other and how long they speak, counted over all known turns.

    Turns of other or null roles, or without a conversation, are left out.  With no turns at all, every role
    is as likely as the next.
    """
    known = turns.where(F.col(role_col).isin(*ROLES) & F.col(conversation_col).isNotNull()).select(conversation_col, turn_col, role_col, text_col)
    order = Window.partitionBy(conversation_col).orderBy(turn_col, role_col, text_col)
    lines = F.split(F.coalesce(text_col, F.lit("")), "\n")
    counted = known.select(F.col(role_col).alias("role"), F.lag(role_col).over(order).alias("before"), F.size(lines).alias("lines"),
                           F.size(F.filter(lines, lambda x: F.length(x) > _LONG_LINE)).alias("long"))
    follow, speak = np.ones((4, 3)), np.tile([1.0, 2.0, 1.0], (3, 1))
    for r in counted.groupBy("role", "before").agg(F.count("*").alias("n"), F.sum("lines").alias("lines"), F.sum("long").alias("long")).collect():
        role = ROLES.index(r["role"])
        follow[ROLES.index(r["before"]) if r["before"] else 3, role] += r["n"]
        speak[role] += r["n"], r["lines"], r["long"]
    follow /= follow.sum(1, keepdims=True)
    return {"follow": follow[:3], "first": follow[3], "goes_on": 1 - speak[:, 0] / speak[:, 1], "long": speak[:, 2] / speak[:, 1]}


class SpeakerModel:
    """States 0 to 2: the role starts a turn; 3 to 5: it goes on."""

    def __init__(self, habits: dict[str, np.ndarray]):
        goes_on = habits["goes_on"]
        moves = np.zeros((6, 6))
        moves[:3, :3] = moves[3:, :3] = habits["follow"] * (1 - goes_on)[:, None]
        moves[range(3), range(3, 6)] = moves[range(3, 6), range(3, 6)] = goes_on
        with np.errstate(divide="ignore"):
            self.moves, self.first = np.log(moves), np.log(np.concatenate((habits["first"], np.zeros(3))))
        self.long = np.log(np.stack([1 - np.tile(habits["long"], 2), np.tile(habits["long"], 2)]))
        marks = np.full((4, 6), _STRAY)
        marks[:3, :3] = _WRONG
        marks[range(3), range(3)] = _MARKED
        marks[3] = [_UNMARKED] * 3 + [1 - 3 * _STRAY] * 3
        self.marks = np.log(marks)
        self.blank = np.log([[0.5] * 3 + [0.95] * 3, [0.5] * 3 + [0.05] * 3])

    def turns(self, text: str) -> list[dict[str, str]]:
        """The turns (role, text) of a transcript, without markers and blank edges."""
        rows, blank = [], False
        for line in text.split("\n"):
            if line.strip():
                found = _MARKER.match(line)
                rows.append((line, found, self.marks[_ROLE_OF[found[1].lower()] if found else 3]
                             + self.long[int(len(line) > _LONG_LINE)] + self.blank[int(blank)]))
                blank = False
            else:
                blank = True
        if not rows:
            return []
        score, back = self.first + rows[0][2], []
        for _, _, seen in rows[1:]:
            ways = score[:, None] + self.moves
            back.append(ways.argmax(0).astype(np.int8))
            score = ways.max(0) + seen
        states = [int(score.argmax())]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        out: list[tuple[int, list[str]]] = []
        for (line, found, _), state in zip(rows, reversed(states)):
            if state < 3:
                out.append((state, []))
                line = line[found.end():] if found else line
            if line.strip():
                out[-1][1].append(line)
        return [{"role": ROLES[role], "text": "\n".join(lines).strip()} for role, lines in out]


def render(turns: list[dict[str, str]]) -> str:
    """The canonical form: a role line, the text and an end mark for every turn."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def parse_transcripts(transcripts: DataFrame, habits: dict[str, np.ndarray], id_col: str = "conv_id",
                      text_col: str = "transcript") -> DataFrame:
    """(id, n_turns, turns, chat) of every transcript, ``turns`` as (role, text).

    Null, empty and blank transcripts have no turns and an empty chat.  Repeated
    rows give a row each.
    """
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SpeakerModel(habits)
        for batch in batches:
            turns = [model.turns(x or "") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in turns], pa.int32()), pa.array(turns, turn),
                                              pa.array(map(render, turns), pa.string())], ["id", "n_turns", "turns", "chat"])

    rows = transcripts.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "id long, n_turns int, turns array<struct<role:string,text:string>>, chat string").withColumnRenamed("id", id_col)
