"""Repair of conversations whose turns are missing, repeated, blank, cut short or out of order.

A sound conversation may open with a system turn, and goes on with pairs of a
user and an assistant turn.  :func:`repair_plan` finds the cheapest edits that
make one of the turns given: keep a turn, give it the other role, delete it,
or insert an empty one.  Of equally cheap ways it takes the one whose edits,
written as the letters D, I, K and R, come first in ASCII order.

The search is iterative-deepening A*: depth first, in the order of those
letters, below a bound of the total cost that grows until a path is found.  A
table of failed states keeps, for each position and role before it, how much
the rest costs at least, so no state fails twice for the same bound.

A conversation can hold a large share of all turns.  So the turns are sorted
over the whole cluster and searched in blocks of a fixed size, for each role
that can stand before and after a block; the best chain of blocks follows from
the costs alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlake.llm.tables import written

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 256
# what stands before a position: nothing, or the last role
NOTHING, SYSTEM, USER, ASSISTANT = "-", "s", "u", "a"
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LAWFUL_NEIGHBOURS = ("su", "ua", "au")


class Costs(NamedTuple):
    """What each edit costs; ``insert`` has to be positive.  ``truncated`` comes on top for each unfinished turn that stays."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def next_role(state: str) -> str:
    return ASSISTANT if state == USER else USER


class Search:
    """The cheapest edits that lead over a run of turns to one of some roles.

    A turn is a letter: its role's initial, ``x`` if that is none of the three,
    in upper case if it is unfinished.  Unless ``open_end``, a path doesn't end
    with an insertion, which then belongs to the next run.
    """

    def __init__(self, turns: str, goals: str, open_end: bool, costs: Costs):
        self.turns, self.goals, self.open_end, self.costs = turns, goals, open_end, costs
        least = [0]
        for turn in reversed(turns):
            least.append(least[-1] + (min(costs.delete, costs.truncated) if turn.isupper() else 0))
        self.failed = {
            (k, state): least[len(turns) - k] if possible(turns[k:], state, goals) else float("inf")
            for k in range(len(turns) + 1)
            for state in STATES
        }
        self.path: list[str] = []

    def edits(self, at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        """Letter, cost, next position and next state of every possible edit, in ASCII order."""
        more = at < len(self.turns)
        if more:
            yield "D", self.costs.delete, at + 1, state
        if more or self.open_end:
            yield "I", self.costs.insert, at, next_role(state)
        if more:
            role, extra = self.turns[at].lower(), self.costs.truncated * self.turns[at].isupper()
            if role == next_role(state) or (role == SYSTEM and state == NOTHING):
                yield "K", self.costs.keep + extra, at + 1, role
            yield "R", self.costs.rerole + extra, at + 1, next_role(state)

    def reach(self, at: int, state: str, budget: int) -> bool:
        """Whether a goal can be reached for ``budget``; leaves the letters in ``path``, last one first."""
        if at == len(self.turns) and state in self.goals:
            return True
        least = float("inf")
        for letter, cost, then, after in self.edits(at, state):
            if cost + self.failed[then, after] <= budget and self.reach(then, after, budget - cost):
                self.path.append(letter)
                return True
            least = min(least, cost + self.failed[then, after])
        self.failed[at, state] = least
        return False

    def cheapest(self, start: str) -> tuple[int, str]:
        """Cost and letters of the best path from ``start``."""
        self.path = []
        bound = self.failed[0, start]
        while not self.reach(0, start, bound):
            bound = self.failed[0, start]
        return bound, "".join(reversed(self.path))


def possible(turns: str, start: str, goal: str) -> bool:
    """Whether any edits lead over the turns from one state to the other."""
    if goal == NOTHING:
        return start == NOTHING
    if goal == SYSTEM:
        return start == SYSTEM or (start == NOTHING and SYSTEM in turns.lower())
    return True


@lru_cache(maxsize=50_000)
def ways(turns: str, first: bool, last: bool, costs: Costs) -> list[dict]:
    """The best edits over a block of turns for each pair of states around it; ``rank`` orders them by their letters."""
    found = []
    for goal in (NOTHING + ASSISTANT,) if last else STATES:
        search = Search(turns, goal, last, costs)
        for start in (NOTHING,) if first else STATES:
            if last or possible(turns, start, goal):
                cost, letters = search.cheapest(start)
                found.append({"start": start, "stop": goal[-1], "cost": cost, "edits": letters})
    found.sort(key=lambda way: way["edits"])
    return [way | {"rank": rank} for rank, way in enumerate(found)]


def best_chain(blocks: list[dict]) -> list[dict]:
    """Of each block in order the way that it contributes to the cheapest, then first, edits of the conversation."""
    rest, chosen = dict.fromkeys(STATES, 0), []
    for block in reversed(blocks):
        best: dict[str, tuple] = {}
        for way in block["ways"]:
            if way["stop"] in rest:
                offer = (way["cost"] + rest[way["stop"]], way["rank"], way["stop"])
                best[way["start"]] = min(best.get(way["start"], offer), offer)
        rest = {start: offer[0] for start, offer in best.items()}
        chosen.append(best)
    state, out = NOTHING, []
    for block, best in zip(blocks, reversed(chosen), strict=True):
        rank, stop = best[state][1:]
        out.append({"block": block["block"], "rank": rank})
        state = stop
    return out


def by_row(make: Callable[[dict], list[dict]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``make`` for each row of the batches given, for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([out for row in batch.to_pylist() for out in make(row)], schema)

    return run


WAY = "struct<start: string, stop: string, cost: bigint, edits: string, rank: int>"
WAY_TYPE = pa.struct([("start", pa.string()), ("stop", pa.string()), ("cost", pa.int64()), ("edits", pa.string()), ("rank", pa.int32())])


def block_ways(row: dict, costs: Costs) -> list[dict]:
    return [{"conv": row["conv"], "block": row["block"], "ways": ways(row["turns"], row["first"], row["last"], costs)}]


def chain_ranks(row: dict) -> list[dict]:
    return [{"conv": row["conv"], **link} for link in best_chain(row["blocks"])]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with how often each occurs, its first fault, and its place in the order of all turns.

    Equal rows are counted before they are shuffled, so a turn that is
    delivered any number of times weighs as much as one.
    """
    named = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    counted = named.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    counted = written(counted.withColumn("same", F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256)), "turns")
    first = counted.groupBy(F.col("conv_id").alias("of"), F.col("same").alias("as")).agg(F.min(F.struct("turn")).alias("first"))
    known = counted.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("as")))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(bare == "", "blank")
        .when(~F.col("first.turn").eqNullSafe(F.col("turn")), "duplicate")
        .when(~F.substring(bare, -1, 1).isin(*".!?"), "truncated")
    )
    order = ["conv_id", "turn", "role", "text"]
    ordered = known.select(*order, "copies", fault.alias("fault")).repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def repair_plan(turns: DataFrame, costs: Costs = Costs(), block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id, turn, role, text``) at the lowest cost.

    The turns of a conversation follow each other by ``turn``, null first,
    then role and text.  Roles are told apart by their first letter.  Blank turns, and those whose role and text an earlier
    turn of the conversation has, are always deleted; a turn whose last
    character is none of ``.!?`` is unfinished.  A null role or text counts as
    one space, and rows without a ``conv_id`` are one conversation.  Other
    columns are ignored.

    One row per distinct turn: its columns, ``place`` (ascending within the
    conversation), ``copies`` (how many equal rows there are), ``fault``
    (``blank``, ``duplicate``, ``truncated`` or null; further copies are
    duplicates) and ``edits``, a letter for each edit.  Insertions stand before
    the turn that they precede; those at the end have a row with 0 copies.
    """
    rows = marked_turns(turns)
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*ROLES), initial).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    stays = F.coalesce(F.col("fault") == "truncated", F.lit(True))
    # a conversation is named by its id's text, so that a null id is one too
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv")
    live = rows.filter(stays).select(conv, F.expr(f"place div {block_turns}").alias("block"), F.struct("place", letter.alias("letter")).alias("turn"))
    blocks = live.groupBy("conv", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ends = live.groupBy("conv").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    blocks = blocks.join(ends, "conv").select(
        "conv", "block", F.array_join("turns.letter", "").alias("turns"), F.col("turns.place").alias("places"),
        (F.col("block") == F.col("low")).alias("first"), (F.col("block") == F.col("high")).alias("last"),
    )
    blocks = written(blocks, "turn-blocks")

    found_type = pa.schema([("conv", pa.string()), ("block", pa.int64()), ("ways", pa.list_(WAY_TYPE))])
    searched = blocks.drop("places").mapInArrow(by_row(partial(block_ways, costs=costs), found_type), f"conv string, block bigint, ways array<{WAY}>")
    searched = written(searched, "block-edits")
    # without the letters, a block is a few numbers, less than the edits that the conversation gets
    slim = F.transform("ways", lambda way: way.dropFields("edits"))
    chains = searched.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("block", slim.alias("ways")))).alias("blocks"))
    link_type = pa.schema([("conv", pa.string()), ("block", pa.int64()), ("rank", pa.int32())])
    links = chains.mapInArrow(by_row(chain_ranks, link_type), "conv string, block bigint, rank int")
    edits = searched.join(links, ["conv", "block"]).select("conv", "block", F.get("ways", F.col("rank"))["edits"].alias("edits"))
    edits = written(edits.join(blocks, ["conv", "block"]).select("places", "edits"), "edits")

    pieces = F.arrays_zip(F.col("places").alias("place"), F.regexp_extract_all("edits", F.lit("I*[DKR]"), F.lit(0)).alias("piece"))
    placed = edits.select(F.explode(pieces).alias("p")).select(F.col("p.place").alias("place"), F.col("p.piece").alias("piece"))
    repeats = F.repeat(F.lit("D"), (F.col("copies") - stays.cast("long")).cast("int"))
    columns = ["conv_id", "turn", "role", "text", "place", "copies", "fault", "edits"]
    planned = rows.join(placed, "place", "left").withColumn("edits", F.concat(F.coalesce("piece", F.lit("")), repeats)).select(*columns)
    # insertions after the last turn go after everything else of their conversation
    at_end = edits.select(F.element_at("places", -1).alias("place"), F.regexp_extract("edits", "I+$", 0).alias("more")).filter("more != ''")
    after = rows.join(at_end, "place").select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
        F.lit(2**63 - 1).alias("place"), F.lit(0).cast("long").alias("copies"), F.lit(None).cast("string").alias("fault"), F.col("more").alias("edits"),
    )
    return planned.unionByName(after)


class Repaired:
    """Follows the plan of one conversation: what it leaves, and what was wrong."""

    def __init__(self, conv_id: int | None, costs: Costs):
        self.counts = {"conv_id": conv_id} | dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.costs, self.state, self.before, self.turn = costs, NOTHING, "", None
        self.audit, self.digest, self.lines = [], hashlib.sha256(), 0

    def add(self, row: dict) -> list[dict]:
        """Count what is wrong with the next row and return the turns that take its place."""
        counts, copies = self.counts, row["copies"]
        if row["turn"] is not None:
            counts["gaps"] += max(row["turn"] - self.turn - 1, 0) if self.turn is not None else 0
            self.turn = row["turn"]
        if copies:
            initial = row["role"][:1]
            counts["illegal"] += copies - 1 + (self.before + initial not in LAWFUL_NEIGHBOURS and self.before != "")
            counts["blank" if row["fault"] == "blank" else "duplicate"] += copies - 1
            self.before = initial or " "
        if row["fault"]:
            counts[row["fault"]] += 1
        self.audit.append(row["edits"])
        counts["cost"] += row["edits"].count("D") * self.costs.delete
        return [self.turn_left(row, edit) for edit in row["edits"].replace("D", "")]

    def turn_left(self, row: dict, edit: str) -> dict:
        kept = edit == "K"
        self.state = row["role"][:1] if kept else next_role(self.state)
        role, text = row["role"] if kept else ROLES[self.state], "" if edit == "I" else row["text"]
        self.counts["cost"] += {"I": self.costs.insert, "K": self.costs.keep, "R": self.costs.rerole}[edit]
        self.counts["cost"] += self.costs.truncated * (edit != "I" and row["fault"] == "truncated")
        self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.lines += 1
        return {"conv_id": row["conv_id"], "position": self.lines, "edit": edit, "role": role, "text": text}

    def summary(self) -> dict:
        return self.counts | {"audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def followed(plan: DataFrame, costs: Costs, columns: str, whole: bool) -> DataFrame:
    """The turns that a plan leaves, or with ``whole`` one summary for each conversation.

    A conversation's rows stream in order through one task, which holds a batch of them at a time.
    """
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in re.findall(r"(\w+) (\w+)", columns)])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            turns, ended = [], []
            for row in batch.to_pylist():
                if current is None or current.counts["conv_id"] != row["conv_id"]:
                    ended += [current.summary()] if current else []
                    current = Repaired(row["conv_id"], costs)
                turns += current.add(row)
            yield pa.RecordBatch.from_pylist(ended if whole else turns, schema)
        if current and whole:
            yield pa.RecordBatch.from_pylist([current.summary()], schema)

    return plan.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(follow, columns)


def repaired_turns(plan: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The turns that a repair plan leaves, numbered from 1 in each conversation, with the edit (K, R or I) that each is due to."""
    return followed(plan, costs, "conv_id long, position long, edit string, role string, text string", False)


def summaries(plan: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Per conversation of a repair plan: its faults, the cost and letters of its edits, and a digest of what is left.

    ``gaps`` counts the missing turn numbers and ``illegal`` the neighbours
    whose roles can't follow each other.  The digest is the SHA-256 of the
    remaining turns as lines of ``role:text``, which has to see them in order.
    """
    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return followed(plan, costs, f"{columns}, audit string, repaired_sha256 string", True)
