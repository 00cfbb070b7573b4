"""Repair of small made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from regionlake.llm.conversations import Costs, repair_plan, repaired_turns, summaries

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def ordered(turns: list[tuple]) -> list[tuple]:
    """A conversation's (turn, role, text) in order; a null role or text is one space."""
    named = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in turns]
    return sorted(named, key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))


def faults(rows: list[tuple]) -> list[str | None]:
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple], found: list[str | None], costs: Costs) -> tuple[int, str, tuple]:
    """Cost, letters and lines of the best edits: all ways of up to two insertions in a row, shortest suffixes first."""
    best: dict[str, tuple] = {state: ((0, "", ()) if state in "-a" else None) for state in "-sua"}

    def with_insertions(after: dict) -> dict:
        for _ in range(3):
            for state in "-sua":
                role = "a" if state == "u" else "u"
                if after[role]:
                    cost, letters, lines = after[role]
                    offer = (cost + costs.insert, "I" + letters, (f"{ROLES[role]}:", *lines))
                    after[state] = min(after[state] or offer, offer)
        return after

    best = with_insertions(best)
    for (_, role, text), fault in reversed(list(zip(rows, found, strict=True))):
        before: dict[str, tuple | None] = {}
        for state in "-sua":
            offers = []
            other = "a" if state == "u" else "u"
            if best[state]:
                offers.append((best[state][0] + costs.delete, "D" + best[state][1], best[state][2]))
            if fault in (None, "truncated"):
                extra = costs.truncated * (fault == "truncated")
                if (role[:1] == other or (role[:1], state) == ("s", "-")) and best[role[:1]]:
                    cost, letters, lines = best[role[:1]]
                    offers.append((cost + costs.keep + extra, "K" + letters, (f"{role}:{text}", *lines)))
                if best[other]:
                    cost, letters, lines = best[other]
                    offers.append((cost + costs.rerole + extra, "R" + letters, (f"{ROLES[other]}:{text}", *lines)))
            before[state] = min(offers) if offers else None
        best = with_insertions(before)
    return best["-"]


def expected(conv_id: int, turns: list[tuple], costs: Costs) -> tuple:
    rows = ordered(turns)
    found = faults(rows)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [one[1][:1] + two[1][:1] for one, two in zip(rows, rows[1:], strict=False)]
    cost, letters, lines = cheapest(rows, found, costs)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    illegal = sum(pair not in ("su", "ua", "au") for pair in pairs)
    return (conv_id, gaps, *[found.count(x) for x in ("blank", "duplicate", "truncated")], illegal, cost, letters, digest)


def made_up(seed: int) -> dict[int, list[tuple]]:
    """Conversations with missing, repeated, blank and unfinished turns, odd roles and nulls."""
    draw, out = random.Random(seed), {}
    for conv in range(150):
        texts = [None, "", " \n", "Hello.", "Why?", "It was", "So be it! ", "x" * 3000, "é."]
        out[conv] = [
            (draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(texts[draw.choice((0, 3)) :]) if draw.random() < 0.7 else f"Turn {k}.")
            for k in range(draw.randint(1, 9))
        ]
        out[conv] += out[conv][: draw.choice((0, 0, 2))]
    return out


@pytest.mark.parametrize(("block_turns", "costs"), [(256, Costs()), (2, Costs()), (3, Costs(insert=1, truncated=1)), (1, Costs(insert=1, delete=3))])
def test_cheapest_first_edits(spark, block_turns, costs):
    found = made_up(block_turns)
    rows = [(conv, *turn) for conv, turns in found.items() for turn in turns]
    plan = repair_plan(spark.createDataFrame(rows, SCHEMA).repartition(5), costs, block_turns)
    got = {row.conv_id: tuple(row) for row in summaries(plan, costs).collect()}
    for conv, turns in found.items():
        assert got[conv] == expected(conv, turns, costs), turns
    assert len(got) == len(found)


def test_what_is_left_alternates(spark):
    rows = [(conv, *turn) for conv, turns in made_up(9).items() for turn in turns]
    left = repaired_turns(repair_plan(spark.createDataFrame(rows, SCHEMA))).collect()
    roles: dict[int, str] = {}
    for row in sorted(left, key=lambda x: (x.conv_id, x.position)):
        roles[row.conv_id] = roles.get(row.conv_id, "") + row.role[0]
    assert roles and all(re.fullmatch("s?(ua)+", x) for x in roles.values())


def test_long_conversation_repeated_turns_and_no_turns(spark):
    long = [(1, k, ("user", "assistant")[k % 2], f"{k}." if k % 7 else f"{k}") for k in range(2000)]
    rows = [*long, *[(2, 0, "user", "Hi."), (2, 1, "assistant", "Hi there.")] * 3000, (None, 1, "user", "No id.")]
    found = {row.conv_id: row for row in summaries(repair_plan(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert tuple(found[1]) == expected(1, [row[1:] for row in long], Costs())
    assert (found[2].duplicate, found[2].audit, found[2].cost) == (5998, "K" + "D" * 2999 + "K" + "D" * 2999, 2 * 5998)
    assert (found[None].audit, found[None].cost) == ("D", 2)
    assert summaries(repair_plan(spark.createDataFrame([], SCHEMA))).count() == 0
