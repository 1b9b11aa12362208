"""Repair of conversations: the cheapest edits after which roles alternate as they should.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Each turn is kept (K), given the other speaker's role (R) or
deleted (D), and empty turns may be inserted (I).  The audit is the string of these
letters; of all cheapest audits the least in ASCII order counts.

Costs to the end are computed backwards for every place and state.  The arcs that keep to
the least cost are then ranked by the audits that begin with them, for audit lengths of
successive powers of two: two ranks of one length, joined by a pointer that jumps over the
first half, give the rank of twice the length.  The least first arc and the doubled
pointers yield the path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.ordering import numbered
from rewardlens.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5        # costs; keeping a turn costs nothing
LETTERS = np.frombuffer(b" DIKR", np.uint8)           # by rank: the end comes before every letter
_BLANKS = r"\x20\x09-\x0D"

# States by what came last: 0 nothing, 1 system, 2 user, 3 assistant.  A conversation may end in 0 or 3.
_SPOKEN = np.array([2, 2, 3, 2])                      # state after the speaker whose turn it is
_KEPT = np.array([[-1, -1, -1, -1], [1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1]])   # by role's initial: other, s, u, a
_FAR = 1 << 60
_BLOCK = 1 << 14                                      # turns whose path is held in memory at once


def _costs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Least cost from every place and state to the end; a conversation has one place more than turns."""
    ends = np.cumsum(lengths + 1) - 1
    to_go = np.full((len(codes), 4), _FAR, np.int64)

    def settle(at: np.ndarray, cost: np.ndarray) -> None:
        for _ in range(2):
            cost = np.minimum(cost, INSERT + cost[:, _SPOKEN])
        to_go[at] = cost

    settle(ends, np.tile([0, _FAR, _FAR, 0], (len(ends), 1)))
    longest = np.argsort(-lengths, kind="stable")
    ends, lengths = ends[longest], lengths[longest]
    for back in range(1, int(lengths.max(initial=0)) + 1):
        at = ends[: np.searchsorted(-lengths, -back, "right")] - back
        after, fault, role = to_go[at + 1], codes[at] % 4, codes[at] // 4
        stay = np.where(fault == 3, TRUNCATED, np.where(fault == 0, 0, _FAR))[:, None]
        state = _KEPT[role]
        keep = np.where(state >= 0, np.take_along_axis(after, np.maximum(state, 0), 1), _FAR)
        settle(at, np.minimum(np.minimum(DELETE + after, stay + keep), stay + REROLE + after[:, _SPOKEN]))
    return to_go


def _least_paths(codes: np.ndarray, to_go: np.ndarray, last: np.ndarray, final: np.ndarray,
                 begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least cheapest audits of pieces of conversations: their letters, lengths and closing states.

    ``last`` marks the places where a piece ends, ``final`` those where its conversation
    does too; ``begin`` holds the pieces' first nodes (place x 4 + state).
    """
    places = np.arange(len(codes))[:, None]
    fault, role, open_ = codes[:, None] % 4, codes // 4, ~last[:, None]
    stay = np.where(fault == 3, TRUNCATED, 0)
    usable = open_ & ((fault == 0) | (fault == 3))
    after = (places + 1) * 4
    kept, spoken, same = _KEPT[role], np.tile(_SPOKEN, (len(codes), 1)), np.tile(np.arange(4), (len(codes), 1))
    heads = np.stack([after + same, places * 4 + spoken, after + kept, after + spoken], 2)
    prices = np.stack(np.broadcast_arrays(DELETE + 0 * same, INSERT + 0 * same, stay + 0 * same, stay + REROLE + 0 * same), 2)
    valid = np.stack(np.broadcast_arrays(open_ & (same >= 0), open_ | final[:, None] & (same >= 0), usable & (kept >= 0), usable & (same >= 0)), 2)
    known = to_go.ravel()
    cheapest = valid & (prices + known[np.where(valid, heads, 0)] == to_go[:, :, None]) & (to_go[:, :, None] < _FAR)
    node, letter = np.nonzero(cheapest.reshape(-1, 4))
    head, rank = heads.reshape(-1, 4)[node, letter], letter + 1
    # one closing arc per state follows the others; it leads to itself
    arcs = len(node)
    rank = letters = np.concatenate([rank, np.zeros(4, np.int64)])
    least = np.full(len(known), -1)
    least[node[::-1]] = np.arange(arcs)[::-1]          # arcs of a node are in the order of their ranks
    closing = last[:, None] & (~final[:, None] | (to_go == 0))
    least = np.where(closing.ravel(), arcs + np.tile(np.arange(4), len(codes)), least)
    jump = np.concatenate([least[head], arcs + np.arange(4)])
    steps, jumps = (rank > 0).astype(np.int64), []
    while (jump < arcs).any():
        jumps.append(jump)
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        steps, jump = steps + steps[jump], jump[jump]
    jumps.append(jump)
    # the arcs of a first node compete with their final ranks
    order = np.lexsort((rank[:arcs], node))
    first = np.full(len(known), -1)
    first[node[order][::-1]] = order[::-1]
    start = np.where(least[begin] >= arcs, least[begin], first[begin])
    lengths = steps[start]
    arc = np.repeat(start, lengths)
    place = np.arange(len(arc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for k, pointer in enumerate(jumps):
        arc = np.where(place >> k & 1, pointer[arc], arc)
    return LETTERS[letters[arc]], lengths, jump[start] - arcs


def cheapest_edits(conversations: list[np.ndarray]) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of conversations, given as arrays of role x 4 + fault."""
    lengths = np.array([len(c) for c in conversations], np.int64)
    codes = np.concatenate([np.append(c, 0) for c in conversations]).astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    to_go = _costs(codes, lengths)
    audits, state = [[] for _ in conversations], np.zeros(len(lengths), np.int64)
    for done in range(0, int(lengths.max()) + 1, _BLOCK):
        piece = np.flatnonzero(lengths >= done) if done == 0 else np.flatnonzero(lengths > done)
        if not len(piece):
            break
        sizes = np.minimum(lengths[piece] - done, _BLOCK) + 1
        offset = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts[piece] + done - offset, sizes)
        last = np.zeros(len(at), bool)
        last[offset + sizes - 1] = True
        final = np.zeros(len(at), bool)
        final[offset + sizes - 1] = lengths[piece] - done <= _BLOCK
        letters, counts, state[piece] = _least_paths(codes[at], to_go[at], last, final, offset * 4 + state[piece])
        text = letters.tobytes().decode()
        for c, end, n in zip(piece, np.cumsum(counts), counts):
            audits[c].append(text[end - n: end])
    return to_go[starts, 0], ["".join(a) for a in audits]


def _batches(frames: Iterable[pd.DataFrame], letters: str, most: int = 200_000) -> Iterator[pd.DataFrame]:
    """Rows in frames of about ``most`` turns, of which ``letters`` holds one each."""
    for frame in frames:
        for _, part in frame.groupby(frame[letters].str.len().cumsum() // most, sort=False):
            yield part


def _audited(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _batches(frames, "codes"):
        codes = [np.frombuffer(c.encode(), np.uint8) - ord("A") for c in frame["codes"]]
        cost, audits = cheapest_edits(codes)
        out = frame.assign(cost=cost, audit=audits)
        for k, name in enumerate(("blank", "duplicate", "truncated"), 1):
            out[name] = [int((c % 4 == k).sum()) for c in codes]
        pairs = [c[:-1] // 4 * 4 + c[1:] // 4 for c in codes]
        out["illegal"] = [len(p) - int(np.isin(p, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2]).sum()) for p in pairs]
        yield out[["conversation", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]]


def _steps(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that an audit leaves: place in the result, place in the input, and a role if it is new."""
    for frame in _batches(frames, "audit"):
        lengths = frame["audit"].str.len().to_numpy()
        turns = pd.DataFrame({"conversation": np.repeat(frame["conversation"].to_numpy(), lengths),
                              "letter": np.frombuffer("".join(frame["audit"]).encode(), np.uint8)})
        one = turns["conversation"]
        turns["node"] = (turns["letter"] != ord("I")).groupby(one).cumsum() - 1
        turns = turns[turns["letter"] != ord("D")]
        left = turns.groupby("conversation")
        from_end = left.cumcount(ascending=False)          # a repaired conversation ends with the assistant
        role = np.where(turns["letter"] == ord("K"), None, np.where(from_end % 2, "user", "assistant"))
        yield turns.assign(step=left.cumcount(), new_role=role, node=turns["node"].where(turns["letter"] != ord("I"), -1))[
            ["conversation", "step", "node", "new_role"]]


def _filled(turns: DataFrame) -> DataFrame:
    """``turns`` with a key for the conversation, nulls in role and text as one space, and the text's digest."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(F.coalesce(F.concat(F.lit("/"), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
                        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.sha2(text, 256).alias("digest"))


def _conv_id(turns: DataFrame) -> Column:
    """The conversation's id from its key."""
    kind = turns.schema["conv_id"].dataType
    return F.when(F.col("conversation") != "", F.substring("conversation", 2, 1 << 30)).cast(kind).alias("conv_id")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """One narrow row per turn: ``conversation, turn, role, digest, node, code``, without its text.

    Turns come by ``turn`` (nulls first), then role and text: its first hundred characters
    and its digest.  ``code`` holds the role's initial and the turn's first fault: blank,
    duplicate (role and text as in an earlier turn) or truncated (no final ``. ! ?``).
    """
    end = F.regexp_extract("text", rf"([^{_BLANKS}])[{_BLANKS}]*\z", 1)
    narrow = _filled(turns).select("conversation", "turn", "role", "digest", F.substring("text", 1, 100).alias("head"), end.alias("end"))
    rows = numbered(narrow, "conversation", "turn", "role", "head", "digest").drop("head", "size")
    firsts = rows.groupBy("conversation", "role", "digest").agg(F.min("node").alias("node")).select("conversation", "node", F.lit(True).alias("new"))
    fault = F.when(F.col("end") == "", 1).when(F.col("new").isNull(), 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    initial = F.position(F.substring("role", 1, 1), F.lit("sua"))
    role = F.when(F.col("role") == "", 0).otherwise(initial)
    return rows.join(firsts, ["conversation", "node"], "left").withColumn("code", F.char(ord("A") + role * 4 + fault)).drop("new", "end")


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of :func:`numbered_turns`.

    Returns ``conversation, gaps, blank, duplicate, truncated, illegal, cost, audit``.
    ``gaps`` are the turn numbers missing between the least and the largest, ``illegal``
    the neighbours whose roles do not follow one another.  A conversation meets in one
    row only as a letter per turn, as long as the audit itself.
    """
    def joined(column: str, part: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(column, part))), lambda x: x[part]), "").alias("codes")
    blocks = rows.groupBy("conversation", F.floor(F.col("node") / 4096).alias("block")).agg(joined("node", "code"))
    strips = blocks.groupBy("conversation").agg(joined("block", "codes"))
    audits = strips.mapInPandas(_audited, "conversation string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    numbers = rows.groupBy("conversation", "turn").agg(F.lit(1).alias("one")).groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return numbers.join(audits, "conversation")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audits of all conversations, and their repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; more columns are left out.  Nulls in role
    or text count as one space, rows without ``conv_id`` form one conversation, and
    repeated rows are duplicates.  Audits are as in :func:`audit_conversations`, with
    ``conv_id``.  Repaired turns have ``conv_id, step, role, text``, with ``step`` from 0;
    a conversation that loses every turn has none.  Empty tables give empty results.
    """
    rows = stored(numbered_turns(turns), "turns")
    audits = stored(audit_conversations(rows), "audits")
    steps = audits.select("conversation", "audit").mapInPandas(_steps, "conversation string, step long, node long, new_role string")
    placed = steps.join(rows.select("conversation", "node", "role", "digest"), ["conversation", "node"], "left")
    # a text that stays is the first of its kind, so one copy of each is enough
    same = ["conversation", "role", "digest"]
    texts = _filled(turns).groupBy(*same).agg(F.first("text").alias("text"))
    known = placed.where("node >= 0").join(texts, same).select("conversation", "step", F.coalesce("new_role", "role").alias("role"), "text")
    added = placed.where("node < 0").select("conversation", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    repaired = known.union(added).select(_conv_id(turns), "step", "role", "text")
    return audits.select(_conv_id(turns), *audits.columns[1:]), repaired


def _digests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each run of rows with one key, without holding a run in memory."""
    key, digest = None, None
    for frame in frames:
        done = []
        for name, line in zip(frame["conversation"], frame["line"]):
            if name != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = name, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["conversation", "sha256"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["conversation", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines by ``step``, read as a stream."""
    key = F.coalesce(F.concat(F.lit("/"), F.col("conv_id").cast("string")), F.lit(""))
    lines = turns.select(key.alias("conversation"), "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "step").select("conversation", "line")
    return ordered.mapInPandas(_digests, "conversation string, sha256 string").select(_conv_id(turns), "sha256")
