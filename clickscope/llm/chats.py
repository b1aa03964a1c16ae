"""Training windows of chats, cut at turns within a token budget.

Prefix sums of the turns' tokens place every turn. They first deal a conversation
into stretches of bounded size, so that even a conversation with very many turns
is spread over tasks. Within a stretch, turns are taken while they fit the budget.
Every window starts with the conversation's system turn and as much recent history
as allowed. Only assistant turns that are new in a window are targets; what is
repeated for context is left out of the loss.

Template: ``[INST] user [/INST]``, ``<s> assistant </s>``, ``<<SYS>> system <</SYS>>``;
any other role is named: ``[ROLE] name [/ROLE] text [/TURN]``. A backslash is put
before a mark that stands in a text, and one more if backslashes stand there already.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
MARK = r"(?:\[/?INST\]|<</?SYS>>|</?s>|\[/?ROLE\]|\[/TURN\])"
#: Tokens that the marks around a turn take at most, besides its text.
MARK_TOKENS = 12
#: Budgets of tokens in one stretch, and turns whose tokens are summed together.
BUDGETS_IN_STRETCH = 32
SUMMED_TOGETHER = 512

_escaped, _to_escape = re.compile(r"\\(\\*" + MARK + ")"), re.compile(r"(\\*" + MARK + ")")
_turn = re.compile(r"(?<!\\)(?:\[INST\] (?P<user>.*?) (?<!\\)\[/INST\]|<s> (?P<assistant>.*?) (?<!\\)</s>"
                   r"|<<SYS>> (?P<system>.*?) (?<!\\)<</SYS>>"
                   r"|\[ROLE\] (?P<role>.*?) (?<!\\)\[/ROLE\] (?P<text>.*?) (?<!\\)\[/TURN\])", re.DOTALL)


def escape(text: str) -> str:
    return _to_escape.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends there."""
    before, after = MARKS.get(role) or (f"[ROLE] {escape(role)} [/ROLE] ", " [/TURN]")
    body = escape(text)
    return before + body + after, len(before), len(before) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, as they were before formatting."""
    return [(unescape(m["role"]), unescape(m["text"])) if m["role"] is not None
            else (m.lastgroup, unescape(m[m.lastgroup])) for m in _turn.finditer(formatted)]


def lay_out(turns: list[dict], system: dict | None, first_new: int, budget: int, history: int) -> list[dict]:
    """Windows over ``turns[first_new:]``; the turns before are history for the first of them."""
    windows = []
    while first_new < len(turns):
        fixed = system["tokens"] if system and turns[first_new]["begin"] > system["begin"] else 0
        end, used = first_new + 1, fixed + turns[first_new]["tokens"]
        while end < len(turns) and used + turns[end]["tokens"] <= budget:
            used += turns[end]["tokens"]
            end += 1
        begin, room = first_new, min(history, budget - used)
        while begin and turns[begin - 1]["tokens"] <= room and not (fixed and turns[begin - 1]["begin"] == system["begin"]):
            begin -= 1
            room -= turns[begin]["tokens"]
        repeated = ([system] if fixed else []) + turns[begin:first_new]
        text = "".join(format_turn(t["role"], t["text"])[0] for t in repeated)
        new_from, targets = len(text), []
        for turn in turns[first_new:end]:
            formatted, a, b = format_turn(turn["role"], turn["text"])
            if turn["role"] == "assistant":
                targets.append({"begin": len(text) + a, "end": len(text) + b})
            text += formatted
        windows.append({"text": text, "new_from": new_from, "targets": targets})
        first_new = end
    return windows


def chat_windows(turns: DataFrame, tokens: Column, budget: int = 1024, history: int = 256) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    ``tokens`` gives the tokens of a text. Returns conv_id, ``stretch`` and ``window``
    (together the order within the conversation), ``text``, ``new_from`` (what stands
    before is repeated), and ``targets``, the spans of assistant text that are learnt.

    Turns are ordered by turn, null first, then by role and text; equal rows are turns
    of their own. A null text or role is an empty one. A turn is never cut: one that
    exceeds the budget stands alone after the system turn. Only the first system turn
    is repeated. Further columns are left out; an empty table gives an empty result.
    """
    sized = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (F.coalesce(tokens, F.lit(0)) + MARK_TOKENS).alias("tokens"),
        F.coalesce(F.floor(F.col("turn") / SUMMED_TOGETHER), F.lit(-(1 << 60))).alias("part"))
    sums = sized.groupBy("conv_id", "part").agg(F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("conv_id", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stretch = budget * BUDGETS_IN_STRETCH
    placed = (sized.withColumn("sum", F.sum("tokens").over(inside)).join(sums, ["conv_id", "part"])
              .withColumn("begin", F.col("before") + F.col("sum") - F.col("tokens"))
              .withColumn("own", F.floor(F.col("begin") / stretch))
              .withColumn("turn", F.struct("begin", "role", "text", "tokens")))
    system = (placed.where(F.col("role") == "system").groupBy("conv_id").agg(F.min("turn").alias("system")))
    # near the end of a stretch a turn is also history for the next one
    last = F.floor((F.col("begin") + history) / stretch)
    stretches = (placed.select("conv_id", "own", "turn", F.explode(F.sequence("own", last)).alias("stretch"))
                 .groupBy("conv_id", "stretch")
                 .agg(F.sort_array(F.collect_list("turn")).alias("turns"),
                      F.count_if(F.col("own") < F.col("stretch")).alias("old")).join(system, "conv_id", "left"))

    @F.pandas_udf("array<struct<text:string,new_from:int,targets:array<struct<begin:int,end:int>>>>")
    def windows(turns: pd.Series, system: pd.DataFrame, old: pd.Series) -> pd.Series:
        first = [None if pd.isna(s["begin"]) else s for s in system.to_dict("records")]
        return pd.Series([lay_out([dict(t) for t in ts], s, n, budget, history) for ts, s, n in zip(turns, first, old)])

    return (stretches.select("conv_id", "stretch", F.posexplode(windows("turns", "system", "old")).alias("window", "made"))
            .select("conv_id", "stretch", "window", "made.*"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation as its windows give it back.

    ``turns_sha256`` covers role and text of every turn, each ended by a newline;
    ``loss_sha256`` covers all targets, unescaped, in order.
    """

    @F.pandas_udf("turns int, said string, learnt string")
    def parsed(text: pd.Series, new_from: pd.Series, targets: pd.Series) -> pd.DataFrame:
        turns = [parse_turns(t[n:]) for t, n in zip(text, new_from)]
        return pd.DataFrame({
            "turns": [len(t) for t in turns],
            "said": ["".join(f"{role}\n{said}\n" for role, said in t) for t in turns],
            "learnt": ["".join(unescape(t[s["begin"]:s["end"]]) for s in spans) for t, spans in zip(text, targets)]})

    def joined(field: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("stretch", "window", f"back.{field}"))),
                                        lambda w: w[field]), "")

    whole = (windows.withColumn("back", parsed("text", "new_from", "targets")).groupBy("conv_id")
             .agg(F.sum("back.turns").alias("n_turns"), joined("said").alias("said"), joined("learnt").alias("learnt"),
                  F.sum(F.length("text")).alias("formatted_chars")))
    return whole.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        "formatted_chars")
