"""Chat formatting from a declarative template.

A finite-state machine over roles checks the turn order, and every conversation becomes
text segments that carry a loss flag.  All of it is built from SQL functions.

Texts may contain the template's own control strings.  Formatting puts one backslash
after the first character of such a string, before any backslashes that stand there
already, and ``unescape`` takes one away, so no text can pass for a control string and
every text comes back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mark:
    """What stands before and after a role's text, and whether the text is learned."""
    open: str
    close: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, and the transitions ``{state: {role: next state}}`` of valid orders.

    A turn of any other role, or of none, is marked by ``other`` with the role's name
    between ``name_open`` and ``name_close``.
    """
    marks: Mapping[str, Mark] = field(default_factory=lambda: {
        "system": Mark("<<SYS>>", "<</SYS>>"),
        "user": Mark("[INST] ", " [/INST]"),
        "assistant": Mark("<s>", "</s>", loss=True),
    })
    other: Mark = Mark("<<TURN>>", "<</TURN>>")
    name_open: str = "<<ROLE>>"
    name_close: str = "<</ROLE>>"
    transitions: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: {
        "start": {"system": "system", "user": "user"},
        "system": {"user": "user"},
        "user": {"assistant": "assistant"},
        "assistant": {"user": "user"},
    })
    accepting: tuple[str, ...] = ("user", "assistant")

    def __post_init__(self):
        controls = self.controls()
        for c in controls:
            if len(c) < 2 or "\\" in c:
                raise ValueError(f"a control string needs two characters and no backslash: {c!r}")
            if any(c[i:] == d[:len(c) - i] for d in controls for i in range(1, len(c))):
                raise ValueError(f"the end of {c!r} begins another control string")

    def controls(self) -> list[str]:
        """The control strings, without the blanks around them."""
        marks = [*self.marks.values(), self.other]
        found = {x.strip() for m in marks for x in (m.open, m.close)}
        return sorted(found | {self.name_open, self.name_close})

    def _places(self, escaped: bool) -> str:
        """Pattern of the place after a control string's first character."""
        by_first: dict[str, list[str]] = {}
        for c in self.controls():
            by_first.setdefault(c[0], []).append(_quoted(c[1:]))
        drop = r"\\" if escaped else ""
        return "|".join(rf"(?<={_quoted(first)}){drop}(?=\\*(?:{'|'.join(rest)}))"
                        for first, rest in sorted(by_first.items()))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._places(escaped=False)), F.lit(r"\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._places(escaped=True)), F.lit(""))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9 ])", r"\\\1", text)


def _role_map(template: ChatTemplate, pick) -> Column:
    return F.create_map(*[F.lit(x) for role, mark in template.marks.items()
                          for x in (role, pick(mark))])


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id`` with its text segments.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns stand in
    order of turn, then role, then text, nulls first; repeated rows stay.  A null text or
    role is an empty one, and rows whose conv_id is null form one conversation.  A
    conversation whose order the template does not allow is formatted too, with
    ``valid_order`` false.

    Returns conv_id, valid_order, segments (array of text and loss) and formatted, the
    segments' texts joined.
    """
    ordered = (turns.groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    opens = _role_map(template, lambda m: m.open)
    closes = _role_map(template, lambda m: m.close)
    losses = _role_map(template, lambda m: m.loss)
    moves = F.create_map(*[F.lit(x) for state, by_role in template.transitions.items()
                           for role, after in by_role.items() for x in (f"{state}\n{role}", after)])

    def segments(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        named = F.concat(F.lit(template.name_open), template.escape(role),
                         F.lit(template.name_close + template.other.open))
        text = template.escape(F.coalesce(turn["text"], F.lit("")))
        no = F.lit(False)
        return F.array(
            F.struct(F.coalesce(F.try_element_at(opens, role), named).alias("text"), no.alias("loss")),
            F.struct(text.alias("text"),
                     F.coalesce(F.try_element_at(losses, role), F.lit(template.other.loss)).alias("loss")),
            F.struct(F.coalesce(F.try_element_at(closes, role), F.lit(template.other.close)).alias("text"),
                     no.alias("loss")))

    def move(state: Column, turn: Column) -> Column:
        key = F.concat(state, F.lit("\n"), F.coalesce(turn["role"], F.lit("")))
        return F.coalesce(F.try_element_at(moves, key), F.lit("invalid"))

    return (ordered
            .select("conv_id",
                    F.aggregate("turns", F.lit("start"), move).isin(*template.accepting).alias("valid_order"),
                    F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (array of role and text) that a formatted conversation states."""
    opens = "|".join(_quoted(m.open) for m in template.marks.values())
    closes = "|".join(_quoted(m.close) for m in [*template.marks.values(), template.other])
    named = f"{_quoted(template.name_open)}.*?{_quoted(template.name_close)}{_quoted(template.other.open)}"
    pattern = F.lit(f"(?s)({opens}|{named})(.*?)({closes})")
    roles = F.create_map(*[F.lit(x) for role, m in template.marks.items() for x in (m.open, role)])
    before, after = len(template.name_open), len(template.name_close + template.other.open)

    def turn(mark: Column, text: Column) -> Column:
        name = F.substr(mark, F.lit(before + 1), F.length(mark) - before - after)
        return F.struct(F.coalesce(F.try_element_at(roles, mark), template.unescape(name)).alias("role"),
                        template.unescape(text).alias("text"))

    return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)),
                      F.regexp_extract_all(formatted, pattern, F.lit(2)), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format every conversation and describe what can be read back from the output.

    The turns are parsed from the formatted text; the learned text is what the segments
    flag.  Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each followed
    by a newline), loss_chars, loss_sha256, formatted_chars and valid_order.
    """
    out = format_conversations(turns, template)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: template.unescape(s["text"])), "")
    out = out.select("conv_id", "valid_order", "formatted", learned.alias("learned"),
                     read_turns(F.col("formatted"), template).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                  F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                      F.sha2(listed, 256).alias("turns_sha256"),
                      F.char_length("learned").cast("long").alias("loss_chars"),
                      F.sha2("learned", 256).alias("loss_sha256"),
                      F.char_length("formatted").cast("long").alias("formatted_chars"),
                      "valid_order")
