"""Finding benchmark items in documents, edits included.

An item may differ from a passage by a budget of character edits.  Cut into one more piece
than the budget has edits, at least one piece must stand in the passage unchanged.  One
automaton finds the pieces of all items in a single scan of each text, and Myers'
bit-parallel distance verifies the text around each hit.

The items are the query set: they travel to the tasks in blocks of bounded size, one scan of
the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
BLOCK_CHARS = 2_000_000


def normalized(text: str | None) -> str:
    """Lower case, with each run of white space as one blank."""
    return " ".join(text.lower().split()) if text else ""


class Item:
    """One benchmark item, prepared for the distance of any text to it."""

    def __init__(self, item_id: int, text: str, error_rate: float):
        self.item_id, self.text, self.size = item_id, text, len(text)
        self.budget = int(error_rate * self.size)
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[str, int]]:
        """The budget plus one pieces, and where each ends."""
        cuts = [self.size * i // (self.budget + 1) for i in range(self.budget + 2)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield self.text[a:b], b

    def distance(self, text: str) -> int:
        """Fewest edits between the item and any stretch of ``text``."""
        every, last = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus = every, 0
        score = best = self.size
        for c in text:
            equal = self.places.get(c, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up = minus | ~(horizontal | plus)
            down = plus & horizontal
            if up & last:
                score += 1
            elif down & last:
                score -= 1
                best = min(best, score)
            up, down = up << 1 & every, down << 1 & every
            plus = (down | ~(vertical | up)) & every
            minus = up & vertical
        return best


def find_items(text: str, items: list[Item], pieces: ahocorasick.Automaton) -> dict[int, int]:
    """The index and distance of every item within its budget somewhere in the text."""
    found: dict[int, int] = {}
    checked: dict[int, tuple[int, int]] = {}
    for end, owners in pieces.iter(text):
        for i, piece_end in owners:
            item, start = items[i], end + 1 - piece_end
            first, last = checked.get(i, (0, -1))
            if found.get(i) == 0 or first <= start <= last:
                continue
            # reads one budget further than this hit needs, which covers hits shifted by as much
            around = text[max(0, start - 2 * item.budget):max(0, start + item.size + 2 * item.budget)]
            checked[i] = start - item.budget, start + item.budget
            distance = item.distance(around)
            if distance <= item.budget:
                found[i] = min(distance, found.get(i, distance))
    return found


def _search(rows: list[tuple[int, str]], error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [Item(i, t, error_rate) for i, t in rows]
        owners: dict[str, list[tuple[int, int]]] = {}
        for i, item in enumerate(items):
            for piece, end in item.pieces():
                owners.setdefault(piece, []).append((i, end))
        if not owners:
            return
        automaton = ahocorasick.Automaton()
        for piece, at in owners.items():
            automaton.add_word(piece, at)
        automaton.make_automaton()
        for batch in batches:
            found = [(doc, items[i].item_id, distance, items[i].budget)
                     for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     for i, distance in find_items(normalized(text.as_py()), items, automaton).items()]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32())],
                ["doc_id", "item_id", "distance", "budget"])

    return run


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document and benchmark item (item_id, text) that it holds within the budget.

    Letters are compared in lower case and runs of white space as one blank.  The budget is
    ``error_rate`` times the item's length, rounded down.  Items and documents with a null,
    empty or blank text match nothing; repeated rows are each searched or reported.

    Returns doc_id, item_id, distance (fewest edits found) and budget.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.trim("text") != "")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        rows = [(r["item_id"], normalized(r["text"])) for r in block]
        found.append(texts.mapInArrow(_search([r for r in rows if r[1]], error_rate),
                                      "doc_id long, item_id long, distance int, budget int"))
    return reduce(DataFrame.unionAll, found)
