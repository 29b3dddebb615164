"""Removing lines that stand in several documents.

The corpus is read into blocks of line digests.  Two Bloom filters tell lines seen once from
lines seen more often.  They are cut into parts, as many as the corpus needs: a block sends
each part the bits of its own lines and hears which of them are suspected repeats.  Only those
are shuffled, to confirm the repeat and to find the first document that holds the line.

A block sends each line once, however many of its documents hold it, and tells them itself
what to drop.  So a line that stands everywhere costs a row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.scan import WHITESPACE, binaries, carried_schema, carry, dealt, joined, mix

#: Bits of each filter in a part, and the bytes of text that share a part.
FILTER_BITS = 1 << 23
PART_TEXT = 32 << 20
HELD_LINES = 200_000
DIGEST_BYTES = 16

BLOCKS = "block long, keys binary, firsts binary, lasts binary, docs binary, lines binary"
SENT = "part long, block long, bits binary, several binary"
SUSPECTED = "block long, part long, suspected binary"
HELD = "part long, block long, keys binary, lines binary, firsts binary, lasts binary"
FIRSTS = "block long, lines binary, firsts binary"


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends and with A-Z in lower case."""
    return line.strip(WHITESPACE).lower()


def _long_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    keys = {line_key(x) for x in text.split(b"\n")} if text else set()
    return {k for k in keys if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars}


def _table(schema: str, *columns) -> pa.Table:
    """A table of binaries and 64-bit integers; without columns, an empty one."""
    fields = [field.split() for field in schema.split(", ")]
    kinds = [pa.binary() if kind == "binary" else pa.int64() for _, kind in fields]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns or [[]] * len(kinds), kinds)], [n for n, _ in fields])


def _pairs(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, 2)


def _new(keys: np.ndarray) -> np.ndarray:
    """Which of the ordered keys differ from the one before."""
    return np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[:len(keys)]


def _blocks(min_chars: int):
    """Blocks of distinct lines in order, with their first and last document, and of all holders."""
    def block_of(number: int, docs: list[int], digests: list[bytes]) -> pa.RecordBatch:
        keys, docs = _pairs(np.frombuffer(b"".join(digests), np.uint64)), np.array(docs, np.int64)
        order = np.lexsort((docs, keys[:, 1], keys[:, 0]))
        keys, docs = keys[order], docs[order]
        new = _new(keys)
        begins = np.flatnonzero(new)
        lasts = docs[np.append(begins[1:], len(docs)) - 1]
        lines = (np.cumsum(new) - 1).astype(np.int32)
        return _table(BLOCKS, [number], *[[x.tobytes()] for x in (keys[begins], docs[begins], lasts, docs, lines)]).to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, docs, digests = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                digests.extend(map(xxhash.xxh3_128_digest, _long_keys(text, min_chars)))
                docs.extend([doc] * (len(digests) - len(docs)))
                if len(digests) >= HELD_LINES:
                    yield block_of(number, docs, digests)
                    number, docs, digests = number + 1, [], []
        if digests:
            yield block_of(number, docs, digests)

    return run


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that ordered keys belong to, and the cuts between them."""
    part = ((keys[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    return part[begins], np.append(begins, len(part))


def _send_bits(parts: int, filter_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = _pairs(np.frombuffer(row["keys"], np.uint64))
                bits = np.stack([mix(keys[:, 1], i) % np.uint64(filter_bits) for i in (1, 2)], axis=1).astype(np.uint32)
                part, cuts = _by_part(keys, parts)
                yield from _table(SENT, part, np.full(len(part), row["block"]), binaries(bits.view(np.uint64).ravel(), cuts),
                                  binaries(np.frombuffer(row["firsts"], np.int64) < np.frombuffer(row["lasts"], np.int64),
                                           cuts)).to_batches()

    return run


def _suspect(filter_bits: int):
    """Fill a part's two filters, and tell each block which of its lines have all bits in the second."""
    def run(sent: pa.Table) -> pa.Table:
        once, twice = np.zeros(filter_bits, bool), np.zeros(filter_bits, bool)
        bits = [np.frombuffer(b, np.uint32) for b in sent["bits"].to_pylist()]
        for own, several in zip(bits, sent["several"].to_pylist()):
            twice[own[once[own]]] = True
            twice[_pairs(own)[np.frombuffer(several, bool)]] = True
            once[own] = True
        return _table(SUSPECTED, sent["block"].to_numpy(), sent["part"].to_numpy(),
                      [twice[_pairs(own)].all(axis=1).tobytes() for own in bits])

    return run


def _send_suspects(parts: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return _table(HELD)
        at = np.flatnonzero(joined(answers.sort_by("part")["suspected"], bool))
        keys = _pairs(joined(block["keys"], np.uint64))[at]
        part, cuts = _by_part(keys, parts)
        return _table(HELD, part, np.full(len(part), block["block"][0].as_py()), binaries(keys.ravel(), 2 * cuts),
                      binaries(at, cuts), *[binaries(joined(block[name], np.int64)[at], cuts) for name in ("firsts", "lasts")])

    return run


def _first_documents(held: pa.Table) -> pa.Table:
    """The first document of every line, for blocks in which a later one holds it."""
    keys = _pairs(joined(held["keys"], np.uint64))
    lines, firsts, lasts = (joined(held[name], np.int64) for name in ("lines", "firsts", "lasts"))
    block = np.repeat(held["block"].to_numpy(), [len(x) // 8 for x in held["lines"].to_pylist()])
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    begins = np.flatnonzero(_new(keys[order]))
    first = np.empty(len(keys), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(firsts[order], begins), np.diff(np.append(begins, len(keys))))
    later = np.flatnonzero(lasts > first)
    later = later[np.argsort(block[later], kind="stable")]
    begins = np.flatnonzero(np.diff(block[later], prepend=-1))
    cuts = np.append(begins, len(later))
    return _table(FIRSTS, block[later][begins], binaries(lines[later], cuts), binaries(first[later], cuts))


def _tell_documents(block: pa.Table, answers: pa.Table) -> pa.Table:
    """The digests of the lines that each document has to drop."""
    if not len(block) or not len(answers):
        return _table("doc long, gone binary")
    keys, docs = _pairs(joined(block["keys"], np.uint64)), joined(block["docs"], np.int64)
    first = np.full(len(keys), np.iinfo(np.int64).max)
    first[joined(answers["lines"], np.int64)] = joined(answers["firsts"], np.int64)
    lines = joined(block["lines"], np.int32)
    gone = np.flatnonzero(docs > first[lines])
    gone = gone[np.argsort(docs[gone], kind="stable")]
    begins = np.flatnonzero(np.append(True, np.diff(docs[gone]) != 0)[:len(gone)])
    cuts = np.append(begins, len(gone))
    return _table("doc long, gone binary", docs[gone][begins], binaries(keys[lines[gone]].ravel(), 2 * cuts))


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            parts = (text or b"").split(b"\n")
            kept = parts
            if found:
                gone = {x[i:i + DIGEST_BYTES] for x in found for i in range(0, len(x), DIGEST_BYTES)}
                kept = [x for x in parts if xxhash.xxh3_128_digest(line_key(x)) not in gone]
            texts.append(None if text is None else b"\n".join(kept))
            lines.append(len(parts))
            dropped.append(len(parts) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(texts, pa.binary()), pa.array(lines, pa.int64()),
             pa.array(dropped, pa.int64())], ["rest", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, filter_bits: int = FILTER_BITS, part_text: int = PART_TEXT) -> DataFrame:
    """Drop each line that a document with a smaller id holds too.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z; lines under ``min_chars`` code points always stay.  Rows with equal ids count as one
    document.  A row without an id keeps all its lines and takes none from others.  A null
    text stays null and counts as one empty line, which an empty text is too.

    Returns all columns of ``docs`` with the text replaced, plus n_lines (before) and
    n_dropped; columns already called that are replaced.
    """
    known = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    parts = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_text
    held = dealt(known.mapInArrow(_blocks(min_chars), BLOCKS), parts, "block")
    suspected = held.mapInArrow(_send_bits(parts, filter_bits), SENT).groupBy("part").applyInArrow(_suspect(filter_bits), SUSPECTED)
    firsts = (held.groupBy("block").cogroup(suspected.groupBy("block")).applyInArrow(_send_suspects(parts), HELD)
              .groupBy("part").applyInArrow(_first_documents, FIRSTS))
    drops = (held.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(_tell_documents, "doc long, gone binary")
             .groupBy("doc").agg(F.collect_list("gone").alias("gone")))

    made = {text_col, "n_lines", "n_dropped"}
    source = carry(docs, text_col, [c for c in docs.columns if c not in made])
    told = source.join(drops, source[f"rest.{id_col}"] == drops["doc"], "left").select("rest", "text", "gone")
    out = told.mapInArrow(_drop, carried_schema(source, "text binary, n_lines long, n_dropped long"))
    return out.select(*[F.col("text").cast("string").alias(c) if c == text_col else F.col(f"rest.`{c}`")
                        for c in docs.columns if c not in made - {text_col}], "n_lines", "n_dropped")
