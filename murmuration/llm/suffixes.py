"""Removing byte strings that stand earlier in the corpus, by suffix arrays.

Windows that may be repeated are gathered as segments: neighbouring windows around one anchor,
which all differ, and the bytes they span.  Equal segments are settled by their hashes, first within a task and
then among all.  The rest meets by anchor in shards, where a suffix array of their text
brings equal strings together.  Around a common line most segments differ though they share an
anchor; their windows meet one by one, by a hash of their whole content, so no shard has to hold
all segments of a common anchor.

The array is built by induced sorting.  Suffixes are classified by whether the next one is
larger; the leftmost smaller ones cut the text into substrings, which are sorted and named;
their order then induces that of all suffixes in linear time.  Each step handles a whole
bucket of suffixes at once.  Common prefixes are computed in text order, where most follow
from the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from murmuration.llm import repeats
from murmuration.llm.passages import firsts, settle_windows, window_keys, window_rows
from murmuration.llm.scan import Block, blocks, byte_values, mix, stretch_hashes

WINDOW_BYTES = 100
GRAM_BYTES = 24
HELD_BYTES = 10 << 20
HELD_WINDOWS = 500_000
SHARD_TEXT = 1 << 20
NAMES = ["shard", "keys", "docs", "starts", "lengths", "text"]
SCHEMA = "shard int, keys binary, docs binary, starts binary, lengths binary, text binary"


def _spread(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A stable order by character, each one's place within its character, and the counts."""
    order = np.argsort(chars, kind="stable")
    ordered = chars[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(np.append(begins, len(chars)))
    return order, np.arange(len(chars)) - np.repeat(begins, counts), ordered[begins], counts


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost smaller suffixes."""
    sizes = np.bincount(text)
    tails = np.cumsum(sizes)
    heads = tails - sizes
    array = np.empty(len(text), np.int64)

    def push(items: np.ndarray, kind: bool, fill: np.ndarray, step: int) -> None:
        before = items[items > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            order, place, chars, counts = _spread(text[before])
            at = np.repeat(fill[chars], counts)
            array[at + place if step > 0 else at - 1 - place] = before[order]
            fill[chars] += step * counts

    present = np.flatnonzero(sizes)
    cuts = np.searchsorted(text[lms], np.arange(len(sizes) + 1))
    larger_ends = heads.copy()
    for c in present:
        a = heads[c]
        while a < larger_ends[c]:
            a, b = larger_ends[c], a
            push(array[b:a], False, larger_ends, 1)
        push(lms[cuts[c]:cuts[c + 1]], False, larger_ends, 1)
    smaller_begins = tails.copy()
    array[0], smaller_begins[0] = len(text) - 1, 0
    for c in present[::-1]:
        b = tails[c]
        while b > smaller_begins[c]:
            a, b = b, smaller_begins[c]
            push(array[b:a][::-1], True, smaller_begins, -1)
        push(array[heads[c]:larger_ends[c]][::-1], True, smaller_begins, -1)
    return array


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, compared over ``depth`` names at least."""
    ranks, size = names, 1
    while size < depth and ranks.max() + 1 < len(ranks):
        after = np.zeros_like(ranks)
        after[:-size] = ranks[size:] + 1
        pairs = ranks * (len(ranks) + 1) + after
        order = np.argsort(pairs, kind="stable")
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.append(0, pairs[order[1:]] != pairs[order[:-1]]))
        size *= 2
    return ranks


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` symbols at least.

    ``text`` holds small unsigned integers and ends with its only zero.
    """
    n = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = text[changes] < text[changes + 1]
    smaller = np.append(rises[np.searchsorted(changes, np.arange(n - 1))], True)
    is_lms = np.append(False, smaller[1:] & ~smaller[:-1])
    lms = np.flatnonzero(is_lms)
    array = _induce(text, smaller, lms[np.argsort(text[lms], kind="stable")])
    ordered = array[is_lms[array]]
    # two substrings are equal if their symbols are, up to and with the next one's first
    number = np.empty(n, np.int64)
    number[lms] = np.arange(len(lms))
    ends = np.append(lms[1:], n - 1) + 1
    hashes = stretch_hashes(mix(text.astype(np.uint64)), lms, ends)[number[ordered]]
    sizes = (ends - lms)[number[ordered]]
    new = np.append(False, (hashes[1:] != hashes[:-1]) | (sizes[1:] != sizes[:-1]))
    names = np.empty(len(lms), np.int64)
    names[number[ordered]] = np.cumsum(new)
    # a substring adds two symbols at least
    return _induce(text, smaller, lms[np.argsort(_ranks(names, depth // 2 + 1), kind="stable")])


def common_prefixes(data: np.ndarray, array: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """For every place in the text, how much its suffix shares with the one ordered before it.

    ``rest`` is the number of bytes up to the end of the place's own string.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[array[1:]] = array[:-1]
    before[array[0]] = n - 1
    follows = np.append(False, (before[1:] == before[:-1] + 1) & (data[:-1] == data[before[:-1]])
                        & (rest[:-1] > 0) & (rest[before[:-1]] > 0))
    at = np.flatnonzero(~follows)
    most = np.minimum(rest[at], rest[before[at]])
    padded = np.append(data, np.zeros(16, np.uint8)).tobytes()
    eights = np.ndarray((n + 8,), "<u8", padded, strides=(1,))
    shared = np.zeros(len(at), np.int64)
    active = np.flatnonzero(most > 0)
    while len(active):
        a, b = at[active] + shared[active], before[at[active]] + shared[active]
        differ = eights[a] ^ eights[b]
        same = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3
        shared[active] += same
        active = active[(same == 8) & (shared[active] < most[active])]
    total = np.zeros(n, np.int64)
    total[at] = np.minimum(shared, most) + at
    last = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return total[last] - np.arange(n)


def earlier_places(strings: list[bytes], window: int) -> np.ndarray:
    """For each byte of the joined strings, the first place of the window that starts there.

    Places without a whole window inside their string are -1.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    data = np.frombuffer(b"\0".join(strings) + b"\0\0", np.uint8)
    ends = np.cumsum(sizes) - 1
    text = data.astype(np.uint16) + np.uint16(2)
    text[ends], text[-1] = 1, 0
    rest = np.append(np.repeat(ends, sizes) - np.arange(len(data) - 1), 0)
    array = suffix_array(text, window)
    shared = common_prefixes(data, array, rest)[array]
    begins = np.flatnonzero(shared < window)
    first = np.minimum.reduceat(array, begins)
    out = np.full(len(data), -1)
    out[array] = np.repeat(first, np.diff(np.append(begins, len(array))))
    out[rest < window] = -1
    return out[:-1]


def _anchors(block: Block, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = byte_values(block.data)
    if len(values) < window:
        return values, values[:0], values[:0]
    starts = np.arange(len(values) - gram + 1)
    grams = stretch_hashes(values, starts, starts + gram) | np.uint64(1)
    valid = np.zeros(len(values) - window + 1, bool)
    for a, text in zip(block.text_starts.tolist(), block.texts):
        valid[a:max(a, a + len(text) - window + 1)] = True
    return values, grams, repeats.window_anchors(grams, valid, window - gram + 1)


def _placed(window: int, gram: int):
    def run(block: Block) -> np.ndarray:
        _, grams, anchors = _anchors(block, window, gram)
        return grams[repeats.anchor_places(grams, anchors, window - gram + 1)] if len(grams) else grams

    return run


def _known(runs: pa.RecordBatch) -> pa.RecordBatch:
    none = pa.array([None] * runs.num_rows, pa.binary())
    return pa.RecordBatch.from_arrays([runs.column(0), none, *runs.columns[1:], none], NAMES)


def _single(held: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of windows that meet by their own content and need no text."""
    for rows in window_rows(held, buckets):
        none = pa.array([None] * rows.num_rows, pa.binary())
        yield pa.RecordBatch.from_arrays([*rows.columns, none], NAMES)


def _segments(sketch, window: int, gram: int, buckets: int):
    def rows(held: list[tuple], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        keys, docs, starts, lengths = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((starts, docs))
        keys, docs, starts, lengths = keys[order], docs[order], starts[order], lengths[order]
        first = firsts(keys, docs, starts)
        later = (docs != docs[first]) | (starts != starts[first])
        yield _known(repeats.pack_runs(docs[later], starts[later], buckets, lengths[later]))
        own = np.flatnonzero(first == np.arange(len(first)))
        shards = (mix(keys[own, 0], 5) % np.uint64(buckets)).astype(np.int32)
        own = own[np.argsort(shards, kind="stable")]
        found, cuts = np.unique(np.sort(shards), return_index=True)
        for shard, a, b in zip(found, cuts, [*cuts[1:], len(own)]):
            part = own[a:b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()),
                 *[pa.array([x[part].tobytes()], pa.binary()) for x in (keys, docs, starts, lengths)],
                 pa.array([b"".join([texts[i] for i in order[part]])], pa.binary())], NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size = [], [], 0
        single, n_single = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, own in blocks(batch.column(1).to_pylist()):
                block = Block(own)
                values, grams, anchors = _anchors(block, window, gram)
                open_ = sketch.repeated(anchors)
                if not open_.any():
                    continue
                common = open_ & sketch.common(anchors)
                at = np.flatnonzero(common)
                if len(at):
                    text = np.searchsorted(block.text_starts, at, "right") - 1
                    single.append((window_keys(values, at, window), ids[first + text], at - block.text_starts[text]))
                    n_single += len(at)
                    if n_single >= HELD_WINDOWS:
                        yield from _single(single, buckets)
                        single, n_single = [], 0
                anchors = np.where(open_ & ~common, anchors, np.uint64(0))
                if not anchors.any():
                    continue
                # a window that starts past its neighbour's anchor has another one, if an equal one
                passed = grams[:len(anchors) - 1] == anchors[:-1]
                cuts = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | passed))
                lengths = np.diff(np.append(cuts, len(anchors)))
                cuts, lengths = cuts[anchors[cuts] > 0], lengths[anchors[cuts] > 0]
                ends = cuts + lengths + window - 1
                text = np.searchsorted(block.text_starts, cuts, "right") - 1
                keys = np.stack([anchors[cuts], stretch_hashes(values, cuts, ends)], axis=1)
                held.append((keys, ids[first + text], cuts - block.text_starts[text], lengths))
                data = block.data.tobytes()
                texts.extend([data[a:b] for a, b in zip(cuts.tolist(), ends.tolist())])
                size += int((ends - cuts).sum())
                if size >= HELD_BYTES:
                    yield from rows(held, texts)
                    held, texts, size = [], [], 0
        if held:
            yield from rows(held, texts)
        if single:
            yield from _single(single, buckets)

    return run


def _settle(window: int, buckets: int):
    """Settle equal segments among all tasks, and sort the suffixes of those that differ."""
    single = settle_windows(buckets)

    def run(part: pa.Table) -> pa.Table:
        settled = single(part.filter(part.column("text").is_null()))
        open_ = part.filter(part.column("text").is_valid())

        def joined(name, kind=np.int64):
            return np.frombuffer(b"".join(open_.column(name).to_pylist()), kind)

        keys = joined("keys", np.uint64).reshape(-1, 2)
        docs, starts, lengths = joined("docs"), joined("starts"), joined("lengths")
        text = b"".join(open_.column("text").to_pylist())
        ends = np.cumsum(lengths + window - 1)
        order = np.lexsort((starts, docs))
        keys, docs, starts, lengths, ends = keys[order], docs[order], starts[order], lengths[order], ends[order]
        first = firsts(keys, docs, starts)
        later = (docs != docs[first]) | (starts != starts[first])
        found = [repeats.pack_runs(docs[later], starts[later], buckets, lengths[later])]
        # only an anchor with several different segments leaves anything open
        own = np.flatnonzero(first == np.arange(len(first)))
        own = own[np.argsort(keys[own, 0], kind="stable")]
        _, begins, counts = np.unique(keys[own, 0], return_index=True, return_counts=True)
        own, group = own[np.repeat(counts > 1, counts)], np.repeat(begins, counts)[np.repeat(counts > 1, counts)]
        while len(own):
            size = np.cumsum(lengths[own] + window)
            cut = np.searchsorted(group, group[min(len(own) - 1, np.searchsorted(size, SHARD_TEXT))], "right")
            now, own, group = np.sort(own[:cut]), own[cut:], group[cut:]
            strings = [text[e - n - window + 1:e] for e, n in zip(ends[now].tolist(), lengths[now].tolist())]
            earlier = earlier_places(strings, window)
            at = np.flatnonzero((earlier >= 0) & (earlier != np.arange(len(earlier))))
            begin = np.cumsum(lengths[now] + window) - lengths[now] - window

            def place(x):
                i = np.searchsorted(begin, x, "right") - 1
                return docs[now[i]], starts[now[i]] + x - begin[i]

            (doc, start), (doc0, start0) = place(at), place(earlier[at])
            later = (doc != doc0) | (start != start0)
            found.append(repeats.pack_runs(doc[later], start[later], buckets))
        return pa.concat_tables([settled, pa.Table.from_batches(found)])

    return run


def _keep(window: int):
    def run(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        if not len(starts):
            return text, len(text), 0, 0
        gone = repeats.covered(len(text), starts, lengths, window)
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans

    return run


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW_BYTES, gram: int = GRAM_BYTES,
                          common: int = repeats.COMMON) -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which also starts earlier.

    Earlier is in a document with a smaller id, or further ahead in the same one; strings may
    overlap, never cross documents, and are judged on the input.  A null text is empty.  Rows
    with equal ids count as one document: a string at the same place of both does not repeat
    itself.  Rows without an id count as one document after all others.  Anchors that stand
    ``common`` times have their windows compared one by one, with the same result.

    Returns a row per row of ``docs``: doc_id, text (the kept bytes, which may cut a character),
    n_bytes, n_removed and n_spans (removed runs).
    """
    texts = repeats.identified(docs, id_col, text_col)
    buckets = repeats.bucket_count(texts)
    sketch = repeats.RepeatSketch(texts, _placed(window, gram), common)
    found = (texts.mapInArrow(_segments(sketch, window, gram, buckets), SCHEMA)
             .groupBy("shard").applyInArrow(_settle(window, buckets), repeats.RUNS))
    return repeats.remove_runs(docs, found, buckets, id_col, text_col, _keep(window),
                               ["n_bytes", "n_removed", "n_spans"])
