"""Removal of repeated passages with a sorted set of suffixes, built by a distributed merge sort.

Every string of LENGTH bytes that also starts earlier in the corpus is removed.  Comparing all suffixes would
move a hundred times the corpus, so the sort works on a content-defined choice of them.  Each such string has an
anchor: the 32-byte gram inside it with the smallest hash.  Equal strings have the same anchor at the same place,
and neighbouring strings mostly share theirs.  The job has five steps:

1. Grams of all anchors are counted, which rules out text that cannot repeat.
2. Every part of the corpus sorts the suffixes at its remaining anchors, each with what precedes it, and
   front-codes them: a suffix is stored without the prefix it shares with the one before.
3. The runs are exchanged and merged by loser trees that know the common prefixes and never compare them again.
   Equal suffixes meet, and all but the earliest are covered.
4. Suffixes that share only their gram are compared string by string.
5. The covered bytes are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.batches import ragged, release_memory
from logweave.llm.links import bounds
from logweave.session import read_table

LENGTH = 100
GRAM = 32
#: Text that one part of the corpus holds.
PART_BYTES = 8 << 20
#: Bytes that the search for anchors looks at in one step.
STEP_BYTES = 1 << 18
#: Suffixes with shared grams whose strings are compared in one step, unless one gram has more.
COMPARED = 1 << 12
#: Rows with equal ids are told apart in the upper bits of a position.
COPY_BITS = 40

_FACTOR = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def _progression(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class StringHashes:
    """64-bit hashes of the substrings of one length at all places of a buffer; keeps its powers for the next one."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(data) > len(self.up):
            self.up = _progression(_FACTOR, len(data))
            self.down = _progression(pow(_FACTOR, -1, 2**64), len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.up[:len(data)], out=sums[1:])
        hashes = sums[length:] - sums[:-length]
        hashes *= self.down[:len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        return hashes


_hashes = StringHashes()


def _steps(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Buffers of about STEP_BYTES with the places, text numbers, offsets and lengths of their pieces.

    Longer texts are cut into pieces that overlap by less than one string, so that no string is lost.
    """
    held: list[tuple[bytes, int, int]] = []
    size = 0

    def joined() -> tuple[np.ndarray, ...]:
        lengths = np.array([len(piece) for piece, _, _ in held])
        return (np.frombuffer(b"".join(piece for piece, _, _ in held), np.uint8), np.cumsum(lengths) - lengths,
                np.array([number for _, number, _ in held]), np.array([offset for _, _, offset in held]), lengths)

    for number, text in enumerate(texts):
        for offset in range(0, len(text) - LENGTH + 1, STEP_BYTES):
            piece = text[offset:offset + STEP_BYTES + LENGTH - 1]
            if size and size + len(piece) > STEP_BYTES:
                yield joined()
                held, size = [], 0
            held.append((piece, number, offset))
            size += len(piece)
    if held:
        yield joined()


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors with the strings that they stand for: text number, first string, number of strings, place, gram hash."""
    spread = LENGTH - GRAM + 1
    for data, starts, numbers, offsets, lengths in _steps(texts):
        grams = _hashes(data, GRAM)
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= spread:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (spread - width)], least[spread - width:])
        strings = lengths - LENGTH + 1
        place = ragged(starts, strings)
        at = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        piece = np.repeat(np.arange(len(starts)), strings)
        edges = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (piece[1:] != piece[:-1]), [True])))
        first, count = edges[:-1], np.diff(edges)
        piece, at, place = piece[first], at[first], place[first]
        shift = offsets[piece] - starts[piece]
        yield numbers[piece], place + shift, count, at + shift, grams[at].view(np.int64)


def _ordered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Ids, copy numbers of equal ids, and texts of a part, by id and text."""
    release_memory()
    ids, texts = table.column("_id").to_pylist(), [t or b"" for t in table.column("_text").to_pylist()]
    order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    ids = np.array([ids[i] for i in order], np.int64)
    edges = bounds(ids)
    copies = np.arange(len(ids)) - np.repeat(edges[:-1], np.diff(edges)) if len(ids) else ids
    return ids, copies, [texts[i] for i in order]


def _grams(table: pa.Table) -> pa.Table:
    """Distinct grams of a part's anchors."""
    _, _, texts = _ordered(table)
    found = [grams for *_, grams in anchors(texts)]
    grams = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    part = table.column("part")[0].as_py() if len(table) else 0
    return pa.table({"gram": grams, "part": pa.array(np.full(len(grams), part), pa.int32())})


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram, those whose gram occurs in several parts."""
    last = None  # the last row of the batch before, and whether it is already known to repeat
    for batch in batches:
        if not batch.num_rows:
            continue
        grams, parts = batch.column("gram").to_numpy(), batch.column("part").to_numpy()
        if last is not None:
            grams, parts = np.append(last[0], grams), np.append(last[1], parts)
        same = grams[1:] == grams[:-1]
        twice = np.zeros(len(grams), bool)
        twice[1:] |= same
        twice[:-1] |= same
        if last is not None:
            twice[0] |= last[2]
        last = grams[-1], parts[-1], twice[-1]
        yield pa.RecordBatch.from_arrays([pa.array(grams[:-1][twice[:-1]]), pa.array(parts[:-1][twice[:-1]])],
                                         ["gram", "part"])
    if last is not None and last[2]:
        yield pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]])], ["gram", "part"])


RUN = "target int, shared binary, sizes binary, tails binary, counts binary, ids binary, places binary"


def _common(one: bytes, other: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(one), len(other))
    while known < end:
        a, b = one[known:known + 16], other[known:known + 16]
        if a != b:
            size = min(len(a), len(b))
            different = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
            return known + size - (different.bit_length() + 7) // 8
        known += 16
    return end


def _suffix_runs(texts: pa.Table, repeated: pa.Table, targets: int) -> pa.Table:
    """Sorted, front-coded suffixes at the repeated anchors of a part, one run for each merging task.

    A suffix runs from the anchor to the end of its last string.  What precedes the anchor follows it in reverse,
    with its length in the last byte.  Equal suffixes are stored once with all their places.
    """
    ids, copies, documents = _ordered(texts)
    wanted = np.unique(repeated.column("gram").to_numpy())
    found = list(anchors(documents))
    empty = pa.table({f.split()[0]: pa.array([], pa.int32() if " int" in f else pa.binary()) for f in RUN.split(", ")})
    if not found:
        return empty
    number, first, count, at, grams = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(grams, kind="stable")
    edges = bounds(grams[order])
    here = np.zeros(len(grams), bool)
    here[order] = np.repeat(np.diff(edges) > 1, np.diff(edges))
    if len(wanted):
        here |= wanted[np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)] == grams
    chosen = np.flatnonzero(here)
    if not len(chosen):
        return empty
    chosen = chosen[np.lexsort((first[chosen], number[chosen]))]
    known: dict[bytes, int] = {}
    groups = np.empty(len(chosen), np.int64)
    for i, (n, low, many, anchor) in enumerate(zip(
            number[chosen].tolist(), first[chosen].tolist(), count[chosen].tolist(), at[chosen].tolist(), strict=True)):
        text = documents[n]
        key = text[anchor:low + many + LENGTH - 1] + text[low:anchor][::-1] + bytes((anchor - low,))
        groups[i] = known.setdefault(key, len(known))
    keys = list(known)
    one = np.zeros(len(keys), np.int64)
    one[groups] = grams[chosen]
    target = ((one.view(np.uint64) >> np.uint64(33)) % np.uint64(targets)).astype(np.int64)
    ranked = sorted(range(len(keys)), key=lambda k: (target[k], keys[k]))
    place = np.empty(len(keys), np.int64)
    place[ranked] = np.arange(len(keys))
    order = np.argsort(place[groups], kind="stable")
    many = np.bincount(place[groups], minlength=len(keys))
    owners = number[chosen][order]
    all_ids, all_places = ids[owners], (copies[owners] << COPY_BITS) | first[chosen][order]
    starts = np.concatenate(([0], np.cumsum(many)))
    edges = bounds(target[ranked])
    rows: list[tuple] = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        run = [keys[k] for k in ranked[a:b]]
        shared = [0, *(_common(x, y, 0) for x, y in zip(run, run[1:], strict=False))]
        tails = [key[skip:] for key, skip in zip(run, shared, strict=True)]
        held = slice(starts[a], starts[b])
        rows.append((int(target[ranked[a]]), bytes(shared), bytes(map(len, tails)), b"".join(tails),
                     many[a:b].astype("<u4").tobytes(), all_ids[held].tobytes(), all_places[held].tobytes()))
    columns = list(zip(*rows, strict=True))
    return pa.table({f.split()[0]: pa.array(c, pa.int32() if " int" in f else pa.binary())
                     for f, c in zip(RUN.split(", "), columns, strict=True)})


def _decoded(shared: bytes, sizes: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """Suffixes of a front-coded run, each with the length of the prefix it shares with the one before."""
    last, place = b"", 0
    for skip, size in zip(shared, sizes, strict=True):
        last = last[:skip] + tails[place:place + size]
        place += size
        yield skip, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: (prefix shared with the suffix before, suffix, number of its run), in order.

    Each node of the loser tree keeps the loser of a match with the prefix that it shares with the winner.  Since
    both sides of a later match know what they share with the last suffix put out, the longer prefix wins at
    once, and only bytes behind an equal prefix are compared.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [None] * size
    shared = [0] * size
    losers = [0] * size

    def better(one: int, other: int) -> tuple[int, int]:
        a, b = heads[one], heads[other]
        if a is None or b is None:
            return (other, one) if a is None else (one, other)
        if shared[one] != shared[other]:
            return (one, other) if shared[one] > shared[other] else (other, one)
        common = _common(a, b, shared[one])
        first = common == len(a) or (common < len(b) and a[common] < b[common])
        winner, loser = (one, other) if first else (other, one)
        shared[loser] = common
        return winner, loser

    for number, run in enumerate(runs):
        heads[number] = next(run, (0, None))[1]
    level = list(range(size))
    node = size
    while len(level) > 1:
        node //= 2
        pairs = [better(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        for i, (_, loser) in enumerate(pairs):
            losers[node + i] = loser
        level = [winner for winner, _ in pairs]
    winner = level[0]
    while heads[winner] is not None:
        yield shared[winner], heads[winner], winner
        shared[winner], heads[winner] = next(runs[winner], (0, None))
        node = (winner + size) // 2
        while node:
            winner, losers[node] = better(winner, losers[node])
            node //= 2


SPANS = "_id bigint, place bigint, strings int"


def _merge(table: pa.Table) -> pa.Table:
    """Covered strings among the suffixes of one merging task: their document, first place and number."""
    release_memory()
    runs = [_decoded(*row) for row in zip(*(table.column(c).to_pylist() for c in ("shared", "sizes", "tails")), strict=True)]
    counts, ids, places = ([np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
                           for name, kind in (("counts", "<u4"), ("ids", "<i8"), ("places", "<i8")))
    starts = np.concatenate(([0], np.cumsum([len(c) for c in counts]))).astype(np.int64)
    keys: list[bytes] = []
    group, family = np.empty(starts[-1], np.int64), []
    next_entry = starts[:-1].tolist()
    last = b""
    for shared, key, run in merge_runs(runs):
        if not keys or shared < len(key) or len(key) != len(last):
            family.append(family[-1] + (shared < GRAM) if keys else 0)
            keys.append(key)
            last = key
        group[next_entry[run]] = len(keys) - 1
        next_entry[run] += 1
    if not keys:
        return pa.table({"_id": pa.array([], pa.int64()), "place": pa.array([], pa.int64()),
                         "strings": pa.array([], pa.int32())})
    owner = np.repeat(group, np.concatenate(counts))
    ids, places = np.concatenate(ids), np.concatenate(places)
    order = np.lexsort((places, ids, owner))
    owner, ids, places = owner[order], ids[order], places[order]
    earliest = bounds(owner)[:-1]
    before = np.array([key[-1] for key in keys], np.int64)
    sizes = np.array([len(key) - 1 for key in keys], np.int64)
    strings = sizes - LENGTH + 1
    later = np.ones(len(owner), bool)
    later[earliest] = False
    found = [(ids[later], places[later], strings[owner[later]])]

    family = np.array(family)
    mixed = np.flatnonzero(np.bincount(family)[family] > 1)
    edges = bounds(family[mixed]) if len(mixed) else np.zeros(1, np.int64)
    low = 0
    while low < len(edges) - 1:
        high = low + 1
        while high < len(edges) - 1 and edges[high + 1] - edges[low] < COMPARED:
            high += 1
        found.append(_covered_strings(mixed[edges[low]:edges[high]], keys, before, strings, family,
                                      ids[earliest], places[earliest]))
        low = high
    ids, places, strings = (np.concatenate(column) for column in zip(*found, strict=True))
    return pa.table({"_id": ids, "place": places, "strings": strings.astype(np.int32)})


def _covered_strings(chosen: np.ndarray, keys: list[bytes], before: np.ndarray, strings: np.ndarray,
                     family: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings in the earliest places of the chosen suffixes that start earlier in another of them."""
    bodies = []
    for k in chosen.tolist():
        key, size = keys[k], int(before[k])
        end = len(key) - 1 - size
        bodies.append(key[end:-1][::-1] + key[:end])
    lengths = np.array([len(body) for body in bodies])
    data = np.frombuffer(b"".join(bodies), np.uint8)
    many = strings[chosen]
    index = np.repeat(np.arange(len(chosen)), many)
    offset = ragged(np.zeros(len(chosen), np.int64), many)
    hashes = _hashes(data, LENGTH)[ragged(np.cumsum(lengths) - lengths, many)]
    hashes = hashes ^ (family[chosen][index].astype(np.uint64) * np.uint64(_FACTOR))
    owner, place = ids[chosen][index], places[chosen][index] + offset
    order = np.lexsort((place, owner, hashes))
    again = np.zeros(len(order), bool)
    again[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    opens = again & ~np.concatenate(([False], again[:-1] & (index[1:] == index[:-1])))
    edges = np.flatnonzero(opens)
    covered = np.add.reduceat(again.astype(np.int64), edges) if len(edges) else edges
    return owner[edges], place[edges], covered


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove the covered bytes from the texts of a part."""
    ids, copies, documents = _ordered(texts)
    owner, place, strings = (spans.column(c).to_numpy() for c in ("_id", "place", "strings"))
    order = np.lexsort((place, owner))
    owner, place, strings = owner[order], place[order], strings[order]
    copy, start = place >> COPY_BITS, place & ((1 << COPY_BITS) - 1)
    stop = start + strings + LENGTH - 1
    low, high = np.searchsorted(owner, ids, "left"), np.searchsorted(owner, ids, "right")
    kept, removed = [], []
    for number, text in enumerate(documents):
        mine = slice(low[number], high[number])
        a, b = start[mine], stop[mine]
        if copies[number] or (copy[mine] > 0).any():
            same = copy[mine] == copies[number]
            a, b = a[same], b[same]
        if not len(a):
            kept.append(text)
            removed.append([])
            continue
        reach = np.maximum.accumulate(b)
        opens = np.flatnonzero(np.concatenate(([True], a[1:] > reach[:-1])))
        runs = list(zip(a[opens].tolist(), reach[np.append(opens[1:], len(a)) - 1].tolist(), strict=True))
        borders = [0, *(x for run in runs for x in run), len(text)]
        kept.append(b"".join(text[x:y] for x, y in zip(borders[::2], borders[1::2], strict=True)))
        removed.append([{"start": x, "stop": y} for x, y in runs])
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return pa.table({"_id": ids, "n_bytes": pa.array([len(d) for d in documents], pa.int64()),
                     "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, pa.list_(span))})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte covered by a string of LENGTH bytes that also starts earlier.

    Earlier means a smaller id, or a smaller place in the same text; strings are judged on the input and never
    cross texts.  The result has ``id_col``, ``n_bytes`` of the UTF-8 text, the ``kept`` bytes and the
    ``removed`` runs (``start``, ``stop``).  Null texts are empty.  Ids must be whole numbers: rows with a null id
    are left out, and rows with equal ids are ordered by their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("_text")
                       ).where("_id is not null")
    size = rows.agg(F.sum(F.octet_length("_text")).alias("bytes")).first()["bytes"] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(-(-size // PART_BYTES), 2 * tasks)
    part = F.pmod(F.xxhash64("_id"), F.lit(parts)).cast("int").alias("part")
    texts = rows.select(part, "_id", "_text").groupBy("part")

    grams = texts.applyInArrow(_grams, "gram bigint, part int")
    repeated = (grams.repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_repeated, "gram bigint, part int"))
    runs = texts.cogroup(repeated.groupBy("part")).applyInArrow(lambda a, b: _suffix_runs(a, b, tasks), RUN)
    spans = runs.groupBy("target").applyInArrow(_merge, SPANS)
    cut = texts.cogroup(spans.select(part, "_id", "place", "strings").groupBy("part")).applyInArrow(
        _cut, "_id bigint, n_bytes bigint, kept binary, removed array<struct<start:bigint,stop:bigint>>")
    return cut.withColumnRenamed("_id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: size, removed bytes, removed runs, and the checksum of what is left."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
