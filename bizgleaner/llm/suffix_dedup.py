"""Removes text that repeats an earlier document, found by a distributed merge sort of suffixes.

Only some suffixes are sorted. A *window* is ``LENGTH`` bytes of one text, its *core* the
stretch of ``CORE`` bytes with the least hash. Equal windows have equal cores, so it is
enough to look at the places of cores, a sixteenth of all bytes, and of those at the ones
whose core occurs twice in the corpus. Each chunk of documents sorts the suffixes that begin
with such cores, each followed by what stands before it, and sends them front-coded: a
string's first bytes are left out if the one before it has them too. Loser trees merge the
sorted runs of all chunks. They keep the length of the prefix that each string shares with
the last one that left the tree, and compare from there on. The more chunks there are, the
shorter are their runs, so short runs are joined before they enter a tree.

Two strings with equal cores have a window in common if they agree for long enough on both
sides of the core. The smallest document id with each window decides whose copies go.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizgleaner.llm.rows import annotate, shuffle_partitions, struct
from bizgleaner.operators.relational import reuse

LENGTH, CORE = 50, 24
SIDE = LENGTH - CORE
WHOLE = LENGTH + SIDE
ALL = (1 << SIDE + 1) - 1  # one bit for each window around a core

# Characters of text whose suffixes are sorted together.
CHUNK_CHARS = 3_000_000
# Cores, and sorted strings, that one task looks at together.
CORES_AT_ONCE, STRINGS_AT_ONCE = 2_000_000, 120_000
# A core that stands in more strings, beyond one of each chunk, is compared window by window, which spreads
# its strings over tasks.
FREQUENT = 10_000
# Runs that a loser tree merges.
RUNS_AT_ONCE = 16

GAP = b"\xff" * SIDE  # between documents; never part of UTF-8 text
ONCE, TWICE, OFTEN = range(3)


def _slide(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = best(values[:-done], values[done:]), 2 * done
    return best(values[: done - width], values[width - done:]) if done < width else values


def _strings(data: bytes, width: int) -> np.ndarray:
    """The ``width`` bytes from each place on, without copying any."""
    return np.ndarray((len(data) - width + 1,), f"V{width}", data, strides=(1,))


def _hash(data: bytes, at) -> np.ndarray:
    """40-bit hashes of the cores that begin at the places ``at``, a slice or an array."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = words[at] * np.uint64(0x9E3779B97F4A7C15)
    for skip, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0xD6E8FEB86659FD93)):
        mixed ^= mixed >> np.uint64(31)
        mixed = (mixed + words[skip:][at]) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)


@dataclass
class Chunk:
    """Documents in one string, with gaps around them, in ascending order of their ids."""

    ids: np.ndarray
    texts: list[bytes]

    def __post_init__(self):
        self.data = GAP + GAP.join(self.texts) + GAP + b"\xff" * WHOLE
        sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.ends = np.cumsum(sizes + SIDE)
        self.starts = self.ends - sizes

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right")

    def is_window(self, places: np.ndarray) -> np.ndarray:
        """Whether a window begins there: all its bytes belong to one document."""
        doc = np.minimum(self.document(places), len(self.ends) - 1)
        return (places >= self.starts[doc]) & (places + LENGTH <= self.ends[doc])

    def windows(self, starts: Iterable[np.ndarray]) -> np.ndarray:
        """Where windows begin among the places ``starts``, each once and in order."""
        found = np.zeros(len(self.data), bool)
        for places in starts:
            found[places] = True
        found = np.flatnonzero(found)
        return found[self.is_window(found)]

    def count_strings(self, places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different hashes of cores, how many different strings have each, and whether one of them repeats."""
        around = _hash(self.data, places - SIDE) * np.uint64(3) ^ _hash(self.data, places + SIDE)
        strings = np.sort(hashes << np.uint64(24) | around & np.uint64((1 << 24) - 1))
        new = np.flatnonzero(np.diff(strings, prepend=~strings[:1]))
        of_core = strings[new] >> np.uint64(24)
        first = np.flatnonzero(np.diff(of_core, prepend=~of_core[:1]))
        different = np.diff(first, append=len(new))
        return of_core[first], different, np.diff(new[first], append=len(strings)) > different

    def cores(self, block: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all windows' cores, in order.

        Least hashes crowd near zero, so they are spread over all 40 bits again: ranges of them then
        hold about as many cores each. Different hashes stay different.
        """
        places, hashes, size = [], [], len(self.data) - WHOLE
        inside = np.zeros(size + 1, np.int8)  # +1 where windows begin to fit, -1 where they end
        fits = self.ends - self.starts >= LENGTH
        inside[self.starts[fits]] += 1
        inside[self.ends[fits] - LENGTH + 1] -= 1
        open_ = 0
        least_before = np.zeros(SIDE, np.uint64)
        for start in range(0, size, block):
            stop = min(start + block, size)
            found = _hash(self.data, slice(start, stop + SIDE))
            least = _slide(np.minimum, found, SIDE + 1)
            valid = np.cumsum(inside[start:stop], dtype=np.int64) + open_
            open_ = int(valid[-1])
            least = np.concatenate([least_before, np.where(valid > 0, least + np.uint64(1), np.uint64(0))])
            is_core = _slide(np.maximum, least, SIDE + 1) == found[: stop - start] + np.uint64(1)
            at = np.flatnonzero(is_core)
            places.append(at + start)
            hashes.append(found[at])
            least_before = least[-SIDE:]
        return np.concatenate(places), np.concatenate(hashes) * np.uint64(0x9E3779B97F4A7C15) & np.uint64((1 << 40) - 1)


@dataclass
class Suffixes:
    """A chunk's suffixes by part and then by their bytes; of equal ones the smallest document id comes first."""

    places: np.ndarray
    alone: np.ndarray  # whether only the window that begins there counts
    strings: np.ndarray  # WHOLE bytes each
    part: np.ndarray
    new: np.ndarray  # whether it differs from the one before


def sort_suffixes(chunk: Chunk, places: np.ndarray, hashes: np.ndarray, often: np.ndarray, parts: int) -> Suffixes:
    """The suffixes at the cores ``places``; each window around those that are ``often`` becomes one of its own."""
    windows = chunk.windows(places[often] - i for i in range(SIDE + 1))
    both = _hash(chunk.data, windows) * np.uint64(3) ^ _hash(chunk.data, windows + SIDE)
    hashes = np.concatenate([hashes[~often], both & np.uint64((1 << 40) - 1)])
    alone = np.repeat([False, True], [np.count_nonzero(~often), len(windows)])
    places = np.concatenate([places[~often], windows])
    strings = np.full((len(places), WHOLE), 0xFF, np.uint8)
    strings[:, :LENGTH] = _strings(chunk.data, LENGTH)[places].view(np.uint8).reshape(-1, LENGTH)
    before = _strings(chunk.data, SIDE)[places[~alone] - SIDE]
    strings[~alone, LENGTH:] = before.view(np.uint8).reshape(-1, SIDE)[:, ::-1]
    part = (hashes * np.uint64(parts) >> np.uint64(40)).astype(np.int64)
    order = np.argsort(places, kind="stable")
    order = order[np.argsort(strings[order].view(f"S{WHOLE}").ravel(), kind="stable")]
    order = order[np.argsort(part[order], kind="stable")]
    strings, part = strings[order], part[order]
    new = np.ones(len(order), bool)
    new[1:] = (strings[1:] != strings[:-1]).any(axis=1) | (part[1:] != part[:-1])
    return Suffixes(places[order], alone[order], strings, part, new)


def shared_prefixes(strings: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before it; 0 for the first."""
    differ = strings[1:] != strings[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    return np.concatenate([np.zeros(min(1, len(strings)), np.int64), shared])


def front_code(strings: np.ndarray, starts=slice(1)) -> bytes:
    """Sorted rows as their shared prefixes' lengths, then the bytes that remain of each; a run's first row is whole."""
    shared = shared_prefixes(strings)
    shared[starts] = 0
    rest = strings[np.arange(strings.shape[1]) >= shared[:, None]]
    return shared.astype(np.uint8).tobytes() + rest.tobytes()


def undo_front_code(coded: bytes, n: int, width: int = WHOLE) -> tuple[np.ndarray, np.ndarray]:
    """The rows and their shared prefixes' lengths."""
    data = np.frombuffer(coded, np.uint8)
    shared, strings = data[:n], np.empty((n, width), np.uint8)
    strings[np.arange(width) >= shared[:, None]] = data[n:]
    row = np.arange(n)
    for i in range(width):  # the byte is that of the last row that did not share it
        strings[:, i] = strings[np.maximum.accumulate(np.where(shared <= i, row, 0)), i]
    return strings, shared


def pack_runs(strings: np.ndarray, ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The sorted runs between ``cuts``, front-coded, with their ids."""
    coded = np.frombuffer(front_code(strings, cuts[:-1]), np.uint8)
    shared, rest = np.split(coded, [len(strings)])
    ends = np.concatenate([[0], np.cumsum(WHOLE - shared.astype(np.int64))])[cuts].tolist()
    cuts = cuts.tolist()
    return [_pack(shared[i:j], ids[i:j], rest[a:b]) for i, j, a, b in zip(cuts, cuts[1:], ends, ends[1:])]


def unpack_runs(runs: list[bytes], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The strings and ids of many runs, one run after the other."""
    runs = [_decompress(run) for run in runs]
    shared = b"".join([run[:n] for run, n in zip(runs, sizes)])
    ids = b"".join([run[n:9 * n] for run, n in zip(runs, sizes)])
    rest = b"".join([run[9 * n:] for run, n in zip(runs, sizes)])
    return undo_front_code(shared + rest, len(shared))[0], np.frombuffer(ids, "<i8")


def join_runs(strings: np.ndarray, sizes: list[int], most: int = RUNS_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
    """An order of the strings in which neighbouring runs form at most ``most`` sorted ones, and where these begin and end."""
    starts = np.cumsum(sizes) - sizes
    cuts = np.append(starts[np.unique(starts * most // max(1, len(strings)), return_index=True)[1]], len(strings))
    keys = strings.view(f"S{strings.shape[1]}").ravel()
    return np.concatenate([i + np.argsort(keys[i:j], kind="stable") for i, j in zip(cuts, cuts[1:])]), cuts


def merge_strings(strings: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts runs of ``sizes`` strings, and the prefix that each string then shares with the one before."""
    order, cuts = join_runs(strings, sizes)
    strings, width = strings[order], strings.shape[1]
    shared, data = shared_prefixes(strings), strings.tobytes()
    shared[cuts[:-1]] = 0
    sources, prefixes = merge_runs(
        [[data[k:k + width] for k in range(i * width, j * width, width)] for i, j in zip(cuts.tolist(), cuts[1:].tolist())],
        [part.tolist() for part in np.split(shared, cuts[1:-1])])
    merged = np.empty(len(order), np.int64)
    merged[np.argsort(np.array(sources, np.int16), kind="stable")] = order
    return merged, np.array(prefixes)


def merge_runs(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings of one length with a loser tree.

    Returns which run each string of the result comes from, and how long a prefix it shares
    with the one before. A string in the tree is kept with the prefix that it shares with the
    last string that left by its place. The longer that prefix, the smaller the string; only
    for equal ones are bytes compared, and only from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = [*runs, *[[]] * (size - len(runs))]
    at, prefix, end = [0] * size, [0 if run else -1 for run in runs], [len(run) for run in runs]
    losers = [-1] * size  # the place of a match not yet played is empty
    sources, prefixes = [], []

    def climb(run: int) -> int:
        """Play the run's next string up the tree; returns the winner, or -1 where its rival has yet to come."""
        mine, node = prefix[run], (run + size) >> 1
        while node:
            other = losers[node]
            if other < 0:
                losers[node], prefix[run] = run, mine
                return -1
            theirs = prefix[other]
            if theirs > mine:
                losers[node], prefix[run], run, mine = run, mine, other, theirs
            elif theirs == mine >= 0:
                a, b = runs[run][at[run]], runs[other][at[other]]
                if a == b:
                    prefix[other] = len(a)
                else:
                    while a[theirs] == b[theirs]:
                        theirs += 1
                    if a[theirs] < b[theirs]:
                        prefix[other] = theirs
                    else:
                        losers[node], prefix[run], run = run, theirs, other
            node >>= 1
        prefix[run] = mine
        return run

    winner = -1
    for run in range(size):
        winner = climb(run)
    while prefix[winner] >= 0:
        sources.append(winner)
        prefixes.append(prefix[winner])
        i = at[winner] = at[winner] + 1
        prefix[winner] = shared[winner][i] if i < end[winner] else -1
        winner = climb(winner)
    return sources, prefixes


def earlier_windows(strings: np.ndarray, shared: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of the sorted strings, the windows that a smaller id has too: bit ``i`` for the one ``i`` bytes before the core."""
    new = np.flatnonzero(shared < WHOLE)
    text = np.cumsum(shared < WHOLE) - 1
    first = np.minimum.reduceat(ids, new) if len(ids) else ids
    found = np.zeros(len(new), np.int64)
    # different strings around one core: equal windows agree on enough bytes on either side
    core = np.cumsum(shared[new] < CORE)
    mixed = np.flatnonzero(np.bincount(core, minlength=1)[core] > 1)
    before = strings[new[mixed], LENGTH:]
    by_before = np.argsort(np.ascontiguousarray(before).view(f"S{SIDE}").ravel(), kind="stable")
    shared_before, left = shared_prefixes(before[by_before]), np.empty(len(mixed), np.int64)
    for i in range(SIDE + 1):
        right = np.cumsum(shared[new] < LENGTH - i)[mixed]
        left[by_before] = np.cumsum(shared_before < i)
        window = right * (len(mixed) + 1) + left
        order = np.argsort(window, kind="stable")
        starts = np.flatnonzero(np.diff(window[order], prepend=-1))
        if len(starts):
            least = np.repeat(np.minimum.reduceat(first[mixed][order], starts), np.diff(starts, append=len(order)))
            found[mixed[order]] |= (first[mixed][order] > least).astype(np.int64) << i
    return np.where(ids > first[text], ALL, found[text]) if len(ids) else ids


def _spans(chunk: Chunk, suffixes: Suffixes, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what the chunk loses. ``found`` has the windows known elsewhere for each new string."""
    text, ids = np.cumsum(suffixes.new) - 1, chunk.ids[chunk.document(suffixes.places)]
    windows = np.where(ids > ids[suffixes.new][text], ALL, found[text])
    windows = np.where(suffixes.alone, windows & 1, windows)
    starts = chunk.windows(suffixes.places[windows >> i & 1 == 1] - i for i in range(SIDE + 1))
    opens = np.flatnonzero(np.diff(starts, prepend=-LENGTH - 1) > LENGTH)
    return starts[opens], starts[np.append(opens[1:], len(starts))[: len(opens)] - 1] + LENGTH


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS, frequent: int = FREQUENT) -> DataFrame:
    """(``id_col``, ``n_bytes``, ``span_starts``, ``span_ends``, ``kept``) for every row of ``docs``.

    Of each text in UTF-8, every byte goes that lies in a stretch of 50 bytes which also
    stands in a row with a smaller id; spans, in bytes, are what goes, and ``kept`` is the
    rest. Ids are integers. Rows with equal ids spare each other. A row without an id is
    kept whole and takes nothing from others. Null and empty texts have no bytes. Texts may
    be of any length, but each is sorted in one task.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType
    size = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    chunks = max(shuffle_partitions(docs), -(-size // chunk_chars))
    buckets = max(shuffle_partitions(docs), size // (10 * CORES_AT_ONCE))
    rows = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"),
                       F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = annotate(rows, "text", {"text": "binary"}, _compress).groupBy("chunk")

    def list_cores(table: pa.Table) -> pa.Table:
        chunk = _chunk(table)[0]
        hashes, different, repeats = chunk.count_strings(*chunk.cores())
        counts = (2 * different + repeats).astype("<u4")
        cuts = np.searchsorted(hashes, np.arange(buckets + 1, dtype=np.float64) * 2.0 ** 40 / buckets)
        lists = [(b, i, j) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
        return pa.table({
            "bucket": pa.array([b for b, _, _ in lists], pa.int32()),
            "chunk": pa.repeat(table.column("chunk")[0], len(lists)), "n": pa.array([j - i for _, i, j in lists], pa.int64()),
            "cores": pa.array([_pack(np.diff(hashes[i:j], prepend=np.uint64(0)), counts[i:j])
                               for _, i, j in lists], pa.binary())})

    def mark_cores(table: pa.Table) -> pa.Table:
        sizes, lists = table.column("n").to_pylist(), table.column("cores").to_pylist()
        lists = [_unpack(x, n, "<u8", "<u4") for x, n in zip(lists, sizes)]
        _, which = np.unique(np.concatenate([np.cumsum(d, dtype=np.uint64) for d, _ in lists]), return_inverse=True)
        counts = np.concatenate([c for _, c in lists]).astype(np.int64)
        counts, repeats = counts >> 1, np.bincount(which, counts & 1)[which] > 0
        total = np.bincount(which, counts)[which]
        state = np.where(total > frequent + chunks, OFTEN, np.where(repeats | (total > 1), TWICE, ONCE)).astype(np.uint8)
        ends = np.cumsum(sizes)[:-1]
        each, strings = np.split(state, ends), np.split(counts * np.array([0, 1, SIDE + 1])[state], ends)
        return pa.table({"chunk": table.column("chunk"), "part": table.column("bucket"), "n": table.column("n"),
                         "sorted": pa.array([int(n.sum()) for n in strings], pa.int64()),
                         "data": pa.array([_pack(s) for s in each], pa.binary())})

    cores = packed.applyInArrow(list_cores, struct({"bucket": "int", "chunk": "int", "n": "long", "cores": "binary"}))
    answer = struct({"chunk": "int", "part": "int", "n": "long", "sorted": "long", "data": "binary"})
    marked = reuse(cores.groupBy("bucket").applyInArrow(mark_cores, answer), "repeated-cores")
    strings = marked.agg(F.sum("sorted")).first()[0] or 0
    parts = max(shuffle_partitions(docs), -(-strings // STRINGS_AT_ONCE))

    def suffixes_of(table: pa.Table, states: pa.Table):
        """The chunk, its rows' numbers and its suffixes."""
        chunk, numbers = _chunk(table)
        places, hashes = chunk.cores()
        lists = sorted(zip(*(states.column(c).to_pylist() for c in ("part", "n", "data"))))
        state = np.concatenate([_unpack(data, n, np.uint8)[0] for _, n, data in lists] or [np.empty(0, np.uint8)])
        _, which = np.unique(hashes, return_inverse=True)
        state = state[which]
        again = state > ONCE
        return chunk, numbers, sort_suffixes(chunk, places[again], hashes[again], state[again] == OFTEN, parts)

    def list_suffixes(table: pa.Table, states: pa.Table) -> pa.Table:
        chunk, _, found = suffixes_of(table, states)
        ids = chunk.ids[chunk.document(found.places[found.new])]
        strings, part = found.strings[found.new], found.part[found.new]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        return pa.table({
            "part": pa.array(part[cuts[:-1]], pa.int32()), "chunk": pa.repeat(table.column("chunk")[0], len(cuts) - 1),
            "n": pa.array(np.diff(cuts), pa.int64()), "run": pa.array(pack_runs(strings, ids, cuts), pa.binary())})

    def merge_part(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        strings, ids = unpack_runs(table.column("run").to_pylist(), sizes)
        merged, shared = merge_strings(strings, sizes)
        found = np.empty(len(merged), "<i4")
        found[merged] = earlier_windows(strings[merged], shared, ids[merged])
        return pa.table({"chunk": table.column("chunk"), "part": table.column("part"), "n": table.column("n"),
                         "sorted": table.column("n"), "data": pa.array(map(_pack, np.split(found, np.cumsum(sizes)[:-1])), pa.binary())})

    by_chunk = marked.groupBy("chunk")
    runs = packed.cogroup(by_chunk).applyInArrow(
        list_suffixes, struct({"part": "int", "chunk": "int", "n": "long", "run": "binary"}))
    merged = reuse(runs.groupBy("part").applyInArrow(merge_part, answer), "repeated-windows")
    kinds = marked.withColumn("merged", F.lit(False)).union(merged.withColumn("merged", F.lit(True)))
    result = {"n_bytes": "long", "span_starts": "longs", "span_ends": "longs", "kept": "binary"}

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        is_merged = answers.column("merged").combine_chunks()
        chunk, numbers, found = suffixes_of(table, answers.filter(pa.compute.invert(is_merged)))
        lists = sorted(zip(*(answers.filter(is_merged).column(c).to_pylist() for c in ("part", "n", "data"))))
        known = np.concatenate([_unpack(data, n, "<i4")[0] for _, n, data in lists] or [np.empty(0, np.int32)])
        starts, ends = _spans(chunk, found, known)
        texts = [_text(x) for x in table.column("text")]
        spans = [([], [])] * len(texts)
        cuts = np.searchsorted(starts, chunk.ends)
        for row, first, i, j in zip(numbers, chunk.starts, [0, *cuts], cuts):
            if j > i:
                spans[row] = (starts[i:j] - first).tolist(), (ends[i:j] - first).tolist()
        kept = [b"".join(t[i:j] for i, j in zip([0, *e], [*s, len(t)])) for t, (s, e) in zip(texts, spans)]
        columns = [list(map(len, texts)), [s for s, _ in spans], [e for _, e in spans], kept]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.table([table.column("id"), *map(pa.array, columns, types)], names=[id_col, *result])

    schema = T.StructType([T.StructField(id_col, id_type), *struct(result).fields])
    return packed.cogroup(kinds.groupBy("chunk")).applyInArrow(cut, schema)


def _compress():
    pack = zstandard.ZstdCompressor(level=3).compress
    return lambda texts: [[pack((t or "").encode()) for t in texts]]


def _text(packed: pa.Scalar) -> bytes:
    return _decompress(packed.as_py())


def _chunk(table: pa.Table) -> tuple[Chunk, list[int]]:
    """The rows that have an id, and their numbers in the table."""
    ids = table.column("id").to_pylist()
    numbers = sorted((i for i, x in enumerate(ids) if x is not None), key=ids.__getitem__)
    texts = table.column("text")
    return Chunk(np.array([ids[i] for i in numbers], np.int64), [_text(texts[i]) for i in numbers]), numbers


# Made once: most packed arrays are short.
_compressor, _decompress = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor().decompress


def _pack(*arrays: np.ndarray) -> bytes:
    return _compressor.compress(b"".join([a.tobytes() for a in arrays]))


def _unpack(packed: bytes, n: int, *types) -> list[np.ndarray]:
    """Arrays of ``n`` values each."""
    data, at, found = _decompress(packed), 0, []
    for kind in types:
        found.append(np.frombuffer(data, kind, n, at))
        at += found[-1].nbytes
    return found
