"""Token-id files: all documents' ids as one Huffman-coded stream that can be entered anywhere.

A file is a folder with two tables. ``codes`` holds the length in bits of each id's
code, from which the canonical codes follow. ``blocks`` holds the stream, one row per
block: consecutive documents in ascending id order, their lengths, the coded bits, and
the bit offset of every ``SEGMENT``-th id. Blocks are decoded on their own, and all
segments of a block side by side through one lookup table.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizgleaner.llm.bpe_words import load_tokenizer, piece_table
from bizgleaner.llm.rows import record_batch, struct
from bizgleaner.session import scratch_dir

# Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 20
# Ids of a block, unless a single document has more, and ids between two checkpoints.
BLOCK = 1 << 18
SEGMENT = 256

# White space that is too long for the faster encoder, which then runs out of stack.
LONG_SPACE = re.compile(r"\s{100000}")

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def text_encoder(vocabulary: str):
    """A function from texts to ids: byte-pair merges in the order of the vocabulary's ids.

    The ids are those that the vocabulary's own tokenizer gives without adding any. Texts
    with very long white space go to that tokenizer itself.
    """
    import tiktoken

    added = {t.content: i for i, t in load_tokenizer(vocabulary).get_added_tokens_decoder().items()}
    ranks = {piece: i for i, piece in enumerate(piece_table(vocabulary)) if i not in added.values()}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str | None) -> np.ndarray:
        text = text or ""
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return np.array(load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)
        if any(token in text for token in added):
            return np.array(encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(encoding.encode_ordinary(text), np.uint32)

    return encode


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code in the shortest prefix code without codes over ``limit`` bits.

    Package-merge: each round pairs the lightest items of the last one and merges the
    pairs with the symbols; a symbol's length is how often it is among the items taken.
    Symbols with count 0 get length 0, which means no code.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    pairs, rounds = np.empty(0), []
    for _ in range(limit):
        items = np.concatenate([weights, pairs])
        order = np.argsort(items, kind="stable")
        rounds.append(order < len(used))
        items = items[order]
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_symbol in reversed(rounds):
        symbols = int(is_symbol[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in ascending order of length, then id, each the last one plus one."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    wide = np.left_shift(1, MAX_BITS_WIDE - lengths[order])
    codes[order] = (np.cumsum(wide) - wide) >> (MAX_BITS_WIDE - lengths[order])
    return codes


# Width at which codes of all lengths are lined up.
MAX_BITS_WIDE = 32


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, first bit highest, and the bit offset of every ``SEGMENT``-th id."""
    if not len(ids):
        return b"", np.empty(0, np.int64)
    bits = lengths[ids]
    at = np.cumsum(bits) - bits
    total = int(at[-1] + bits[-1])
    word, room = at >> 6, 64 - (at & 63) - bits
    code = codes[ids]
    out = np.zeros(total // 64 + 2, np.uint64)
    here = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.bitwise_or.reduceat(here, first)
    over = np.flatnonzero(room < 0)
    out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return out.byteswap().tobytes()[: -(-total // 8)], at[::SEGMENT]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For each bit string of the longest code's width: the id it begins with, times 32, plus that id's bits."""
    width = int(lengths.max(initial=1))
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    spans = 1 << (width - lengths[order])
    table = np.ones(1 << width, np.int64)
    table[: spans.sum()] = np.repeat(order << 5 | lengths[order], spans)
    return table, width


def unpack(payload: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, int]) -> np.ndarray:
    """The block's ``n`` ids; all segments advance together, one id at a time."""
    entries, width = table
    b = np.frombuffer(payload + b"\0" * 8, np.uint8).astype(np.int64)
    window = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
    at, end, mask = np.array(checkpoints, np.int64), 8 * len(payload), (1 << width) - 1
    out = np.empty((SEGMENT, len(at)), np.int64)
    for i in range(min(SEGMENT, n)):
        out[i] = found = entries[window[at >> 3] >> (32 - width - (at & 7)) & mask]
        at += found & 31
        np.minimum(at, end, out=at)
    return (out.T.ravel()[:n] >> 5).astype(np.uint32)


def write_token_file(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text", block: int = BLOCK) -> None:
    """Write every row's ids, each row's followed by ``end_id``, in ascending order of ``id_col``.

    Rows are range-partitioned by id and encoded once into blocks of plain ids, kept in
    the cluster's shared folder; their global counts (one row per id of the vocabulary)
    give the code; coding the blocks moves no data. Null ids come first, rows with equal
    ids in the order of their texts' hashes. Null and empty texts consist of ``end_id``.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranges = rows.repartitionByRange(order[0]).sortWithinPartitions(*order)
    plain = struct({"part": "int", "block": "int", "position": "long", "sizes": "longs", "ids": "binary"})
    plain = T.StructType([*plain.fields, T.StructField("keys", T.ArrayType(id_type))])

    def encode(batches):
        encoder = text_encoder(vocabulary)
        part, number, position = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        ids: list[np.ndarray] = []
        held = 0

        def row():
            sizes = [len(x) for x in ids]
            joined = np.concatenate(ids)
            narrow = joined.astype("<u2" if end_id < 1 << 16 and joined.max() < 1 << 16 else "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([position], pa.int64()),
                pa.array([sizes], pa.list_(pa.int64())), pa.array([narrow.tobytes()], pa.binary()),
                pa.array([keys], pa.list_(key_type)),
            ], names=plain.names)

        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.append(encoder(text.as_py()), np.uint32(end_id))
                if held and held + len(found) > block:
                    yield row()
                    number, position, held, keys, ids = number + 1, position + held, 0, [], []
                keys.append(key)
                ids.append(found)
                held += len(found)
        if held:
            yield row()

    scratch = scratch_dir(spark, "token-ids")
    ranges.mapInArrow(encode, plain).write.option("compression", "zstd").parquet(scratch)
    blocks = spark.read.schema(plain).parquet(scratch)

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for sizes, ids in zip(batch.column(0), batch.column(1)):
                found = np.bincount(_plain_ids(ids.as_py(), sizes.as_py()), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield record_batch({"id": "int", "n": "long"}, [used, total[used]])

    counts = blocks.select("sizes", "ids").mapInArrow(count, struct({"id": "int", "n": "long"}))
    found = counts.groupBy("id").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(max((r.id for r in found), default=0) + 1, np.int64)
    for r in found:
        total[r.id] = r.n
    lengths = code_lengths(total)
    codes = canonical_codes(lengths)
    rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(rows, "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")

    coded = T.StructType([*plain.fields, *struct({"checkpoints": "longs"}).fields])

    def code(batches):
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            packed = [pack(_plain_ids(ids.as_py(), sizes.as_py()), codes, lengths)
                      for sizes, ids in zip(batch.column("sizes"), batch.column("ids"))]
            columns = batch.columns
            columns[at] = pa.array([p for p, _ in packed], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([c for _, c in packed], pa.list_(pa.int64()))], names=coded.names)

    blocks.mapInArrow(code, coded).write.parquet(f"{path}/blocks")


def _plain_ids(ids: bytes, sizes: Iterable[int]) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * sum(sizes) else "<u4")


def read_token_file(spark: SparkSession, path: str, id_col: str = "doc_id", digest: bool = False) -> DataFrame:
    """(``id_col``, ``start``, ``n_tokens``, ``ids``) per document of a token-id file.

    ``start`` is the number of ids of all documents before it. With ``digest`` the column
    ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers) takes the
    place of ``ids``. The number of ids in each part of the file, one figure per writing
    task, passes through the driver.
    """
    blocks, codes = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r.id for r in codes), default=0) + 1, np.int64)
    for r in codes:
        lengths[r.id] = r.bits
    in_block = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.max(F.col("position") + in_block).alias("n")).orderBy("part").collect()
    before = dict(zip([p.part for p in parts], np.cumsum([0, *[p.n for p in parts]]).tolist()))
    result = {"start": "long", "n_tokens": "long", **({"ids_crc32": "long"} if digest else {"ids": "ints"})}
    schema = T.StructType([T.StructField(id_col, blocks.schema["keys"].dataType.elementType), *struct(result).fields])

    def decode(batches):
        table = decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                part, position, sizes, payload, keys, checkpoints = (
                    batch.column(c)[i] for c in ("part", "position", "sizes", "ids", "keys", "checkpoints"))
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = unpack(payload.as_py(), checkpoints.as_py(), int(ends[-1]), table).astype("<u4")
                each = np.split(ids, ends[:-1])
                last = [zlib.crc32(x.tobytes()) for x in each] if digest else [x.astype(np.int32) for x in each]
                done = record_batch(result, [before[part.as_py()] + position.as_py() + ends - sizes, sizes, last])
                yield pa.RecordBatch.from_arrays([keys.values, *done.columns], names=schema.names)

    return blocks.mapInArrow(decode, schema)
