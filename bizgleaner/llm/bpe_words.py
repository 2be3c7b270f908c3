"""Byte-pair encoding by way of distinct words.

A pre-tokenizer that keeps a single space with the word after it never joins text across
such a space, so a text is the concatenation of independently encoded words. Words repeat:
encoding each distinct one once and putting the ids together by position gives the ids of
the whole text for a fraction of the work.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizgleaner.llm.rows import annotate, shuffle_partitions, struct

VOCABULARY = "byte_bpe_50k.json"

# Documents, and characters of each, from which the most frequent words are taken, and their number.
SAMPLE_ROWS, SAMPLE_CHARS, FREQUENT_WORDS = 2_000, 20_000, 50_000

# Characters of text whose words are gathered together (one group of the word join).
CHUNK_CHARS = 8_000_000

_NOT_ALONE = re.compile(r" \s|\s ")
_BEFORE_LONE_SPACE = re.compile(r"(?<!\s)(?= (?!\s))")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str) -> list[str]:
    """Pieces of the text that are encoded independently: cut before each space that stands alone."""
    # line feeds and plain spaces are the only white space of printable text
    usual = "  " not in text and " \n" not in text and "\n " not in text and text.replace("\n", "").isprintable()
    if not usual and ("\0" in text or _NOT_ALONE.search(text)):
        return _BEFORE_LONE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0")


def encode_words(tokenizer, words: list[str], at_once: int = 5_000) -> list[bytes]:
    """Each word's ids as little-endian unsigned 32-bit integers.

    The tokenizer's results are much larger than the ids, so few of them are held at once.
    """
    ids: list[bytes] = []
    for start in range(0, len(words), at_once):
        found = tokenizer.encode_batch_fast(words[start:start + at_once], add_special_tokens=False)
        ids += [np.array(e.ids, "<u4").tobytes() for e in found]
    return ids


def frequent_words(docs: DataFrame, n_docs: int, vocabulary: str, id_col: str, text_col: str) -> dict[str, bytes]:
    """The ids of frequent words: at most FREQUENT_WORDS, as a bounded sample of the documents has them.

    Which words these are changes how much is shuffled, not what comes out.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, n_docs))
    chosen = F.pmod(F.xxhash64(text_col, id_col), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = docs.where(chosen).select(F.substring(text_col, 1, SAMPLE_CHARS).alias("text")).limit(2 * SAMPLE_ROWS)
    words = Counter(w for row in sample.collect() for w in split_words(row.text or ""))
    common = [w for w, n in words.most_common(FREQUENT_WORDS) if n > 1]
    return dict(zip(common, encode_words(load_tokenizer(vocabulary), common)))


def pack_list(values: list[bytes]) -> bytes:
    """Byte strings as one compressed string: their number, their lengths, themselves."""
    lengths = np.fromiter(map(len, values), "<u4", len(values))
    return zstandard.compress(np.uint32(len(values)).tobytes() + lengths.tobytes() + b"".join(values), 3)


def unpack_list(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, "<u4", 1)[0])
    ends = (4 + 4 * n + np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64)).tolist()
    return [data[i:j] for i, j in zip([4 + 4 * n, *ends], ends)]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(``id_col``, ``token_ids``) of every row: the ids of its whole text, special strings included.

    Rows are dealt into chunks of about ``chunk_chars`` characters by a hash. Each chunk
    lists its distinct words by buckets, again by a hash; a bucket receives the lists of
    all chunks, encodes each distinct word once, and answers every chunk, which puts the
    ids together by position. A word is at most once in a chunk's list, and the most
    frequent words are in none: every task has a bounded table of their ids. Texts and lists cross the shuffle compressed. Null and empty
    texts have no ids. One row comes out for each row that goes in, with repeated and null
    ids as they are.
    """
    size, n_docs = docs.agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)), F.count(F.lit(1))).first()
    chunks = max(shuffle_partitions(docs), -(-size // chunk_chars))
    id_field = docs.schema[id_col]
    rows = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
    )
    packed = annotate(rows, "text", {"text": "binary"}, _compress).repartition("chunk")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, n_docs, vocabulary, id_col, text_col))

    def list_words(table: pa.Table) -> pa.Table:
        lists = _word_lists(table.column("text"), shared.value, chunks)
        return pa.table({
            "bucket": pa.array(lists, pa.int32()), "chunk": pa.repeat(table.column("chunk")[0], len(lists)),
            "words": pa.array([pack_list([w.encode() for w in words]) for words in lists.values()], pa.binary()),
        })

    def encode_bucket(table: pa.Table) -> pa.Table:
        lists = [unpack_list(words) for words in table.column("words").to_pylist()]
        distinct = list(set().union(*lists))
        ids = dict(zip(distinct, encode_words(load_tokenizer(vocabulary), [w.decode() for w in distinct])))
        answers = [pack_list([ids[w] for w in words]) for words in lists]
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                         "ids": pa.array(answers, pa.binary())})

    def put_together(table: pa.Table, answers: pa.Table) -> pa.Table:
        lists, known = _word_lists(table.column("text"), shared.value, chunks), dict(shared.value)
        for bucket, ids in zip(answers.column("bucket").to_pylist(), answers.column("ids").to_pylist()):
            known.update(zip(lists[bucket], unpack_list(ids), strict=True))
        texts = [b"".join(map(known.__getitem__, split_words(t))) for t in _texts(table.column("text"))]
        ends = np.cumsum([0, *map(len, texts)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(texts), "<i4")))
        return pa.table({id_col: table.column("id"), "token_ids": ids})

    words = packed.groupBy("chunk").applyInArrow(list_words, "bucket int, chunk int, words binary")
    encoded = words.groupBy("bucket").applyInArrow(encode_bucket, "chunk int, bucket int, ids binary")
    schema = T.StructType([T.StructField(id_col, id_field.dataType), *struct({"token_ids": "ints"}).fields])
    return packed.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(put_together, schema)


def _compress():
    pack = zstandard.ZstdCompressor(level=3).compress
    return lambda texts: [[pack((t or "").encode()) for t in texts]]


def _texts(column: pa.ChunkedArray):
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(x.as_py()).decode() for x in column)


def _word_lists(column: pa.ChunkedArray, frequent: dict[str, bytes], buckets: int) -> dict[int, list[str]]:
    """A chunk's distinct words by bucket, without ``frequent`` ones, in an order that does not depend on that of its rows."""
    words: set[str] = set()
    for text in _texts(column):
        words.update(split_words(text))
    lists: dict[int, list[str]] = {}
    for word in sorted(words - frequent.keys()):
        lists.setdefault(crc32(word.encode()) % buckets, []).append(word)
    return lists


@cache
def piece_table(vocabulary: str) -> list[bytes]:
    """The bytes of each id. The vocabulary bounds the table, whatever the size of the corpus."""
    tokenizer = load_tokenizer(vocabulary)
    # byte-level vocabularies write each byte as a printable character: itself where it is
    # one, and otherwise the next character from U+0100 on
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {i for i, token in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        pieces[i] = token.encode() if i in special else bytes(byte_of[c] for c in token)
    return pieces


def decoder(vocabulary: str):
    """A function from ids to their text: pieces joined to the ids from the vocabulary's own table.

    Bytes that are no UTF-8 become U+FFFD; null ids give an empty text.
    """
    piece = piece_table(vocabulary).__getitem__
    return lambda ids: b"".join(map(piece, ids if ids is not None else ())).decode("utf-8", "replace")


def id_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The ids of each row as an array over the column's own memory; null rows have none."""
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[i:j] for i, j in zip(ends, ends[1:])]


def decode_documents(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the text of each row's ids, special tokens included (see :func:`decoder`)."""

    def prepare():
        decode = decoder(vocabulary)
        return lambda rows: [[decode(ids.tolist()) for ids in id_arrays(rows)]]

    return annotate(encoded, ids_col, {"decoded": "string"}, prepare, as_arrow=True)
