"""Token ids of documents in bit-packed blocks.

A file row is one block of whole documents: the ids of all its documents, each
in the fewest bits that hold the vocabulary, with the place of the block in the
whole sequence. A reader unpacks a block with numpy, or finds any stretch of the
sequence by the blocks' offsets without reading the rest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import staging, words
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import read_table

END_ID = 0
#: A block is closed once it holds this many ids; a document is never cut.
BLOCK_IDS = 1 << 19
BLOCK = ("part int, offset long, bits int, doc_ids array<long>, n_tokens array<long>, packed binary")

#: New words go to the tokenizer in texts of about this many bytes, which it reads faster than long ones.
RUN_BYTES = 1000
#: Blanks beyond ASCII join with neighbouring ones in the tokenizer's split pattern.
_OTHER_BLANKS = [*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def id_bits(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, one after the other, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from place ``start`` of a packed run; only their bytes are touched."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, start * bits // 8).astype(np.uint32)
    first = start * bits
    raw = np.frombuffer(packed, np.uint8)[first // 8:(first + count * bits + 7) // 8]
    spread = np.unpackbits(raw, bitorder="little")[first % 8:first % 8 + count * bits].reshape(count, bits)
    return (spread.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class PieceCache:
    """Encodes texts, passing each distinct word with the blanks before it to the tokenizer once.

    The tokenizer splits text before blanks, so the ids of a text are those of
    its words in a row. New words go through in one long text; the length of
    every token in bytes tells where each word ends. Known words are found by
    their hash in a table with open addressing, all words of a batch at once.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 800_000):
        self.tokenizer, self.limit = tokenizer, limit
        tokenizer.encode_special_tokens = True
        self.length = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in tokenizer.get_vocab().items():
            self.length[i] = len(token)  # one character of a token stands for one byte
        self.bits = (2 * limit).bit_length()
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.first, self.count, self.known = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key, -1 for new ones."""
        at = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        slot = self.slots[at]
        left = np.flatnonzero((self.keys[at] != keys) & (slot >= 0))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            slot[left] = self.slots[at[left]]
            left = left[(self.keys[at[left]] != keys[left]) & (slot[left] >= 0)]
        return slot

    def _store(self, keys: np.ndarray, slots: np.ndarray) -> None:
        at = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(keys):
            free = np.flatnonzero(self.slots[at] < 0)
            self.slots[at[free]], self.keys[at[free]] = slots[free], keys[free]
            # Of several keys that wanted one place, one got it.
            left = (self.keys[at] != keys) | (self.slots[at] != slots)
            keys, slots, at = keys[left], slots[left], (at[left] + 1) & (len(self.keys) - 1)

    def _learn(self, keys: np.ndarray, pieces: words.Words, sample: np.ndarray) -> None:
        start, end = pieces.start[sample], pieces.end[sample]
        # Runs of blanks that end a text would join with the blanks of the next piece.
        blank = words.SPACE[pieces.data[end - 1]]
        for i in np.flatnonzero(blank):
            self._add(keys[i:i + 1], np.array([0]), self._encode(pieces.text(sample[i])))
        keys, start, end = keys[~blank], start[~blank], end[~blank]
        if not len(keys):
            return
        # A piece without a blank in front starts a text; a line break before it leaves its ids as they are.
        bare = ~words.SPACE[pieces.data[start]]
        size = end - start + bare
        ends = np.cumsum(size)
        where = np.arange(ends[-1]) + np.repeat(start - bare - (ends - size), size)
        run = pieces.data[np.maximum(where, 0)]
        run[(ends - size)[bare]] = 10
        cuts = [0, *ends[np.flatnonzero(np.diff(ends // RUN_BYTES))].tolist(), int(ends[-1])]
        raw = run.tobytes()
        encoded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        last = np.searchsorted(np.cumsum(self.length[ids]), ends) + 1
        first = np.concatenate([[0], last[:-1]])
        self._add(keys, first + bare, ids, last - first - bare)

    def _encode(self, piece: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids, np.uint32)

    def _add(self, keys: np.ndarray, first: np.ndarray, ids: np.ndarray, count: np.ndarray | None = None) -> None:
        n, m = self.known, len(keys)
        while n + m > len(self.first):
            self.first, self.count = np.resize(self.first, 2 * len(self.first)), np.resize(self.count, 2 * len(self.count))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.first[n:n + m] = self.used + first
        self.count[n:n + m] = len(ids) if count is None else count
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.known += m
        self._store(keys, np.arange(n, n + m, dtype=np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each."""
        found = words.scan(texts)
        data, offsets = found.data, found.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        # A piece runs from the end of the word before it; the blanks that end a text are one more.
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[found.end] = cut[offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = words.Words(data, cuts[:-1], cuts[1:], np.searchsorted(cuts, offsets), offsets)
        keys = pieces.hashes()
        if self.known + len(keys) > self.limit:
            while 2 * len(keys) > 1 << self.bits:
                self.bits += 1
            self.clear()
        slot = self._find(keys)
        new = np.flatnonzero(slot < 0)
        if len(new):
            fresh, sample = np.unique(keys[new], return_index=True)
            self._learn(fresh, pieces, new[sample])
            slot[new] = self._find(keys[new])
        size, end = self.count[slot], np.cumsum(self.count[slot])
        where = np.arange(end[-1]) + np.repeat(self.first[slot] - (end - size), size)
        total = np.concatenate([[0], end])
        return self.ids[where], np.diff(total[pieces.first])


def _three_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bytes from each place as one number; those behind a shorter character are left out."""
    after = [data[np.minimum(at + i, len(data) - 1)].astype(np.int64) for i in range(3)]
    one, two = after[0] < 0x80, after[0] < 0xE0
    return np.where(one, after[0], np.where(two, after[0] << 8 | after[1], after[0] << 16 | after[1] << 8 | after[2]))


_BLANK_CODES = np.array([int.from_bytes(chr(c).encode(), "big") for c in _OTHER_BLANKS])
_BLANK_LEADS = np.zeros(256, dtype=bool)
_BLANK_LEADS[[chr(c).encode()[0] for c in _OTHER_BLANKS]] = True


def encode_texts(cache: PieceCache, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``PieceCache.encode``; texts with blanks beyond ASCII go whole to the tokenizer."""
    data, offsets = words.text_bytes(texts)
    at = np.flatnonzero(_BLANK_LEADS[data])
    at = at[np.isin(_three_bytes(data, at), _BLANK_CODES)] if len(at) else at
    odd = np.unique(np.searchsorted(offsets, at, side="right") - 1)
    if not len(odd):
        return cache.encode(texts)
    plain = np.ones(len(texts), dtype=bool)
    plain[odd] = False
    ids, counts = cache.encode(pc.if_else(pa.array(plain), texts, pa.scalar("", texts.type)))
    runs = np.split(ids, np.cumsum(counts)[:-1])
    for i in odd:
        runs[i] = cache._encode(texts[i].as_py().encode())
    return np.concatenate(runs), np.array([len(r) for r in runs], np.int64)


def write_blocks(docs: DataFrame, path: str, tokenizer: str, seed: int | None = None) -> None:
    """Write the ids of ``doc_id, text`` in ascending order of id as blocks below ``path``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library. Each
    document ends with id 0; a null text has only that. Rows without an id come
    first, rows that repeat an id follow each other. An empty table gives no block.
    With a ``seed``, the rows come in random order instead, so that copies of a document lie apart.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, offset, held = None, 0, []
        # A task has one core; the tokenizer would start threads for all of them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

        def block() -> pa.RecordBatch:
            ids = np.concatenate([h[0] for h in held])
            counts = np.concatenate([h[1] for h in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([offset], pa.int64()), pa.array([bits], pa.int32()),
                 pa.array([sum((h[2] for h in held), [])], pa.list_(pa.int64())),
                 pa.array([counts], pa.list_(pa.int64())), pa.array([pack(ids, bits)], pa.binary())],
                names=["part", "offset", "bits", "doc_ids", "n_tokens", "packed"])

        for batch in batches:
            for rows in words.groups(batch):
                if cache is None:
                    cache = PieceCache(Tokenizer.from_str(definition.value))
                    bits, part = id_bits(len(cache.length)), rows.column("part")[0].as_py()
                ids, counts = encode_texts(cache, rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), END_ID)
                held.append((ids, counts + 1, rows.column("doc_id").to_pylist()))
                if sum(len(h[0]) for h in held) >= BLOCK_IDS:
                    yield block()
                    offset, held = offset + sum(len(h[0]) for h in held), []
        if held:
            yield block()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if seed is None:
        ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    else:
        ordered = docs.withColumn("place", F.rand(seed)).repartitionByRange("place").sortWithinPartitions("place")
    rows = ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))
    staging.write(rows.mapInArrow(encode, BLOCK), path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the place of their first id in the whole sequence."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    ids = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = blocks.groupBy("part").agg(F.sum(ids).alias("ids"))
    # One row for each written partition: sent to the blocks, so that these stay where they are read.
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return blocks.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("offset")).drop("before")


def token_digests(blocks: DataFrame) -> DataFrame:
    """Unpack every block: ``doc_id, start, n_tokens, ids_crc32`` of each document."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                first = np.concatenate([[0], np.cumsum(counts)])
                raw = memoryview(unpack(row["packed"], row["bits"], int(first[-1])).astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + first[:-1]),
                     pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.select("start", "bits", "doc_ids", "n_tokens", "packed").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None, seed: int | None = None) -> DataFrame:
    """Write the documents' ids as blocks in the shared folder, and read the digests back.

    They come in ascending order of id, or with a ``seed`` in random order.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/token-blocks-{uuid.uuid4().hex}"
    write_blocks(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), seed)
    return token_digests(read_blocks(spark, path))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's token ids."""
    return tokenize_documents(read_table(spark, root, "documents"))
