"""Best-fit packing of token sequences, planned on the histogram of lengths.

Documents become token ids plus an end mark; documents longer than a sequence are cut.
The packing plan only needs how many pieces there are of each length, so best-fit
decreasing runs over those counts: at most ``capacity`` numbers, whatever the corpus.
Each piece then finds its planned place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.common import driver_table, map_batches, read_texts, text_values
from leadflow.session import materialize

CAPACITY = 4096
END_ID = 1
#: Words whose ids a Python worker remembers; later words are encoded once per batch.
REMEMBERED_WORDS = 300_000
#: Texts whose words are encoded together.
TEXTS_AT_ONCE = 500
#: Separators that Python splits words at and the tokenizer doesn't.
ODD_SPACES = "\x1c\x1d\x1e\x1f"
#: Stands between words that are encoded together; a control character with an id of its own.
MARK = "\x01"
#: Pieces of one length are numbered in this many groups, so that no length is one task.
RANK_GROUPS = 64


def plain_form(word: str) -> str:
    """A word without a final comma or stop and, if it is ASCII, in lower case.

    The tokenizer lowers all words and cuts such a mark off an ASCII letter, so the ids of the word
    are those of its plain form and of the mark.
    """
    if word[-1] in ".," and word[-2:-1].isascii() and word[-2:-1].isalpha():
        word = word[:-1]
    return word.lower() if word.isascii() else word


class WordEncoder:
    """Ids of a tokenizer that drops white space, so that each word encodes by itself.

    A word is encoded once and its ids are remembered as bytes (little-endian, 32 bits).
    Texts that hold a special string, ``MARK`` or an odd separator are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        (self.mark_id,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        special = (t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.whole = [MARK, *ODD_SPACES, *special]
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, from one text that holds them all with marks in between."""
        if not words:
            return {}
        # The fast call leaves out the offsets, which take longer than the marks.
        (encoding,) = self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        marks = np.flatnonzero(ids == self.mark_id) * 4
        data = ids.tobytes()
        starts, ends = [0, *(marks + 4).tolist()], [*marks.tolist(), len(data)]
        return {w: data[a:b] for w, a, b in zip(words, starts, ends, strict=True)}

    def learn(self, words: set[str]) -> set[str]:
        """Make the ids of all ``words`` known; returns what was added for it."""
        forms = {w: plain_form(w) for w in words}
        known = self.known
        plain = self.encode_words(list({".", ",", *forms.values()}.difference(known)))
        known.update(plain)
        known.update({w: known[f] if len(f) == len(w) else known[f] + known[w[-1]] for w, f in forms.items()})
        return words | plain.keys()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if any(s in t for s in self.whole) else t.split() for t in texts]
        full = len(self.known) >= REMEMBERED_WORDS
        added = self.learn(set().union(*(w for w in split if w)).difference(self.known))
        out = []
        for text, words in zip(texts, split, strict=True):
            if words is None:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(np.array(ids, "<u4").tobytes())
            else:
                out.append(b"".join(map(self.known.__getitem__, words)))
        if full:
            for word in added:
                del self.known[word]
        return out


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that tasks profit from the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, with_ids: bool = False,
) -> DataFrame:
    """Each text as pieces of at most ``capacity`` ids, the last id being ``END_ID``.

    Columns: ``id_col``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids``.  A null or empty text is one piece that holds the end mark alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = dict(docs.dtypes)[id_col]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = word_encoder(shared.value)
        rows, piece, start, length, crc, ids = [], [], [], [], [], []
        texts = list(text_values(batch.column(1)))
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            encoded = encoder.encode(texts[first : first + TEXTS_AT_ONCE])
            for row, data in enumerate(encoded, first):
                data += END_ID.to_bytes(4, "little")
                for number, at in enumerate(range(0, len(data), capacity * 4)):
                    part = data[at : at + capacity * 4]
                    rows.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype("i4"))
        columns = {
            id_col: batch.column(0).take(pa.array(rows, pa.int64())),
            "piece": pa.array(piece, pa.int32()),
            "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()),
            "ids_crc32": pa.array(crc, pa.int64()),
        }
        if with_ids:
            columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
    return map_batches(docs.select(id_col, text_col), cut, schema + ", ids array<int>" * with_ids)


def plan_best_fit(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Yields (length, first rank, pieces, first sequence, pieces per sequence, offset): so many
    pieces of a length, from a rank on, fill neighbouring sequences from an offset on.
    Sequences with equal free room form groups; each piece goes where least room is left.
    """
    free: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), sorted
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, (length, -1, -1))
            if at < len(free):
                room, first, size = free.pop(at)
            else:
                room, first = capacity, sequences
                size = -(-left // (capacity // length))
                sequences += size
            each = room // length
            full, rest = divmod(min(left, size * each), each)
            if full:
                yield length, rank, full * each, first, each, capacity - room
                if room - each * length:
                    insort(free, (room - each * length, first, full))
            if rest:
                yield length, rank + full * each, rest, first + full, rest, capacity - room
                insort(free, (room - rest * length, first + full, 1))
            untouched = size - full - (rest > 0)
            if untouched:
                insort(free, (room, first + size - untouched, untouched))
            rank += full * each + rest
            left -= full * each + rest


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, none of which is longer than ``capacity``.

    Sequences are filled without gaps from offset 0.  Pieces with equal ids, numbers and
    content are interchangeable and get places of their own.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("rank_group", group)
    # At most capacity * RANK_GROUPS rows, however many pieces there are.
    sizes: dict[int, dict[int, int]] = {}
    for length, number, n in grouped.groupBy("length", "rank_group").count().collect():
        sizes.setdefault(length, {})[number] = n
    plan = list(plan_best_fit({k: sum(v.values()) for k, v in sizes.items()}, capacity))
    before = [
        (length, number, sum(n for other, n in groups.items() if other < number))
        for length, groups in sizes.items() for number in groups
    ]
    ranked = number_within_length(grouped, before, id_col)
    return place(ranked, spark, plan).drop("rank_group", "rank")


def number_within_length(grouped: DataFrame, before: list[tuple], id_col: str) -> DataFrame:
    """``rank`` of each piece among those of its length: its rank in its group plus earlier groups."""
    order = Window.partitionBy("length", "rank_group").orderBy(id_col, "piece", "ids_crc32")
    starts = driver_table(grouped.sparkSession, before, "length long, rank_group int, earlier long")
    ranked = grouped.withColumn("rank", F.row_number().over(order))
    return ranked.join(starts, ["length", "rank_group"]).withColumn(
        "rank", F.col("rank") - 1 + F.col("earlier")
    ).drop("earlier")


def place(ranked: DataFrame, spark: SparkSession, plan: list[tuple]) -> DataFrame:
    """Join each piece to the planned run of places that holds its rank."""
    runs = driver_table(
        spark, plan, "length long, first_rank long, pieces long, first_sequence long, each long, room_at long"
    )
    within = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(runs, "length")
        .where((within >= 0) & (within < F.col("pieces")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(within / F.col("each")))
        .withColumn("offset", F.col("room_at") + F.pmod(within, F.col("each")) * F.col("length"))
        .drop("first_rank", "pieces", "first_sequence", "each", "room_at")
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Where every piece of every document goes, in as few sequences as best-fit finds."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(token_pieces(docs, file, capacity=capacity))
    return pack(pieces, capacity=capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents of the tables folder."""
    return pack_documents(read_texts(spark, tables_dir))
