"""Exact removal of repeated passages by longest-previous-factor search.

Every byte that lies in a string of ``min_bytes`` bytes which also starts in a document
with a smaller id is removed, so the first copy stays.  Strings are compared in suffix
order, where equal beginnings adjoin: the previous and next smaller document around a
suffix tell whether an earlier document holds the same string.

No machine ever sorts the suffixes of the whole corpus.  Each string of ``min_bytes``
bytes is dealt out by the smallest hash among its short substrings, so equal strings meet
wherever they come from.  Neighbouring strings mostly share that hash and travel together
as one stretch of text, which keeps the exchange at about three times the text before
compression.  Stretches that repeat as a whole are settled without looking inside, already
before the exchange where their copies are near each other.

The number of groups follows from the size of the text, so a group has a few megabytes.  A
passage that very many documents share would still fill one group with the different texts
around it.  Common substrings are therefore found in a sample of the documents and deal out only
strings that have no others; those lie wholly within the passage and are settled as copies.  The
sample decides only where strings meet, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import map_batches, read_texts
from leadflow.llm.text_arrays import FOLD, MIX, TextSlice, eight_bytes, mixed, text_slices

MIN_BYTES = 50
#: Length of the substrings whose smallest hash deals out a string.
SEED_BYTES = 8
#: Text bytes per group: of dealt stretches, and of documents being cut.
GROUP_BYTES = 2 << 20
SLICE_BYTES = 4 << 20
#: Strings that are compared at once.
STRINGS_AT_ONCE = 1 << 17
#: Seeds are common from this share of all text positions on, so there are at most 50,000.
COMMON_SHARE = 2e-5
#: Share of the documents in which they are looked for.
SAMPLE_SHARE = 1 / 32
#: Common seeds are known by this many bits of their hash.
SEED_BITS = 22
#: Stands for a null id, which orders after all others.
NO_ID = np.iinfo("i8").max
STRETCH = ("i8", "u4", "u4", "u4")  # id, text check, start, length
SPAN = ("i8", "u4", "u4", "u4")  # id, text check, start, end
GROUP_SCHEMA = "key long, spans boolean, data binary"


def pack(columns: list[np.ndarray], text: bytes = b"") -> bytes:
    """Columns of equal length and a text, compressed; bytes of equal weight are put together."""
    planes = [c.view("u1").reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=6).compress(len(columns[0]).to_bytes(8, "little") + b"".join(planes) + text)


def unpack(data: bytes, types: tuple[str, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """What ``pack`` has packed."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "u1")
    n, at, columns = int(raw[:8].view("<i8")[0]), 8, []
    for kind in types:
        size = np.dtype(kind).itemsize * n
        columns.append(np.ascontiguousarray(raw[at : at + size].reshape(-1, n).T).view(kind).reshape(n))
        at += size
    return columns, raw[at:]


def unpack_all(blobs: list[bytes], types: tuple[str, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns and texts of several packs, one after the other."""
    parts = [unpack(b, types) for b in blobs]
    columns = [np.concatenate([p[0][k] for p in parts]) for k in range(len(types))]
    return columns, np.concatenate([p[1] for p in parts])


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """For each position a 31-bit hash of the seed that starts there."""
    return (mixed(eight_bytes(data)[: len(data)] * MIX) >> np.uint64(33)).astype("u4")


def smallest_seeds(data: np.ndarray, min_bytes: int, common: np.ndarray) -> np.ndarray:
    """For each position the smallest hash of a seed in the ``min_bytes`` bytes from there; common ones come last."""
    least = seed_hashes(data)
    if len(common):
        last = np.zeros(1 << SEED_BITS, "u4")
        last[common] = 1 << 31
        least |= last[least >> (31 - SEED_BITS)]
    width, have = min_bytes - SEED_BYTES + 1, 1
    n = len(data) - width + 1
    while have * 2 <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    return np.minimum(least[:n], least[width - have : width - have + n])


def string_hashes(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each position a hash of the ``min_bytes`` bytes from there."""
    if len(data) < min_bytes:
        return np.zeros(0, "u8")
    hashes, have = mixed(eight_bytes(data)[: len(data) - 7] * MIX), 8
    while have < min_bytes:
        step = min(have, min_bytes - have)
        hashes = mixed(hashes[:-step] * FOLD + hashes[step:])
        have += step
    return hashes


def stretches(part: TextSlice, min_bytes: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start, length, seed) of runs of strings that share their smallest seed.

    ``start`` counts from the beginning of the slice.
    """
    empty = np.zeros(0, "i8")
    if len(part.data) < min_bytes:
        return empty, empty, empty, empty.astype("u4")
    seeds = smallest_seeds(part.data, min_bytes, common)
    sizes = np.diff(part.offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)[: len(seeds)]
    inside = np.arange(len(seeds)) + min_bytes <= part.offsets[1:][rows]
    opens = inside.copy()
    opens[1:] &= (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(opens)
    lasts = np.minimum(np.append(starts[1:], len(seeds)) - 1, part.offsets[1:][rows[starts]] - min_bytes)
    return rows[starts], starts, lasts - starts + min_bytes, seeds[starts]


def repeats_earlier(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether a whole stretch repeats one of an earlier document; whether it is needed further.

    A stretch of up to twice ``min_bytes`` is known by the hashes of its two ends; longer ones
    are left to the closer look.  Of equal stretches only those of the earliest are needed.
    """
    if not len(starts):
        return np.zeros(0, bool), np.zeros(0, bool)
    whole = mixed(hashes[starts] * FOLD + hashes[starts + lengths - min_bytes]) + lengths.astype("u8")
    order = np.lexsort((ids, whole))
    first = np.ones(len(order), bool)
    first[1:] = whole[order][1:] != whole[order][:-1]
    earliest = np.empty(len(order), "i8")
    earliest[order] = ids[order][np.flatnonzero(first)][np.cumsum(first) - 1]
    covered = (earliest < ids) & (lengths <= 2 * min_bytes)
    return covered, ~covered


def has_earlier_factor(strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each string also occurs with a smaller id.

    In suffix order equal strings adjoin.  A suffix has an earlier match exactly if the
    smallest id before it or after it, within its run of equal strings, is below its own.
    """
    order = np.argsort(strings)
    ordered = strings[order]
    run = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    ranks = np.unique(ids, return_inverse=True)[1][order].astype("i8")
    shift = run * (len(ids) + 1)
    before = np.minimum.accumulate(ranks - shift) + shift
    after = (np.minimum.accumulate((ranks + shift)[::-1])[::-1]) - shift
    found = np.empty(len(ids), bool)
    found[order] = np.minimum(before, after) < ranks
    return found


def string_positions(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions start, start + 1, ... of each run, and the run that each belongs to."""
    runs = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(runs)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[runs], runs


def found_earlier(data: np.ndarray, at: np.ndarray, hashes: np.ndarray, ids: np.ndarray, min_bytes: int) -> np.ndarray:
    """Whether the string at each position also occurs with a smaller id.

    Strings are compared in slices of the hash range, so that few are held at once.
    """
    order = np.argsort(hashes)
    ordered = hashes[order]
    found = np.zeros(len(at), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, min_bytes)
    start = 0
    while start < len(order):
        end = min(start + STRINGS_AT_ONCE, len(order))
        end = int(np.searchsorted(ordered, ordered[end - 1], "right"))
        chosen = order[start:end]
        found[chosen] = has_earlier_factor(windows[at[chosen]].view(f"S{min_bytes}").ravel(), ids[chosen])
        start = end
    return found


def inner_repeats(
    data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, first byte, end) of what earlier documents repeat of each stretch."""
    positions, runs = string_positions(starts, lengths - min_bytes + 1)
    hashes = hashes[positions]
    ordered = np.sort(hashes)
    # Strings whose hash occurs once have no match; a table of hash ends sorts most of them out.
    bits = np.uint64(max(16, int(len(hashes)).bit_length() + 3))
    seen = np.zeros(1 << int(bits), bool)
    seen[(ordered[1:][ordered[1:] == ordered[:-1]] >> (np.uint64(64) - bits)).astype("i8")] = True
    maybe = np.flatnonzero(seen[(hashes >> (np.uint64(64) - bits)).astype("i8")])
    if not len(maybe):
        return maybe, maybe, maybe
    at, run = positions[maybe], runs[maybe]
    found = found_earlier(data, at, hashes[maybe], ids[run], min_bytes)
    at, run = at[found], run[found]
    opens = np.ones(len(at), bool)
    opens[1:] = (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(at)) - 1
    return run[first], at[first] - starts[run[first]], at[last[: len(first)]] + min_bytes - starts[run[first]]


def dealt(keys: np.ndarray, columns: list[np.ndarray], spans: bool, texts: tuple[bytes, np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[int, bool, bytes]]:
    """One packed row per key; ``texts`` (all bytes, starts, ends) adds a text to each element."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)], strict=True):
        chosen = order[a:b]
        text = b""
        if texts is not None:
            raw, starts, ends = texts
            text = b"".join([raw[s:e] for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)])
        yield int(keys[chosen[0]]), spans, pack([c[chosen] for c in columns], text)


def group_rows(rows: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
    keys, spans, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({
        "key": pa.array(keys, pa.int64()), "spans": pa.array(spans, pa.bool_()), "data": pa.array(data, pa.binary())})


def group_of(values: np.ndarray, groups: int) -> np.ndarray:
    return (mixed(values.astype("u8") * MIX) % np.uint64(groups)).astype("i8")


def common_seeds(docs: DataFrame, n_bytes: int) -> np.ndarray:
    """The most frequent seeds of the texts, by the first bits of their hash."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.zeros(1 << SEED_BITS, "i8")
        for part in text_slices(batch.column(2), SLICE_BYTES):
            found += np.bincount(seed_hashes(part.data) >> (31 - SEED_BITS), minlength=len(found))
        # Seeds far below the share in a batch are left out; the totals need not be exact.
        seeds = np.flatnonzero(found > COMMON_SHARE * found.sum() / 2)
        return pa.RecordBatch.from_pydict({"seed": seeds, "times": found[seeds]})

    # A task counts about a slice of sampled text, so that seeds are added up before they are exchanged.
    sample = docs.sample(SAMPLE_SHARE, seed=1).coalesce(1 + int(n_bytes * SAMPLE_SHARE) // SLICE_BYTES)
    counts = map_batches(sample, count, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times"))
    common = counts.where(F.col("times") > COMMON_SHARE * SAMPLE_SHARE * n_bytes).select("seed").toPandas()["seed"]
    return np.sort(common.to_numpy())


def find_spans(docs: DataFrame, min_bytes: int, groups: int, parts: int, common: np.ndarray) -> DataFrame:
    """Repeated spans of all documents, packed by the part that their document belongs to."""

    def deal_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        all_ids, checks, texts = batch.columns
        out = []
        for part in text_slices(texts, SLICE_BYTES):
            here = slice(part.first, part.first + len(part.offsets) - 1)
            ids, check = all_ids.to_numpy()[here], checks.to_numpy()[here].astype("u4")
            hashes = string_hashes(part.data, min_bytes)
            rows, starts, lengths, seeds = stretches(part, min_bytes, common)
            in_text = (starts - part.offsets[rows]).astype("u4")
            covered, needed = repeats_earlier(hashes, starts, lengths, ids[rows], min_bytes)
            spans = [ids[rows], check[rows], in_text, (in_text + lengths).astype("u4")]
            out += dealt(groups + group_of(ids[rows][covered], parts), [c[covered] for c in spans], True)
            columns = [ids[rows], check[rows], in_text, lengths.astype("u4")]
            text = (part.data.tobytes(), starts[needed], (starts + lengths)[needed])
            out += dealt(group_of(seeds[needed], groups), [c[needed] for c in columns], False, text)
        return group_rows(out)

    def search(table: pa.Table) -> pa.Table:
        if table["spans"][0].as_py():
            key = pa.array(np.full(len(table), table["key"][0].as_py() - groups), pa.int64())
            return table.set_column(0, "key", key)
        (ids, check, in_text, lengths), data = unpack_all(table["data"].to_pylist(), STRETCH)
        lengths = lengths.astype("i8")
        starts = np.cumsum(lengths) - lengths
        hashes = string_hashes(data, min_bytes)
        covered, needed = repeats_earlier(hashes, starts, lengths, ids, min_bytes)
        kept = np.flatnonzero(needed)
        run, first, end = inner_repeats(data, hashes, starts[kept], lengths[kept], ids[kept], min_bytes)
        inner = kept[run]
        spans = [
            np.concatenate([ids[covered], ids[inner]]),
            np.concatenate([check[covered], check[inner]]),
            np.concatenate([in_text[covered], in_text[inner] + first]).astype("u4"),
            np.concatenate([in_text[covered] + lengths[covered], in_text[inner] + end]).astype("u4"),
        ]
        return pa.Table.from_batches([group_rows(list(dealt(group_of(spans[0], parts), spans, True)))])

    return map_batches(docs, deal_text, GROUP_SCHEMA).groupBy("key").applyInArrow(search, GROUP_SCHEMA)


def pack_texts(docs: DataFrame, parts: int) -> DataFrame:
    """All texts, packed by part."""

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        all_ids, checks, texts = batch.columns
        out = []
        for part in text_slices(texts, SLICE_BYTES):
            here = slice(part.first, part.first + len(part.offsets) - 1)
            ids, check = all_ids.to_numpy()[here], checks.to_numpy()[here].astype("u4")
            ends = (part.data.tobytes(), part.offsets[:-1], part.offsets[1:])
            out += dealt(group_of(ids, parts), [ids, check, np.diff(part.offsets)], False, ends)
        return group_rows(out)

    return map_batches(docs, deal, GROUP_SCHEMA)


def cut_texts(table: pa.Table) -> pa.Table:
    """Remove the spans of a part's documents from their texts."""
    packed = {kind: [d for s, d in zip(table["spans"].to_pylist(), table["data"].to_pylist(), strict=True) if s == kind] for kind in (False, True)}
    (ids, check, sizes), data = unpack_all(packed[False], ("i8", "u4", "i8"))
    starts = np.cumsum(sizes) - sizes
    change = np.zeros(len(data) + 1, "i4")
    if packed[True]:
        (span_ids, span_check, first, end), _ = unpack_all(packed[True], SPAN)
        # Rows with equal id and text get the same spans.
        names = np.rec.fromarrays([ids, check])
        distinct, row_name = np.unique(names, return_inverse=True)
        span_name = np.searchsorted(distinct, np.rec.fromarrays([span_ids, span_check]).astype(distinct.dtype))
        order = np.argsort(span_name, kind="stable")
        bounds = np.searchsorted(span_name[order], np.arange(len(distinct) + 1))
        which, rows = string_positions(bounds[row_name], np.diff(bounds)[row_name])
        np.add.at(change, starts[rows] + first[order[which]], 1)
        np.add.at(change, starts[rows] + end[order[which]], -1)
    removed = np.cumsum(change[:-1]) > 0
    kept, spans = [], []
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        gone = removed[start : start + size]
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
        kept.append(data[start : start + size][~gone].tobytes())
        spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
    return pa.table({
        "doc_id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
        "n_bytes": pa.array(sizes, pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "kept": pa.array(kept, pa.binary()),
    })


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Each document's text without what documents with smaller ids already hold.

    Returns doc_id, ``n_bytes``, the removed ``spans`` (start, end; in bytes, maximal) and the
    ``kept`` bytes, one row per input row.  A null text counts as empty.  Rows that share an id
    don't remove each other's text; rows without an id come after all others.
    """
    text = F.coalesce("text", F.lit(""))
    check = F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("id"), check.alias("check"), text.alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = parts = 1 + n_bytes // GROUP_BYTES
    common = common_seeds(docs, n_bytes)
    packed = find_spans(docs, min_bytes, groups, parts, common).unionAll(pack_texts(docs, parts))
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return packed.groupBy("key").applyInArrow(cut_texts, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after removing repeated passages of 50 bytes or more."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_texts(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
