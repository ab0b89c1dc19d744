"""Token counts with a whole-token shortcut for byte-level BPE vocabularies.

Most pieces of a text (a word with its leading space, a run of digits, a
punctuation run) are themselves entries of the vocabulary.  Which entries encode
alone as exactly one token is proved once, by encoding every entry; those pieces
then count as one without any merging, and only the other pieces are merged by
the tokenizer.  Counts equal those of the tokenizer on the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.common import read_texts, text_values

#: How byte-level BPE vocabularies cut a text into pieces before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A long text is counted in parts of about this many characters, cut where a piece must end.
PART_CHARS = 1 << 20
#: Pieces whose merged length a task remembers; later pieces are merged each time they occur.
REMEMBERED_PIECES = 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(kept)]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Vocabulary strings that form one piece and encode alone as exactly one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    table = byte_characters()
    texts = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if all(c in table for c in entry):
            try:
                texts.append(bytes(table[c] for c in entry).decode("utf-8"))
            except UnicodeDecodeError:
                continue
    single = [t for t in texts if PIECES.findall(t) == [t]]
    encoded = tokenizer.encode_batch(single, add_special_tokens=False)
    return frozenset(t for t, e in zip(single, encoded, strict=True) if len(e.ids) == 1)


class PieceLengths(dict):
    """Tokens per piece: 1 for whole tokens, else as the tokenizer merges the piece."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = tokenizer
        self.limit = len(whole) + REMEMBERED_PIECES

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < self.limit:
            self[piece] = n
        return n


def parts(text: str) -> Iterator[str]:
    """The text in parts, each cut before white space that follows another character."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = re.compile(r"(?<=\S)\s").search(text, start + PART_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter:
    """Counts tokens as the tokenizer does by default, special strings inside texts included."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        spec = json.loads(tokenizer_json)
        plain = Tokenizer.from_str(tokenizer_json)
        plain.encode_special_tokens = True
        self.lengths = PieceLengths(plain, whole)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added))) if added else None

    def count(self, text: str) -> int:
        total = 0
        segments = [text]
        if self.special is not None:
            segments = self.special.split(text)
            total = len(segments) - 1
        for segment in segments:
            for part in parts(segment):
                total += sum(map(self.lengths.__getitem__, PIECES.findall(part)))
        return total


def require_byte_level(tokenizer_json: str) -> None:
    """The shortcut holds for byte-level BPE without a normalizer or an added leading space."""
    spec = json.loads(tokenizer_json)
    before = spec.get("pre_tokenizer") or {}
    plain = all(
        not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"]
    )
    if spec.get("normalizer") or before.get("type") != "ByteLevel" or not plain:
        raise ValueError("the tokenizer is not plain byte-level BPE")
    if before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError("the tokenizer cuts pieces in another way")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every text, one row per input row.

    A null text counts as empty (0 bytes, 0 tokens); null and repeated ids are kept
    as they are; other columns are ignored.  The tokenizer file is read once, where
    this function is called, and travels to the tasks with the code.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    require_byte_level(tokenizer_json)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pa.array([counter.count(t) for t in text_values(texts)], pa.int64())

    n_tokens = F.arrow_udf(run, "long")
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col(text_col)).alias("n_tokens"),
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_texts(spark, tables_dir), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
