import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from leadflow.llm.packing import CAPACITY, WordEncoder, pack, pack_documents, plan_best_fit

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_the_tokenizer_ids(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(FILE)
    rows = pack_documents(odd_docs, FILE).collect()
    got = sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=str)
    want = []
    for doc in odd_docs.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            part = ids[start : start + CAPACITY]
            want.append((doc.doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert got == sorted(want, key=str)
    check_places(rows, CAPACITY)
    assert pack_documents(no_docs, FILE).count() == 0


def test_words_encode_as_in_the_whole_text():
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    rng = random.Random(5)
    alphabet = " \n\t  \u0085ab.,C'sllXYZÉéİΣσ数٣½_-.!\x01\x1d́"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == whole, repr(text)


def test_plan_equals_piecewise_best_fit():
    rng = random.Random(6)
    for _ in range(200):
        lengths = [rng.choice([rng.randint(1, 20), 7, 3]) for _ in range(rng.randint(1, 80))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= length]
            room = min(fitting, default=20)
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
        plan = list(plan_best_fit({x: lengths.count(x) for x in set(lengths)}, 20))
        assert max(first + -(-pieces // each) for _, _, pieces, first, each, _ in plan) == len(rooms)


def test_hot_length_fills_sequences(spark):
    pieces = spark.range(5000).selectExpr(
        "id as doc_id", "0 as piece", "0L as start", "if(id % 3 = 0, 10L, 1 + id % 97) as length", "id % 5 as ids_crc32"
    )
    rows = pack(pieces, capacity=100).collect()
    assert len(rows) == 5000
    assert check_places(rows, 100) == -(-sum(r.length for r in rows) // 100)
