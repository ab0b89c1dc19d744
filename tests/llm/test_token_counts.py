import os
import random

from tokenizers import Tokenizer

from leadflow.llm import token_counts
from leadflow.llm.token_counts import TokenCounter, count_tokens, whole_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer_on_odd_texts(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(FILE)
    got = sorted(map(tuple, count_tokens(odd_docs, FILE).collect()), key=str)
    want = [
        (r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
        for r in odd_docs.collect()
    ]
    assert got == sorted(want, key=str)
    assert count_tokens(no_docs, FILE).count() == 0


def test_random_texts_in_small_parts(monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 20)
    with open(FILE, encoding="utf-8") as f:
        spec = f.read()
    counter, tokenizer, rng = TokenCounter(spec, whole_tokens(spec)), Tokenizer.from_str(spec), random.Random(4)
    alphabet = " \n\t  ab'sllXYZé数٣½_-.!\x1d́<|endoftext|>"
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
