"""Token alignment against a plain-Python version. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest

from isotherm.llm.alignment import align_tokenizers, read_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]


def brute(texts):
    """Groups and links of every text by walking over its bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in plain}
    letters |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    per_text, counts = [], Counter()
    for text in texts:
        want = (" " + (text or "")).encode()
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        pieces = [b.id_to_piece(i) for i in b_ids]
        b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, pieces)]
        if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
            per_text.append(None)
            continue
        owner_a = [k for k, x in enumerate(a_bytes) for _ in x]
        owner_b = [k for k, x in enumerate(b_bytes) for _ in x]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, i, j = [], 0, 0
        for at in range(1, len(want) + 1):
            if at == len(want) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
                k, l = owner_a[at - 1] + 1, owner_b[at - 1] + 1
                groups.append(",".join(map(str, a_ids[i:k])) + "|" + ",".join(map(str, b_ids[j:l])))
                i, j = k, l
        ids = [(a_ids[x], b_ids[y]) for x, y in links]
        counts.update(ids)
        per_text.append((len(a_ids), len(b_ids), groups, ids))
    top = {}
    for (_, y), n in counts.items():
        top[y] = max(top.get(y, 0), n)
    out = []
    for found in per_text:
        if found is None:
            out.append((0,) * 6 + ("",))
            continue
        n_a, n_b, groups, ids = found
        best = sum(counts[p] == top[p[1]] for p in ids)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append((n_a, n_b, len(groups), len(ids), best, sum(counts[p] for p in ids), digest))
    return out


@pytest.mark.parametrize("common", [500_000, 50, 1])
def test_alignment_equals_brute_force(spark, common):
    pick = random.Random(3)
    parts = ["the", "ing", " ", " ", " ", "  ", "\n", "\t", "é", "日本", "123", "'s", "<|endoftext|>", "<s>", ".", " ", " ", "\x1c", "\x85", "A"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(400)]
    texts += [None, "", " ", "▁", "a▁b", "\0", "word", "word", "x" * 3000, "one two " * 2000, "ﬁ ligature", "<0x41>", " lead", "trail "]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, pair string")
    got = align_tokenizers(docs, read_tokenizers(spark), ["doc_id", "pair"], common).collect()
    assert {r.pair for r in got} == {"x"} and len(got) == len(texts)
    want = brute(texts)
    for r in got:
        assert tuple(r)[2:] == want[r.doc_id], texts[r.doc_id]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, read_tokenizers(spark), ["doc_id"]).collect() == []
