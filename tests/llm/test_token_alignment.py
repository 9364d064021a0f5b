"""Token groups and links against a plain comparison of whole texts."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from payloom.llm.token_alignment import align_tokens, common_ends, weigh_links

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain_groups(text: str | None, first, second) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text: tokens of both sides, closed whenever both have spelt the same bytes."""
    from tokenizers import decoders

    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    letters = {c: i for i, c in enumerate_letters().items()}
    spelt_a = [bytes(letters[c] for c in t) for t in a.tokens]
    spelt_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("\u2581", " ").encode() for p in map(second.id_to_piece, b)]
    if b"".join(spelt_a) != (" " + text).encode() or b"".join(spelt_b) != (" " + text).encode():
        return []
    assert decoders.ByteLevel().decode(a.tokens) == " " + text
    groups, i, j, ends = [], 0, 0, [0, 0]
    group = ([], [])
    while i < len(a.ids):
        group[0].append(a.ids[i])
        ends[0] += len(spelt_a[i])
        i += 1
        while ends[1] < ends[0]:
            group[1].append(b[j])
            ends[1] += len(spelt_b[j])
            j += 1
        if ends[0] == ends[1]:
            groups.append(group)
            group = ([], [])
    return groups


def enumerate_letters() -> dict[int, str]:
    from payloom.llm.token_alignment import _byte_letters

    return {byte: letter for letter, byte in _byte_letters().items()}


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_common_ends(a, b):
    a, b = (np.array(sorted(x | {61})) for x in (a, b))
    assert a[common_ends(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_texts_equal_a_plain_comparison(spark, sf0001):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    # Made up to hold what tokenizers treat in their own way: control strings, runs of spaces, rare letters.
    odd = ["", None, " ", "  a  b ", "a b\nc \n d", "<|endoftext|> </s> <s>", "x\u2581y", "\u3000 a\u00a0 b \u0301c", "aaaa" * 500, "é ü 日本語 текст 👍🏽", "it's we'll 12 345", "\t\tif x:\n    y = 1", "\x1c \x1d a\x85 b", "<0x41> x", "a  b", " ".join(["\u4e00\u9fa5" * 3000, "xyzzy" * 900])]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()] + ["a b c"] * 3
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in enumerate(texts)], "row long, text string, links string, a int")
    aligned = align_tokens(docs, *FILES, ["row", "links", "a"])
    assert aligned.filter("a = 5").count() == len(texts)

    expected = [plain_groups(t, first, second) for t in texts]
    held = Counter(pair for groups in expected for pair in {(a, b) for g in groups for a in g[0] for b in g[1]})
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    for frequent_pairs in (0, 50, 10**6):
        weighed = {r.row: (r.n_best, r.count_sum) for r in weigh_links(aligned, "row", frequent_pairs).collect()}
        for r in aligned.collect():
            groups = expected[r.row]
            counts = [(a, held[a, b]) for g in groups for a in g[0] for b in g[1]]
            digest = hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups).encode()).hexdigest()
            assert (r.n_a, r.n_b, r.n_groups) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups)), texts[r.row]
            assert r.groups_sha256 == (digest if groups else "") and r.n_links == len(counts)
            assert weighed.get(r.row, (0, 0)) == (sum(n == best[a] for a, n in counts), sum(n for _, n in counts))


def test_no_rows(spark):
    aligned = align_tokens(spark.createDataFrame([], "row long, text string"), *FILES, ["row"])
    assert weigh_links(aligned, "row").collect() == []
