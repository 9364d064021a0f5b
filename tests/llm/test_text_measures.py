"""Per-document operators against plain Python over the same rows."""

import os
import re
from collections import Counter
from hashlib import sha256

import pytest

from payloom.llm import chat, decontamination, mixing, quality, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def letters(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string"
#: Made-up texts: null, empty, white space, one word, control characters, repeated runs and lines.
ODD = [
    None, "", " \n\t ", "one", "a b\x0bc\x1cd e <|endoftext|> it's", "x y z. " * 40, "same line here\n\nsame line here\nsame line here ",
    "ÀÉ É́ ñandú Straße " * 9, "#$% <a|b> & * done", " ".join(f"w{i}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", None if i % 4 == 0 else f"src{i % 3}", 0, "clash") for i, t in enumerate(ODD)]
    rows += [(5, ODD[5], "en", "src2", 0, "clash"), (None, "no id at all", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def given(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


def both(documents, given):
    return documents.select("doc_id", "text", "source").unionByName(given.select((given.doc_id + 100).alias("doc_id"), "text", "source"))


def test_measures_and_base_rules(documents, given):
    rows = both(documents, given)
    texts = Counter((r.doc_id, r.text) for r in rows.collect())
    found = quality.assess_quality(rows).collect()
    expected = Counter()
    for (doc_id, text), n in texts.items():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        hit = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed] += n
    assert expected == Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_boilerplate_lines_go_and_depleted_documents_are_rejected(spark):
    notice = " ".join(f"notice{k}" for k in range(40))
    own = [" ".join(f"d{i}w{k}" for k in range(30)) for i in range(60)]
    rows = [(i, f"{notice}\n{t}\n", "site") for i, t in enumerate(own)] + [(100, notice, "site"), (101, notice, "other")]
    copies = [(200 + i, "\n".join([*own[0].split("w5"), f"variant {i}", own[1], own[2]]), "site") for i in range(40)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.assess_quality(docs, with_text=True).collect()}
    assert all(found[i].kept and found[i].text == own[i] for i in range(60))
    assert not found[100].kept and found[101].kept and found[101].text == notice
    assert all(found[i].kept for i, _, _ in copies), "near copies don't deplete each other"


def test_boilerplate_that_comes_in_sets(spark):
    notices = [" ".join(f"n{k}x{j}" for j in range(12)) for k in range(6)]
    rows = [(i, "\n".join([*notices, " ".join(f"d{i}w{k}" for k in range(30))]), "site") for i in range(30)]
    rows += [(100 + i, f"one page {' '.join(f'p{k}' for k in range(30))}", "site") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [len(r.common) for r in quality.common_lines(docs).collect()] == [6], "copies of one page don't hide them"


def test_documents_that_share_rare_lines_count_each(spark):
    def text(i: int) -> str:
        shared = "\n".join(f"line {n} of the twelve texts in group {i // 12}" for n in range(8))
        return f"all rights kept here\n{shared}\nthe story number {i} has words of its own"

    docs = spark.createDataFrame([(i, text(i), "a") for i in range(48)], "doc_id long, text string, source string")
    plain = {line for line in text(0).split("\n") if sum(line in text(i).split("\n") for i in range(48)) > 16}
    found = quality.common_lines(docs, min_documents=16).collect()
    assert len(plain) == 1 and [len(r.common) for r in found] == [1]


def test_token_counts_and_cache(spark, documents, given, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = both(documents, given)
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in rows.collect())
    for _ in range(2):
        found = token_counts.count_tokens(rows, file, str(tmp_path), by_word=True)
        assert expected == Counter(map(tuple, found.collect()))
    cache = spark.read.parquet(str(tmp_path))
    assert cache.count() == cache.select("content").distinct().count() == rows.na.fill("").select("text").distinct().count()


def test_sentence_pieces_of_whole_texts(documents):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    expected = Counter((r.doc_id, len(library.encode(r.text or ""))) for r in documents.collect())
    assert expected == Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(documents, file).collect())


def test_passages(spark, documents, given, sf0001, monkeypatch):
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").selectExpr("item_id + 10 as item_id", "text")
    extra = [(1, "W5, w6!"), (2, ""), (3, None), (None, "x Y z x y z x y z x y"), (4, "w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17 w99"), (4, "w1 w1")]
    items = items.unionByName(spark.createDataFrame(extra, items.schema))
    rows = both(documents, given)
    windows = {}
    for r in items.collect():
        words = letters(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add("" if r.item_id is None else str(r.item_id))
    sizes = {len(w) for w in windows}
    expected = Counter()
    for r in rows.collect():
        words, hit, ids = letters(r.text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[w]
        expected[r.doc_id, len(words), tuple(sorted(hit)), tuple(sorted(ids))] += 1
    assert sum(bool(k[2]) for k in expected) >= 5
    for block in (decontamination.BLOCK_BYTES, 3000):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_passages(rows, items).collect()
        assert expected == Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in found)


def test_mix_meets_targets(documents, given):
    rows = both(documents, given)
    found = mixing.mix_sources(rows).collect()
    sizes = {}
    for r in rows.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(WORD.findall(r.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:  # deal out what full sources leave, until none is above its limit
        rest = total - sum(3 * sizes[s] for s in full)
        share = {s: rest * weights[s] / sum(weights[x] for x in names if x not in full) for s in names if s not in full}
        if not (over := {s for s, t in share.items() if t > 3 * sizes[s]}):
            break
        full |= over
    for s in names:
        target = share.get(s, 3 * sizes[s])
        mine = [r for r in found if r.source == s]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[s] and 0 <= r.taken <= 3 * r.size for r in mine)
        assert sum(r.taken for r in mine) == pytest.approx(target, abs=1)
    assert Counter(found) == Counter(mixing.mix_sources(rows.repartition(5)).collect())


def test_conversations_come_back_whole(spark, sf0001):
    # Made-up turns: control strings, back slashes, odd roles, null texts, long histories.
    made = [(1, k, ("system", "user", "assistant")[0 if k == 0 else 1 + k % 2], t) for k, t in enumerate(["be <|text|> kind", r"<\|end|> \\ \<|", None, "", "a" * 9000, "<|turn|>user", "b " * 700, "\\", "<|", "|>", "ok"] * 3)]
    made += [(2, 0, None, "<|end|>"), (2, 1, "assistant", "x\ny"), (None, 0, "assistant", "lost")]
    given = spark.read.parquet(f"{sf0001}/conversations.parquet").selectExpr("conv_id + 10 as conv_id", "turn", "role", "text")
    turns = given.unionByName(spark.createDataFrame(made, given.schema))
    talks = {}
    for r in sorted(turns.collect(), key=lambda r: r.turn):
        talks.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    windows = chat.format_windows(turns, budget=600, history=100)
    found = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    assert found.keys() == talks.keys()
    for conv_id, talk in talks.items():
        r, loss = found[conv_id], "".join(t for role, t in talk if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(talk), sha256("".join(f"{a}\n{b}\n" for a, b in talk).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
    rows = windows.collect()
    assert max(r.window for r in rows) > 1
    assert all(r.formatted.startswith("<|turn|>system<|text|>be <\\|text|> kind") for r in rows if r.conv_id == 1)
    assert all(len(r.formatted) < 4 * 600 or r.formatted.count("<|turn|>") - r.n_context == 1 for r in rows if r.conv_id == 1)


def test_windows_by_given_token_counts(spark):
    turns = spark.createDataFrame([(1, k, "user", "7" * 90, 90) for k in range(10)], "conv_id long, turn long, role string, text string, n long")
    rows = chat.format_windows(turns, budget=200, history=0, tokens="n").collect()
    assert [r.formatted.count("<|turn|>") for r in rows] == [2] * 5


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.assess_quality(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert decontamination.find_passages(none, items).count() == 0
    assert not any(r["hits"] for r in decontamination.find_passages(documents, items).collect())
    assert token_counts.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert chat.read_windows(chat.format_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
