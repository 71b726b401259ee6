"""Periodic runs, word tokens and spelling variants against brute-force versions.

All texts here are made up for the tests, misspelt words included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from barlake.llm.periodic_runs import periodic_runs
from barlake.llm.spelling import near_words, spelling_variants
from barlake.llm.word_bpe import WordBpe, decode_ids, encode_texts

WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, runs string, ids int, word string"


def _frame(spark, texts):
    """Documents with extra columns whose names the operations use themselves; ids 0 and 1 come twice."""
    return spark.createDataFrame([(max(i - 2, 0), t, "x", 7, None) for i, t in enumerate(texts)], DOCS)


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch of smallest period p and length of at least 4p and 6 that cannot grow."""
    runs = []
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            part = words[i : i + length]
            if j > i and length >= max(6, 4 * p) and not any(part[q:] == part[:-q] for q in range(1, p)):
                runs.append((i, length, p))
            i = max(j, i + 1)
    return sorted(runs)


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_periodic_runs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é é " * 6, "x y\tz\r\n" * 4000]
    for _ in range(300):
        words: list[str] = []
        while len(words) < 80:
            words += rng.choices("abc", k=rng.choice([1, 2, 3, 5, 9])) * rng.randrange(1, 7)
        texts.append(" ".join(words))
    got = periodic_runs(_frame(spark, texts)).collect()
    assert len(got) == len(texts)
    want = Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = brute_runs(words) if len(words) < 1000 else [(0, 12000, 3)]
        want[max(i - 2, 0), tuple(runs), collapsed(words, runs)] += 1
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == want
    assert periodic_runs(_frame(spark, texts).limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(_frame(spark, texts), repeats=3)


def test_word_tokens_equal_the_library(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "Hello  World", "x<|startoftext|>y<|endoftext|>", "ΑΣ ΑΣΑ İ", "é é", "=" * 3000, "ab" * 999,
             "͸ ́᷶", "\x1c\x85​", "DON'T 'S", "日本語 한국어 ١٢"]
    texts += ["".join(rng.choices("aeinorstlé' ", k=60)) for _ in range(300)]
    texts += ["".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(200)]
    library = Tokenizer.from_file(WORD_BPE)
    want = Counter()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[max(i - 2, 0), tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    docs = _frame(spark, texts).drop("ids")
    encoded = encode_texts(docs, WORD_BPE)
    got = decode_ids(encoded.withColumn("kept", encoded["ids"]), WORD_BPE).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.kept, "<u4").tolist()), r.decoded) for r in got) == want
    assert encode_texts(docs.limit(0), WORD_BPE).count() == 0


def test_proposed_tokens_are_checked_not_trusted():
    coder = WordBpe(WORD_BPE, limit=10)  # forgets its words again and again
    words = ["".join(random.Random(i).choices("aeinrstlo", k=9)) for i in range(2000)]
    proposed = [coder.merges.propose(w) for w in words]
    merged = [coder.merges.merge(w) for w in words]
    assert coder.merges.encode(words) == merged
    assert 0 < sum(a != b for a, b in zip(proposed, merged)) < len(words)
    with pytest.raises(ValueError):
        WordBpe(os.path.join(os.path.dirname(WORD_BPE), "byte_bpe_50k.json"))


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_variants(texts: list[str | None]) -> set[tuple]:
    """Rows of spelling_variants by comparing all words with each other."""
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    beside = {w: [v for v in counts if near(v, w)] for w in counts}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(beside[w]), counts.get(form[w])))
    return rows


def test_spelling_variants(spark):
    texts: list[str | None] = [None, "", "123 abc", "É" * 9 + " " + "É" * 9, "a" * 3000 + " " + "a" * 3000 + " " + ("a" * 2999 + " ") * 30]
    for word, n in (("Letters", 400), ("lettres", 3), ("leters", 90), ("letterss", 40), ("letterrs", 4), ("leetterss", 2), ("étudiant", 30), ("etudiant", 3), ("etudiants", 30)):
        texts += [f"{word},"] * n
    rng = random.Random(7)
    texts += [" ".join("".join(rng.choices("abé", k=rng.randrange(6, 9))) for _ in range(400)) for _ in range(3)]
    rng.shuffle(texts)
    got = [tuple(r) for r in spelling_variants(_frame(spark, texts)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_variants(texts)
    assert spelling_variants(_frame(spark, texts).limit(0)).count() == 0


def test_near_words_in_slices_of_a_crowded_group(spark):
    rng = random.Random(8)
    words = sorted({"common" + "".join(rng.choices("abc", k=k)) for k in (4, 5) for _ in range(150)})
    got = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), block=20).collect()
    assert len(got) == len({(r.a, r.b) for r in got})
    assert {(r.a, r.b) for r in got} == {(a, b) for a in words for b in words if near(a, b)}
