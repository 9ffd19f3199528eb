"""Phrase mining against counting every phrase in plain Python."""

import random
import re
from collections import Counter

from thermotill.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, spot int"


def plain_phrases(documents, min_count, top, inside):
    counts, totals = {}, Counter()
    for text, lang in documents:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    rows = []
    for lang, f in counts.items():
        found = []
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        for phrase in frequent:
            a = f[phrase]
            around = [f[p] for p in frequent if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if any(100 * other >= inside * a for other in around):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((score, a, " ".join(phrase), f[phrase[:k]], f[phrase[k:]]))
        found.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        rows += [(lang, i + 1, p, a, l, r, totals[lang], s) for i, (s, a, p, l, r) in enumerate(found[:top])]
    return sorted(rows)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(8)
    words = ["Of", "the", "new", "york", "é", "日本", "a", "b-c", "x", "#", "don't"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "\x1c"]
    documents = [(None, "en"), ("", None), (" .,\n", "de"), ("new york " * 3000, "en"), ("tie tie", None)]
    for _ in range(300):
        text = "".join(rng.choice(words[: rng.choice([3, 11])]) + rng.choice(ends) for _ in range(rng.randint(0, 60)))
        documents.append((text, rng.choice(["en", "en", "de", None, "und"])))
    rows = [(i, text, lang, 1, "p", 2) for i, (text, lang) in enumerate(documents)]
    for min_count, top in ((10, 2000), (3, 7)):
        found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain_phrases(documents, min_count, top, 50)


def test_no_documents_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
