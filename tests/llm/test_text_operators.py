"""Corpus operators on small invented rows; texts, pages and insults here are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermotill.llm import decontamination, neardup
from thermotill.llm.decontamination import find_contamination
from thermotill.llm.language import identify_languages, keep_known_languages, kneser_ney, train_languages
from thermotill.llm.labelled_pages import labelled_pages
from thermotill.llm.maintext import PageNodes, extract_main_text, fit_main_text
from thermotill.llm.neardup import near_duplicates
from thermotill.llm.packing import PackingPlan, pack_documents
from thermotill.llm.quality import score_quality
from thermotill.llm.sharding import shard_documents
from thermotill.llm.tokencounts import count_tokens
from thermotill.llm.textarrays import hash_filter, may_hold
from thermotill.llm.toxicity import GatedNetwork, drop_toxic, fit_toxicity, score_toxicity
from thermotill.llm.warc import archive_pages, read_archives, write_archives
from thermotill.sources.scratch import scratch_dir

ODD_TEXTS = [None, "", "   \n\t ", "x", "A b\x0bC d\n\na b", "é" * 50, "<|endoftext|> ▁ \x00 日本語 😀", "word " * 6000, "tie", "tie"]
SCHEMA = "doc_id long, text string, key string, body int, id string, label int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    """Texts as documents, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "k", 1, "i", None) for i, text in enumerate(texts)], SCHEMA)


def sentences(rng, words, n):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(1)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]


def test_token_counts_equal_the_library(spark, words):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(2)
    texts = [*ODD_TEXTS, "a" * 2000, " " * 700, *[sentences(rng, [*words, "\n", "  ", "漢字", "12"], 80) for _ in range(40)]]
    model = tokenizer("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in count_tokens(frame(spark, texts), model).collect()}
    expected = SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])
    assert [rows[i].n_tokens for i in range(len(texts))] == [len(ids) for ids in expected]
    assert rows[6].n_bytes == len(ODD_TEXTS[6].encode())
    assert rows[7].over_limit and not rows[0].over_limit


def test_token_counts_of_long_unbroken_runs(spark):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(8)
    periods = ["a", "=", "-=", "abc", "ha", "日本", "\u2581", " ", "é", "www."]
    texts = [(p * 9000)[: rng.randint(250, 9000)] for p in periods for _ in range(3)]
    texts += ["x" + texts[0] + "b" + texts[1], "".join(rng.choices("abcde", k=5000)), "a" * 256, "a" * 257, "a " * 400 + "a" * 3000]
    model = tokenizer("piece_bpe_32k.model")
    rows = {r.doc_id: r.n_tokens for r in count_tokens(frame(spark, texts), model).collect()}
    assert [rows[i] for i in range(len(texts))] == [len(ids) for ids in SentencePieceProcessor(model_file=model).encode(texts)]


def test_packing_round_trip(spark, words):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [*ODD_TEXTS, *[sentences(rng, [*words, "don't", "A.B,", "Éa"], rng.randint(1, 200)) for _ in range(40)]]
    path = tokenizer("word_bpe_49k.json")
    pieces = pack_documents(frame(spark, texts), path, capacity=256).collect()
    library = Tokenizer.from_file(path)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    sequences = defaultdict(list)
    for p in pieces:
        own = np.array(ids[p.doc_id][p.start : p.start + p.length], dtype="<u4")
        assert len(own) == p.length and zlib.crc32(own.tobytes()) == p.ids_crc32 and p.start == 256 * p.piece
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= sum(map(len, ids)) / 256 * 1.05 + 1


def test_reduction_finds_optimal_small_packings():
    def fewest(lengths, capacity):
        best = [len(lengths)]

        def place(rest, rooms):
            if len(rooms) >= best[0]:
                return
            if not rest:
                best[0] = len(rooms)
                return
            for i in {room: i for i, room in enumerate(rooms) if room >= rest[0]}.values():
                place(rest[1:], [*rooms[:i], rooms[i] - rest[0], *rooms[i + 1 :]])
            place(rest[1:], [*rooms, capacity - rest[0]])

        place(sorted(lengths, reverse=True), [])
        return best[0]

    rng = random.Random(4)
    gaps = []
    for _ in range(60):
        lengths = [rng.randint(2, 12) for _ in range(rng.randint(1, 9))]
        gaps.append(PackingPlan(Counter(lengths), 12).sequences - fewest(lengths, 12))
    assert min(gaps) == 0 and max(gaps) <= 1 and sum(gaps) <= 2


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = shard_documents(frame(spark, ODD_TEXTS * 60), [1.0] * 7 + [3.0]).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 8)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len(slots[7]) > 1.7 * len(rows) / 10
    assert {r.size for r in rows if r.doc_id == 0} == {16}


def test_quality_measures_match_plain_counting(spark, words):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *[sentences(rng, words[:6] + ["\n", "#", "a|b"], rng.randint(1, 60)) for _ in range(60)]]
    rows = {r.doc_id: r for r in score_quality(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        counts = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert not (row.base_failed and row.kept)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "er"], "cc": ["ción", "ado", "que", "la"]}
    rows = []
    for i in range(300):
        lang = sorted(syllables)[i % 3]
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang))
    docs = spark.createDataFrame([*rows, (900, "text without language", None)], "doc_id long, text string, lang string")
    models = train_languages(docs.where("doc_id % 4 != 0"))
    found = {r.doc_id: r for r in identify_languages(docs, models).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 4 == 0)
    odd = {r.doc_id: r for r in identify_languages(frame(spark, [*ODD_TEXTS, "жшч" * 200]), models).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert not odd[0].accepted and not odd[10].accepted
    kept = keep_known_languages(docs, models)
    assert kept.columns == docs.columns and kept.where("lang is not null").count() == 300


def test_a_rare_language_keeps_its_model_beside_large_ones(spark):
    rng = random.Random(13)
    rare = ["".join(rng.choices("abcdefghij", k=rng.randint(5, 9))) for _ in range(1000)]
    rows = [("".join(rng.choices(letters + " ", k=1500)), lang) for letters, lang in (("abcdefghij", "aa"), ("klmnopqrst", "bb")) for _ in range(1000)]
    rows += [(sentences(rng, rare, 60), "zz") for _ in range(25)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    models = train_languages(docs)
    entropy, _ = models.entropies([sentences(rng, rare, 30) for _ in range(40)])
    assert set(entropy.argmin(axis=1)) == {2}
    assert entropy[:, 2].max() < -models.floor - 0.5  # the floor is what a language without any gram gives


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = GatedNetwork(3, 4)
    net.weights = {name: value.astype(np.float64) for name, value in net.weights.items()}
    x, live, labels = rng.normal(size=(6, 5, 3)), (rng.random((6, 5)) > 0.3).astype(float), np.array([0, 1, 1, 0, 1.0])
    live[0] = 1

    def loss():
        logit = net.logits(x, live)
        return np.mean(np.logaddexp(0, logit) - labels * logit)

    grads = net.gradients(x, live, labels)
    for name, weights in net.weights.items():
        spot = tuple(rng.integers(size) for size in weights.shape)
        kept = weights[spot]
        weights[spot] = kept + 1e-4
        high = loss()
        weights[spot] = kept - 1e-4
        slope = (high - loss()) / 2e-4
        weights[spot] = kept
        assert slope == pytest.approx(float(grads[name][spot]), rel=1e-2, abs=1e-5)


def test_toxicity_finds_insults_in_long_held_out_texts(spark, words):
    rng = random.Random(7)

    def text(toxic, n):
        body = rng.choices(words, k=n)
        if toxic:
            body[rng.randrange(n)] = "vorgl" + rng.choice(words)
        return " ".join(body)

    labels = np.array([i % 3 == 0 for i in range(900)]).astype(int)
    model = fit_toxicity([text(label, rng.randint(20, 150)) for label in labels], labels)
    tests = [text(i % 2, 700) for i in range(60)]
    docs = frame(spark, [*tests, *ODD_TEXTS])
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert np.mean([rows[i].predicted == i % 2 for i in range(60)]) > 0.9
    assert rows[60].score == 0 and all(0 <= r.score <= 1 for r in rows.values())
    assert drop_toxic(docs, model).columns == docs.columns


def test_near_duplicates_equal_brute_force(spark, words):
    rng = random.Random(8)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(3, 90))
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + 2]) for i in range(len(found) - 1)} or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in near_duplicates(frame(spark, texts), size=2).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_copies_of_a_passage_that_many_longer_texts_hold_are_linked(spark, words):
    rng = random.Random(12)
    passage = rng.choices(words, k=80)
    copies = [" ".join(passage), " ".join([*passage[:-8], *rng.choices(words, k=8)])]
    longer = [" ".join([*passage, *rng.choices(words, k=32)]) for _ in range(1500)]
    rows = near_duplicates(frame(spark, [*copies, *longer]), size=2).collect()
    assert {r.doc_id for r in rows if not r.kept} == {1}
    assert {r.doc_id: r.component_id for r in rows}[1] == 0


def test_edited_copies_are_compared_with_few_texts(spark, words, monkeypatch):
    """Copies that are similar enough to their original, but not to each other, don't meet each other."""
    rng = random.Random(20)
    original = rng.choices(words, k=150)
    texts = [" ".join(original)]
    for _ in range(300):
        copy = list(original)
        for at in rng.sample(range(5, 145), 3):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    compared, confirmed = [], neardup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(neardup, "_confirmed", counted)
    assert {row.component_id for row in near_duplicates(frame(spark, texts)).collect()} == {0}
    assert sum(compared) < 10 * len(texts)


def test_benchmark_passages_are_found_with_replaced_words(spark, words):
    rng = random.Random(9)
    items = [rng.choices(words, k=rng.randint(25, 60)) for _ in range(30)]
    texts = list(ODD_TEXTS)
    for item in items:
        copy = list(item)
        copy[rng.randrange(len(copy))] = "replaced"
        texts.append(" ".join([*rng.choices(words, k=40), *copy, *rng.choices(words, k=40)]).title())
    texts += [sentences(rng, words, 200) for _ in range(40)]
    benchmark = spark.createDataFrame([*[(i, " ".join(item)) for i, item in enumerate(items)], (99, None)], "item_id long, text string")
    rows = find_contamination(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id - len(ODD_TEXTS), r.item_id) for r in rows} == {(i, i) for i in range(30)}
    assert find_contamination(frame(spark, texts), benchmark.where("false")).count() == 0


def test_hash_filter_brings_merged_bits_to_the_driver(spark, monkeypatch):
    hashes = spark.range(600_000).selectExpr("xxhash64(id) AS hash")
    own = hashes.toPandas()["hash"].to_numpy()
    collect, sizes = type(hashes).collect, []

    def counted(frame):
        rows = collect(frame)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(type(hashes), "collect", counted)
    packed = hash_filter(hashes)
    assert sizes == [64]
    assert may_hold(packed, own).all()
    assert may_hold(packed, np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 100_000)).mean() < 0.05


def test_passages_are_found_when_the_seed_filter_is_full(spark, words, monkeypatch):
    rng = random.Random(14)
    items = [rng.choices(words, k=45) for _ in range(300)]
    texts = [" ".join([*rng.choices(words, k=20 + i % 4), *own[16:29], *rng.choices(words, k=20)]) for i, own in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(items)], "item_id long, text string")
    full = spark.sparkContext.broadcast(np.full(1 << 21, 255, dtype=np.uint8))
    for many in (1 << 18, 0):
        with monkeypatch.context() as patch:
            patch.setattr(decontamination, "hash_filter", lambda hashes: full)
            patch.setattr(decontamination, "MANY_HASHES", many, raising=False)
            rows = find_contamination(frame(spark, texts), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(300)}


def test_archives_round_trip_with_revisits(spark):
    pages = [(i, f"http://a.example/{i} b", text) for i, text in enumerate([*ODD_TEXTS, "<p>again</p>" * 400] * 2)]
    pages = spark.createDataFrame([*pages, (77, None, "tie")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in archive_pages(pages, scratch_dir(spark, "test")).collect()}
    first = {}
    for page in sorted(pages.collect()):
        body = (page.html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        row = rows[page.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(body), digest)
        origin = first.setdefault(digest, page.page_id)
        assert (row.record_type, row.refers_to) == (("response", None) if origin == page.page_id else ("revisit", origin))
    files = write_archives(pages, scratch_dir(spark, "test"))
    assert sorted(r.record_id for r in read_archives(files, split_bytes=97).collect()) == sorted(map(str, rows))


def test_main_text_on_unseen_layouts_and_broken_pages(spark):
    pages = labelled_pages(3)
    right = total = 0
    for layout in range(8):
        model = fit_main_text([page for i, page in enumerate(pages) if i % 8 != layout])
        tree = PageNodes()
        for number, page in enumerate(page for i, page in enumerate(pages) if i % 8 == layout):
            tree.read(number, page)
        nodes = sorted({node for node, *_ in tree.texts})
        right += (((model.marginals(tree) > 0.5) == np.array(tree.label))[nodes]).sum()
        total += len(nodes)
    assert right / total > 0.85
    html = [
        None,
        "",
        "<nav><a href=/>Home</a></nav><article><h1>A &amp; b</h1><p>one\n two<br>three<p>four</article><footer>end</footer>",
        "<div>" * 500 + "<script>var a = '<p>no</p>';</script>",
    ]
    rows = spark.createDataFrame([(i, None, page) for i, page in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in extract_main_text(rows).collect()}
    assert [found[i].text for i in range(4)] == ["", "", "A & b\none two three\nfour", ""]
    assert found[2].n_chars == len(found[2].text)


def test_packing_composes_letters_and_marks_like_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(15)
    letters = [*"aAjJtThHwWyYeEiIsSΣß", "É", "İ", "K", "日", " ", " ", ".", "\n", *[chr(0x300 + i) for i in range(0, 80, 3)]]
    texts = ["J\u030c T\u0308 H\u0331", *["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)]]
    path = tokenizer("word_bpe_49k.json")
    found = {p.doc_id: (p.length, p.ids_crc32) for p in pack_documents(frame(spark, texts), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        assert found[i] == (len(ids), zlib.crc32(ids.tobytes())), text


def test_archive_ranges_are_read_by_many_tasks(spark, words):
    rng = random.Random(16)
    pages = [(i, "http://a.example/", sentences(rng, words, 200)) for i in range(300)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(1)
    files = write_archives(pages, scratch_dir(spark, "test"))
    read = read_archives(files, split_bytes=5000).select(F.spark_partition_id().alias("task"), "record_id").collect()
    assert len(read) == 300 and len({row.task for row in read}) > 20


def test_seventy_languages_and_a_tiny_one_stay_apart(spark):
    rng = random.Random(17)
    # Made-up languages: each has its own 40 words.
    languages = {f"l{n:02}": ["".join(rng.choices("abcdefghijklmnoprstuvz", k=rng.randint(2, 7))) for _ in range(40)] for n in range(70)}
    rows = [
        (n, sentences(rng, own, 30), lang)
        for lang, own in languages.items()
        for n in range(5 if lang == "l07" else 25)
    ]
    models = train_languages(spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id long, text string, lang string"))
    fresh = [(i, sentences(rng, own, 30)) for i, own in enumerate(languages.values())]
    found = identify_languages(spark.createDataFrame(fresh, "doc_id long, text string"), models).collect()
    assert all(row.lang_pred == f"l{row.doc_id:02}" and row.accepted for row in found)


def test_nothing_to_learn_languages_from(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, "12", None)], "doc_id long, text string, lang string")
    models = train_languages(documents)
    rows = sorted(identify_languages(documents, models).collect())
    assert [(row.lang_pred, row.score, row.accepted) for row in rows] == [("und", 0.0, True), ("und", 0.0, False)]
    assert identify_languages(documents.where("false"), models).count() == 0


def test_unclosed_tags_are_read_in_one_pass():
    tree = PageNodes()
    tree.read(0, "<p><font>" * 3 + "<font>" * 60_000 + "<p>x</b>" * 60_000)
    assert len(tree.texts) == 60_000


def test_stop_words_are_only_asked_of_latin_script(spark):
    rng = random.Random(18)
    # Made-up words without any listed function word.
    cyrillic = ["".join(rng.choices("бвгджзклмнпрст", k=5)) for _ in range(400)]
    latin = ["".join(rng.choices("bcdfghjklm", k=5)) for _ in range(400)]
    rows = score_quality(frame(spark, [sentences(rng, cyrillic, 80), sentences(rng, latin, 80)])).collect()
    assert [row.kept for row in sorted(rows)] == [True, False]


def test_texts_just_below_the_limit_stay_apart(spark, words):
    rng = random.Random(19)
    passage = rng.choices(words, k=93)
    longer = [" ".join([*passage, *rng.choices(words, k=14)]) for _ in range(200)]
    copy = " ".join([*longer[7].split()[:-1], "other"])
    rows = {row.doc_id: row for row in near_duplicates(frame(spark, [*longer, copy]), size=2).collect()}
    assert {i: row.component_id for i, row in rows.items() if not row.kept} == {200: 7}


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, ["x"]).where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        count_tokens(docs, tokenizer("piece_bpe_32k.model")),
        pack_documents(docs, tokenizer("word_bpe_49k.json")),
        shard_documents(docs, [1.0, 2.0]),
        score_quality(docs),
        near_duplicates(docs),
        archive_pages(pages, scratch_dir(spark, "test")),
        extract_main_text(pages),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_language_models_are_estimated_without_wide_copies():
    """The counted grams pass through one process, which holds only a few columns beside them."""
    grams = np.unique(np.random.default_rng(1).integers(97, 123, (60_000, 5)).astype(np.int32), axis=0)
    owners = np.arange(len(grams), dtype=np.int32) % 2
    tracemalloc.start()
    try:
        kneser_ney(["a", "b"], grams, owners, np.ones(len(grams), dtype=np.int64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 23 * grams.nbytes
