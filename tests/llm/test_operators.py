"""The training-data operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests, insults and repeated passages included.
"""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from retailscope.llm import (jobs, language, lines, mixing, neardup, ngrams, packing, quality, search, tokens,
                             toxicity, warc)
from retailscope.llm.common import fold
from retailscope.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copy int, row string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "ser", "van") for b in ("ra", "ne", "dol", "pi", "sta", "x")]


def passage(seed, words=60, per_line=12):
    r = random.Random(seed)
    w = [r.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(w[i:i + per_line]) for i in range(0, words, per_line))


def odd_rows():
    """NULLs in every column, empty, blank and long texts, repeated rows and repeated keys."""
    near = passage(1).replace("\n", " ").split(" ")
    near[30] = "changed"
    rows = [(i, passage(i), "en", f"s{i % 3}") for i in range(12)]
    rows += [(20, passage(1), "en", "s1"), (20, passage(1), "en", "s1"), (21, " ".join(near), None, None),
             (22, None, "en", "s0"), (23, "", None, "s0"), (24, " \n\t ", "en", "s2"), (None, passage(30), "en", "s2"),
             (None, None, None, None), (3, "one two", "en", "s0"), (25, "12 !! 34", "en", "s0"),
             (26, passage(2, 40_000), "en", "s0")]
    return [(*r, len(r[1] or ""), 7, "x") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_a_plain_count(docs, none):
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times, seen, repeated, doubled = Counter(windows), set(), set(), 0
        for i, w in enumerate(windows):
            if times[w] > 1:
                repeated.update(range(i, i + 5))
        for line in (x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)):
            doubled += line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(repeated)

    extra = [(50, "a b c d e f a b c d e\nx\nx\n#|*", "en", "s", 1, 1, "x"), (51, "w " * 30, "en", "s", 1, 1, "x")]
    both = docs.union(docs.sparkSession.createDataFrame(extra, DOCS))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                  for r in quality.judge(both).collect())
    assert got == Counter((r.doc_id, *plain(r.text)) for r in both.collect())
    assert quality.judge(none).count() == 0


def test_quality_rules_decide(spark):
    rows = [(1, "the cat and a dog of it are in the house by noon"), (2, "word " * 40),
            (3, " ".join(f"w{i} |" for i in range(40))), (4, None), (5, "too few")]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: (False, True), 2: (True, False), 3: (False, False), 4: (True, False), 5: (True, False)}


def test_packing_keeps_every_character_and_every_conflict_apart(docs, none):
    packed = packing.pack(docs, capacity=500, run_rows=64).collect()
    whole = defaultdict(dict)
    for r in packed:
        assert r.length == len(r.text) <= 500
        whole[r.doc_id].setdefault(r.start, r.text)
    by_id = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id not in (None, 3)}
    assert {k: "".join(v[s] for s in sorted(v)) for k, v in whole.items() if k in by_id} == by_id
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r)
    for rows in sequences.values():
        assert sum(r.length for r in rows) <= 500
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        named = [r.source for r in rows if r.source is not None]
        assert len(set(named)) == len(named)
    assert packing.pack(none).count() == 0


def test_near_copies_of_different_sources_are_packed_apart(spark, tmp_path):
    rows = []
    for i in range(12):
        words = passage(99, 80).split()
        words[5 * i] = f"w{i}"
        rows.append((i if i % 3 else None, " ".join(words), f"s{i}"))
    rows += [(100 + i, passage(i), f"s{i}") for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = jobs.packed_documents(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.text) for r in packed) == Counter((r[0], r[1]) for r in rows)
    near = [r.sequence_id for r in packed if r.doc_id is None or r.doc_id < 100]
    assert len(set(near)) == len(near) == 12


def test_best_fit_takes_the_tightest_compatible_sequence():
    r = random.Random(5)
    for _ in range(30):
        items = [(r.randint(0, 20), r.choice("abcd"), r.randint(0, 6)) for _ in range(60)]
        room, sources, clusters, want = [], [], [], []
        for size, s, c in items:
            fits = [(room[b], b) for b in range(len(room)) if room[b] >= size and s not in sources[b] and c not in clusters[b]]
            tightest = min(fits)[0] if fits else None
            want.append(tightest)
            got = packing.best_fit(*map(list, zip(*items[:len(want)])), 20)[-1]
            if tightest is None:
                assert got == len(room)
                room.append(20), sources.append(set()), clusters.append(set())
            assert room[got] == (20 if tightest is None else tightest)
            room[got] -= size
            sources[got].add(s), clusters[got].add(c)


def test_archives_round_trip_in_small_ranges(spark, tmp_path, none):
    big = "".join(random.Random(1).choices("abcdefgh é", k=300_000))
    rows = [(i, f"http://x/{i}\r\nq", (passage(i % 5) + "\x1f\x8b\x08") .encode()) for i in range(40)]
    rows += [(50, None, b""), (51, "u", b"short"), (52, "u", b"short"), (53, "u", big.encode()), (7, "again", rows[7][2])]
    records = spark.createDataFrame(rows, "record_id long, uri string, payload binary").repartition(3)
    files = warc.write_archives(warc.mark_revisits(records), str(tmp_path / "a"))
    for size in (97, 1000, 1 << 25):
        if size == 97:
            with open(files[0][0], "rb") as f:
                content = f.read()
            read = lambda at, n: content[at:at + n]
            split = [m for at in range(0, len(content), size) for m in warc.members(read, at, min(at + size, len(content)), 200, 64)]
            assert split == list(warc.members(read, 0, len(content)))
            continue
        got = warc.read_archives(spark, str(tmp_path / "a"), None, size).collect()
        assert Counter(r.record_id for r in got) == Counter(r[0] for r in rows)
        assert all(r.refers_to == r.record_id % 5 for r in got if r.record_type == "revisit")
        assert sum(r.record_type == "revisit" for r in got) == 36
        payloads = {r[0]: r[2] for r in rows}
        assert all(bytes(r.payload) == payloads[r.record_id] for r in got if r.record_type == "response")
        assert all(r.payload_bytes == len(payloads[r.record_id]) for r in got)
    assert warc.read_archives(spark, str(tmp_path), []).count() == 0


def test_damaged_record_is_an_error():
    whole = warc.zlib.compress(warc.record(1, "u", b"x" * 5000, "d", None, False, "2020"), wbits=31)
    with pytest.raises(ValueError):
        list(warc.members(lambda at, n: whole[:-20][at:at + n], 0, len(whole)))


def test_poisson_counts_follow_the_distribution(spark):
    us = [(i / 1000, m) for i in range(1000) for m in (0.0, 0.3, 2.0, 900.0)]
    got = spark.createDataFrame(us, "u double, m double").select(
        "u", "m", mixing.poisson_count(mixing.F.col("u"), mixing.F.col("m")).alias("k")).collect()
    for r in got:
        if r.m == 0:
            assert r.k == 0
            continue
        term = [math.exp(-r.m + i * math.log(r.m) - math.lgamma(i + 1)) for i in range(r.k + 1)]
        assert sum(term) > r.u - 1e-9 and sum(term[:-1]) <= r.u + 1e-9


def test_mixing_meets_target_weights(spark, docs, none):
    rows = [(i, f"text {i:05d}", "big" if i % 10 else "small") for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, {"big": 1.0, "small": 1.0})
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["big"] - 10_000) < 500 and abs(count["small"] - 10_000) < 500
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(table, {"big": 1.0, "small": 1.0}).collect())
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(none).count() == 0


def test_repeated_windows_go_and_the_rest_stays(spark, docs, none):
    rows = [(1, "a a\nb\nc\nd\nown one"), (2, "first\na a\n\nb \nc\nd\nlast"), (3, "b\nc"), (4, "b\nc"), (5, None), (6, "a a\nb\nx")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in
           lines.drop_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("first\nlast", 5), 3: ("b\nc", 0), 4: ("", 2), 5: (None, 0), 6: (rows[5][1], 0)}
    assert lines.drop_repeated_windows(docs).count() == docs.count()
    assert lines.drop_repeated_windows(none).count() == 0


def test_blank_lines_of_any_kind_are_no_content(spark):
    rows = [(1, "one\r\n\r\n \t\r\n\u3000\r\ntwo\r\n"), (2, "three\r\n\r\n \t\r\n\u3000\r\nfour\r\n"), (3, "\r\n\r\n\t\r\n\r\n")]
    got = lines.drop_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == rows


def test_windows_match_a_plain_search(spark):
    r = random.Random(11)
    texts = ["\n".join(r.choice(["a", "b", "c", "d ", " ", "e\r", ""]) for _ in range(r.randint(0, 14))) for _ in range(150)]
    rows = [(i // 2 if i < 20 else i, t) for i, t in enumerate(texts)] + [(500 + i, "x\ny\nz\na") for i in range(200)]

    def plain(rows):
        seen, want = {}, []
        keyed = sorted(range(len(rows)), key=lambda i: (rows[i][0], hashes[rows[i][1]]))
        for i in keyed:
            cut, place, lost = rows[i][1].split("\n"), (rows[i][0], rows[i][1]), set()
            held = [k for k, line in enumerate(cut) if line.strip()]
            for w in range(max(len(held) - 2, 1) if held else 0):
                at = held[w:w + 3]
                first = seen.setdefault(tuple(cut[k].strip() for k in at), (place, w))
                if first != (place, w):
                    lost.update(range(at[0], at[-1] + 1))
            want.append((rows[i][0], "\n".join(line for k, line in enumerate(cut) if k not in lost), len(lost)))
        return Counter(want)

    table = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = {r.text: r.h for r in table.select("text", mixing.F.xxhash64("text").alias("h")).collect()}
    assert Counter(map(tuple, lines.drop_repeated_windows(table.repartition(3)).collect())) == plain(rows)


def test_passages_within_long_lines_go_and_line_breaks_stay(spark):
    shared = [f"Sentence {w} of the passage." for w in WORDS[:7]]
    rows = [(1, "Own start. " + " ".join(shared)), (2, "  Other start. " + " ".join(shared) + "\nThe end."),
            (3, " ".join(shared[:3]) + " One changed. " + " ".join(shared[4:]) + " More.\n\n  Last line! Yes?"),
            (4, "Kept. " + " ".join(shared[:2]) + "\n" + shared[2] + " Kept too.")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in
           lines.drop_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("  Other start.\nThe end.", 1),
                   3: ("One changed. More.\n\n  Last line! Yes?", 1), 4: ("Kept.\nKept too.", 2)}


def plain_degrees(texts, similarity=0.8):
    sets = []
    for t in texts:
        w = re.findall(r"[^\W_]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    return [sum(i != j and bool(a & b) and len(a & b) >= similarity * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)]


def test_near_duplicates_match_all_pairs(spark, docs, none, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", 7)  # so that one group is many blocks
    base, r, rows = passage(99, 80).split(), random.Random(3), []
    for i in range(40):  # a large group of near copies
        words = list(base)
        words[r.randrange(80)] = f"w{i}"
        rows.append((100 + i, " ".join(words), "en", "s", 1, 1, "x"))
    table = docs.union(spark.createDataFrame(rows, DOCS)).collect()
    found = neardup.near_duplicates(spark.createDataFrame(table, docs.schema)).collect()
    assert Counter((f.doc_id, f.n_links) for f in found) == Counter(zip((t.doc_id for t in table), plain_degrees([t.text for t in table])))
    classes = {f.doc_id: f.class_id for f in found}
    assert {classes[100 + i] for i in range(40)} == {100}
    assert classes[20] == classes[21] == classes[1] == 1
    left = neardup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(x.doc_id for x in left.collect()) == Counter(x.doc_id for x in docs.collect() if x.doc_id not in (20, 21))
    assert neardup.drop_near_duplicates(none).count() == 0


def test_one_of_a_repeated_row_stays(spark):
    table = spark.createDataFrame([(1, passage(1))] * 3 + [(2, passage(2))], "doc_id long, text string")
    assert sorted(r.doc_id for r in neardup.drop_near_duplicates(table).collect()) == [1, 2]


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (1.0, 0.99)):
        bands, rows = neardup.choose_bands(similarity, recall)
        assert bands * rows <= 160 and 1 - (1 - similarity ** rows) ** bands >= recall - 1e-9


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_words_hash_the_same_anywhere():
    text = "Der große Bär, l'été; x1 " * 50
    words = re.findall(r"[^\W_]+", text.lower())
    for run in (1 << 20, 64):
        hashes = ngrams.word_hashes(text, run).tolist()
        assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_tokens_are_attributed_once():
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    encoding, _ = tokens.encoder(ranks)
    for text in ("", "one", "un été\n\n\nà Málaga 日本語\nend\n", "a\n\n\n\nb", "x" * 5000 + "\n" + "y z " * 999):
        ids = encoding.encode_ordinary(text)
        starts = tokens.line_starts(text)
        ends = np.cumsum([len(encoding.decode_single_token_bytes(i)) for i in ids]).tolist()
        cuts = [len(text[:s].encode()) for s in starts]
        for rule, at in (("first", [0, *ends[:-1]] if ends else []), ("last", [e - 1 for e in ends])):
            want = [sum(c <= a < n for a in at) for c, n in zip(cuts, [*cuts[1:], 1 << 40])]
            assert tokens.section_counts(text, starts, ranks, rule).tolist() == want


def test_token_counts_of_fields_and_odd_rows(spark, docs, none):
    text, starts = tokens.joined_fields(["lang", "text"])
    found = tokens.count_tokens(docs, starts=starts, text=text).collect()
    assert len(found) == 2 * docs.count()
    assert tokens.count_tokens(docs).filter("n_tokens = 0 and length > 0").count() == 0
    assert tokens.count_tokens(none).count() == 0


def test_top_k_matches_sorting_everything(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 4)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 16)
    r = random.Random(2)
    rows = [(i, [float(r.randint(-3, 3)) / 64 for _ in range(5)]) for i in range(90)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("inf")] * 5), (None, [1.0] * 5)]
    vectors = search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {tuple(x) for x in search.top_k(vectors.filter("vec_id % 10 = 0"), vectors, 20).collect()}
    want = set()
    for q, a in rows[:90:10]:
        scored = sorted((-sum(round(x * 64) * round(y * 64) for x, y in zip(a, b)), i) for i, b in rows[:90] if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:20])}
    assert got == want
    assert search.top_k(vectors.filter("vec_id = 10"), vectors.filter("vec_id < 3"), 20).count() == 3
    assert search.top_k(vectors.limit(0), vectors, 20).count() == 0


def test_large_weights_stay_exact():
    q, c = np.array([[2 ** 28 + 1, 3]]), np.array([[2 ** 28 + 1, 1], [0, 2]])
    assert search.scores(q, c)[:, 0].tolist() == [(2 ** 28 + 1) ** 2 + 3, 6]


def test_scores_of_rare_and_common_terms_match_products():
    r = np.random.default_rng(5)
    for share in (0.0, 0.05, 0.5, 0.95, 1.0):  # of candidates that have a term
        q, c = r.integers(-40, 41, (30, 7)), r.integers(1, 41, (150, 9)) * (r.random((150, 9)) < share)
        assert (search.scores(q, c) == c[:, :7] @ q.T).all()
    assert search.scores(q[:0], c).shape == (150, 0) and search.scores(q, c[:0]).shape == (0, 30)


def test_a_few_missing_weights_copy_no_scores():
    q, c = np.ones((3000, 4), np.int64), np.ones((1024, 4), np.int64)
    c[::20] = 0
    tracemalloc.start()
    total = search.scores(q, c)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total[:2, 0].tolist() == [0, 4]
    assert most < total.nbytes + 2 * total[:search.PART].nbytes


def test_held_out_languages_and_toxicity(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = jobs.document_languages(spark, source).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() > 0.98 * found.count()
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scores = jobs.document_toxicity(spark, source).join(labels, "doc_id").filter("held_out").collect()
    toxic, clean = [s.score for s in scores if s.toxic], [s.score for s in scores if not s.toxic]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.85
    assert np.mean([c < 0.7 for c in clean]) > 0.98


def test_texts_of_a_language_never_learnt_are_rejected(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    held_out = fold(mixing.F.col("doc_id"), 5) == 0
    model = language.fit(docs.filter(~held_out & (mixing.F.col("lang") != "en")))
    found = language.identify(docs.filter(held_out), model).select("lang", "rejected").collect()
    assert np.mean([r.rejected for r in found if r.lang == "en"]) > 0.98
    assert np.mean([r.rejected for r in found if r.lang != "en"]) < 0.02


def test_misspelt_insults_score_without_having_been_seen():
    r = random.Random(4)
    clean = [" ".join(r.choices(WORDS, k=30)) for _ in range(200)]
    toxic = [t + " " + r.choice(["blockhead", "blockheads", "blockheaded"]) for t in clean[:80]]
    bag = lambda t: np.unique(ngrams.character_ngrams(ngrams.letters(t), toxicity.SIZES, toxicity.BITS))
    model = toxicity.train([bag(t) for t in toxic + clean[80:]], [1] * 80 + [0] * 120)
    assert model.score(clean[5] + " blokhead") > 100 * model.score(clean[5])
    for seed in (1, 2):  # what is learnt must not hang on the order of the steps
        other = toxicity.train([bag(t) for t in toxic + clean[80:]], [1] * 80 + [0] * 120, seed=seed)
        assert other.score(clean[5] + " blokhead") > 10 * other.score(clean[5])
    assert model.score("") < 0.5 and toxicity.train([], []).score("anything") < 0.5


def test_languages_of_odd_texts(docs, none):
    model = language.fit(docs)
    found = {r.doc_id: r for r in language.identify(docs, model).collect() if r.doc_id is not None}
    assert found[1].lang_pred == "en" and not found[1].rejected
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (22, 23, 24, 25))
    strange = docs.sparkSession.createDataFrame([(1, "日本語の文章です。漢字とかな")], "doc_id long, text string")
    assert language.identify(strange, model).first().rejected
    assert language.identify(docs, language.fit(none)).filter("lang_pred != 'und'").count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, none, tmp_path):
    for table in (docs, none):
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            result = stage(spark, table, str(tmp_path))
            if number < len(corpus_pipeline.STAGES) - 1:
                assert result.columns == table.columns, name
            assert result.count() <= 10 * docs.count() + 1000


def test_pipeline_runs(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_columns_with_the_names_of_results_keep_their_values(spark, docs, tmp_path):
    names = ("lang_pred", "score", "rejected", "removed_lines", "share", "place", "text_hash", "class_hash", "rows")
    table = docs.select("*", *[mixing.F.lit(f"own {n}").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, table, str(tmp_path))
        assert kept.columns == table.columns
        assert {tuple(r) for r in kept.select(*names).collect()} == {tuple(f"own {n}" for n in names)}
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.packed_documents(spark, str(tmp_path)).count() >= docs.count()


def test_languages_are_learnt_from_repeated_texts_once(spark):
    for text in (passage(i) for i in range(6)):  # some of them hash above and some below any share of the rows
        table = spark.createDataFrame([(text, "en")] * 500 + [("nur ein Satz", "de")], "text string, lang string")
        model = language.fit(table, sample_rows=10)
        assert set(model.languages) == {"en", "de"} and model.predict([text])[0] == ["en"]
    assert set(language.fit(table, languages=1).languages) <= {"en", "de"}


def test_empty_texts_share_a_sequence(spark):
    table = spark.createDataFrame([(i, "", f"e{i}") for i in range(50)] + [(100 + i, passage(i), f"s{i}") for i in range(3)],
                                  "doc_id long, text string, source string")
    assert packing.pack(table).select("sequence_id").distinct().count() == 1


def test_long_white_space_has_the_same_tokens(monkeypatch):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    texts = [a + w * 300 + b for a in ("", "one", "two ") for w in (" ", "\n", "\t ", "\u3000") for b in ("", "x", "\nx", "7 up", ".")]
    whole = [tokens.encode(t, ranks).tolist() for t in texts]
    monkeypatch.setattr(tokens, "LONG_RUN", re.compile(tokens.LONG_RUN.pattern.replace("100000", "100")))
    assert [tokens.encode(t, ranks).tolist() for t in texts] == whole
    long = "a" + " " * 2_000_000 + "b"
    assert tokens.section_counts(long, np.array([0]), ranks).sum() > 2


def test_archived_pages_keep_every_payload(spark, tmp_path):
    long, short = "<p>é</p>" * 20, "<p>short</p>"
    rows = [(7, "u", long), (3, "u", long), (5, None, long), (1, "u", short), (2, "u", short), (8, "u", None), (9, "u", ""),
            (10, "u", "x" * 99), (11, "u", "x" * 99), (12, "u", "x" * 100), (13, "u", "x" * 100)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:5] for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    first = {long: 3, "x" * 100: 12}
    want = {}
    for i, _, html in rows:
        raw = (html or "").encode()
        again = html in first and i != first[html]
        want[i] = (len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", first[html] if again else None)
    assert got == want


def test_nearest_vectors_and_judged_documents_as_whole_queries(spark, tmp_path):
    r = random.Random(6)
    made = {i: [r.uniform(-1, 1) for _ in range(4)] for i in range(60)}
    rows = [*made.items(), (60, None), (80, [1.0, None, 0.0, 0.0]), (100, [float("inf")] * 4)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in made.items()}
    want = set()
    for q in (0, 20, 40):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:20])}
    assert {tuple(x)[:4] for x in jobs.nearest_vectors(spark, str(tmp_path)).collect()} == want

    twelve = " ".join(WORDS[:12])
    texts = [(1, twelve), (2, "one two"), (3, twelve + "\n" + twelve), (4, None), (5, "# " + twelve)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {x.doc_id: x for x in jobs.judged_documents(spark, str(tmp_path)).collect()}
    assert {i: (x.n_words, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed) for i, x in found.items()} == {
        1: (12, 0, 0, 0, False), 2: (2, 0, 0, 0, True), 3: (24, 0, 1, 24, True), 4: (0, 0, 0, 0, True), 5: (13, 1, 0, 0, False)}
    assert not any(x.kept for x in found.values() if x.base_failed)
