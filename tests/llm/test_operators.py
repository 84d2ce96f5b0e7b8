"""The corpus operators against brute-force versions, round trips and held-out rows.

All texts, URLs and vectors here are made up for the tests.
"""

from __future__ import annotations

import gc
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from recordflow.llm import (bpe, embeddings, jaccard, jobs, language, lines, mixing, quality, seekable, toxicity,
                            urls)
from recordflow.llm.columns import ROWS_AT_ONCE, add_columns, fold_of

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
WORDS = [a + b for a in ("lo", "mi", "ta", "ren", "so", "qua") for b in ("ka", "ner", "vu", "dil", "mon")]


def text_of(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, near-copied and odd documents, with a column named like an output."""
    rng = random.Random(5)
    rows = [(i, text_of(rng, rng.randint(1, 80)), f"src{i % 3}") for i in range(60)]
    base = rows[3][1] + " " + text_of(rng, 100)
    for i in range(60, 90):
        words = base.split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words), "src0"))
    rows += [(90, None, "src1"), (91, "", None), (92, " \n\t ", None), (93, "One", "src1"), (94, "ONE", "src1"),
             (95, text_of(rng, 30_000), "src2"), (None, "no id at all here", None), rows[5], rows[5], (96, "x" * 5000, "src2")]
    return spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, source string, score double")


def test_jaccard_groups_equal_brute_force(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").collect()
    sets = [set(jaccard.shingles(r.text).tolist()) for r in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(rows[i].doc_id for i in range(len(rows)) if root[i] == r) for r in set(root)}
    expected = sorted((r.doc_id, len(s), least[root[i]]) for i, (r, s) in enumerate(zip(rows, sets)))
    found = jaccard.similar_groups(docs)
    assert found.count() == docs.count()
    assert sorted(map(tuple, found.where("doc_id is not null").collect())) == expected


def test_jaccard_keeps_groups_in_small_tiles(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs).collect()}
    monkeypatch.setattr(jaccard, "TILE_SETS", 5)
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 1_000)
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(docs).collect()} == whole


def test_one_document_of_each_group_stays_without_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (text_of(rng, 100) for _ in range(4))
    rows = [(None, a), (None, a), (None, a + " one"), (None, a + " two"), (None, b), (None, b), (7, c), (None, c + " one"),
            (None, c), (9, c + " two"), (None, d), (8, None), (None, " ")]
    docs = spark.createDataFrame([(*r, "src") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    found = [(r.doc_id, (r.text or "")[:len(a) // 2]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted(
        [(i, t[:len(a) // 2]) for i, t in ((None, a), (None, b), (7, c), (None, d), (8, ""), (None, " "))], key=str)


def test_bpe_equals_the_public_encoder_and_decodes():
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    public = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, rng = bpe.BacktrackingBpe(ranks), random.Random(2)
    encode = bpe.UnitEncoder(own.encode)
    for _ in range(20_000):
        text = "".join(rng.choice(" \n\t  aábc'stre0²_\x1c\x85ß!.,漢😀") for _ in range(rng.randint(0, 16)))
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_workers_keep_no_encoder_after_a_task(spark, docs):
    def left(batches):
        for _ in batches:
            yield pa.record_batch({"n": [sum(type(x) is bpe.BacktrackingBpe for x in gc.get_objects())]})

    encoded = bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    assert encoded.agg(F.sum("n_tokens")).first()[0] > 0
    assert {r.n for r in spark.range(0, 64, 1, 8).mapInArrow(left, "n long").collect()} == {0}


def test_new_columns_leave_python_a_few_rows_at_a_time(spark):
    def compute(values):
        return [b"x" * 10_000] * len(values), [pa.total_allocated_bytes()] * len(values)

    found = add_columns(spark.range(0, 8_000, 1, 1), {"made": "binary", "held": "bigint"}, compute, "id")
    assert found.agg(F.count("made"), F.max("held") < 3 * ROWS_AT_ONCE * 10_000).first() == (8_000, True)


def test_new_words_of_a_text_are_encoded_in_one_call():
    with open(jobs.tokenizer_file("byte_bpe_50k.json")) as file:
        source = file.read()
    encode, public, calls = seekable._encoder(source, 500), Tokenizer.from_str(source), []
    single = encode._encode
    encode._encode = lambda text: calls.append(text) or single(text)
    rng = random.Random(4)
    for _ in range(300):
        text = " ".join("".join(rng.choice("abcdeéß漢ªʰ") for _ in range(rng.randint(1, 9))) + rng.choice(["", "", ",", "'s", "²"])
                        for _ in range(40))
        assert np.frombuffer(encode(text), "<u4").tolist() == public.encode(text, add_special_tokens=False).ids
    calls.clear()
    encode("one " + " ".join(a + b for a in WORDS for b in WORDS[:9]))
    assert len(calls) <= 1


def test_token_files_round_trip(spark, docs, tmp_path):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    files = seekable.write_tokens(docs, str(tmp_path / "tokens"), path, 2)
    found = seekable.read_tokens(spark, files, {"ids": "binary"}, lambda ids: (ids,)).collect()
    public = Tokenizer.from_file(path)
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    start = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == start and len(row.ids) == 4 * row.n_tokens
        start += row.n_tokens
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[-1] == 2
        assert any(public.encode(t or "", add_special_tokens=False).ids == ids[:-1]
                   for i, t in texts if i == row.doc_id)
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == docs.count()


def test_token_file_reads_one_frame_and_finds_damage(tmp_path):
    path, rng = str(tmp_path / "a.zst"), np.random.default_rng(1)
    contents = [rng.integers(0, 50_000, n, dtype=np.uint32).tobytes() for n in (10, 300_000, 0, 400_000, 7)]
    writer = seekable.TokenFileWriter(open(path, "wb"))
    for i, content in enumerate(contents):
        writer.add(i, content)
    writer.close()
    assert [seekable.TokenFile(path).ids(i) for i in range(5)] == contents
    with open(path, "rb") as file:
        raw = bytearray(file.read())
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw), read_across_frames=True).read()
    assert plain.startswith(b"".join(contents))
    raw[500_000] ^= 1
    with open(path, "wb") as file:
        file.write(raw)
    damaged = seekable.TokenFile(path)
    assert damaged.ids(4) == contents[4]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.ids(1)


def test_mix_meets_targets_and_repeats_at_most_twice(docs):
    rows = mixing.mix(docs, [5, 2, 1], block=16).collect()
    assert len(rows) == docs.count()
    again = mixing.mix(docs.repartition(3), [5, 2, 1], block=16).collect()
    assert sorted((r.order, r.taken) for r in rows) == sorted((r.order, r.taken) for r in again)
    taken, target, size = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    # The targets by repeated sharing, source by source.
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s)), [5, 2, 1, 5]))
    expected, left, open_ = {}, 1.5 * sum(size.values()), set(size)
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > 2 * size[s]}
        expected |= {s: 2 * size[s] if s in above else share[s] for s in (above or open_)}
        left, open_ = left - sum(2 * size[s] for s in above), open_ - above if above else set()
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 32 for s in size)


def test_mixed_texts_hold_the_words_taken(docs):
    mixed = mixing.mix(docs.where("doc_id < 90").dropDuplicates(["doc_id"]), [5, 2, 1], block=16)
    texts = mixing.take_texts(docs.where("doc_id < 90"), mixed)
    words = {r.doc_id: r.n for r in texts.groupBy("doc_id").agg(
        F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in mixed.where("taken > 0").collect()}


def test_near_vectors_count_links_like_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(size=64) * 0.1).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[0][1], 0) for i in range(40)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, [None] * 64, 1),
           (904, rows[0][1], None), (905, [], 1), (906, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    true = near.sum(axis=1) - 1
    links = np.array([found[r[0]].n_links for r in rows])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    assert all(found[200 + i].component_id == 0 and not found[200 + i].kept for i in range(40))
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)


def test_url_verdicts_equal_a_row_by_row_version(spark):
    # Made-up URLs; repeated, null and malformed ones included.
    bad = [f"http://www.Casino-win.example.net/en/{i}.html?utm_source=x" for i in range(50)]
    made = [*bad, *(f"https://a.example.{t}/{p}/{i}?q={i}" for t in ("org", "com", "net") for p in ("es", "fr", "de", "en")
                    for i in range(12)), None, "no host", "http://", "HTTP://Ä.ORG/x#y", bad[0]]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    listed = spark.createDataFrame([(u,) for u in [*bad, None, bad[0]]], "u string").select(
        urls.canonical(F.col("u")).alias("listed_url"))
    found = {r.page_id: r for r in urls.judge(pages, jobs.URL_RULES, listed).collect()}
    assert len(found) == len(made)
    for i, url in enumerate(made):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("#")[0].split("?")[0].split("/")[0]
        path = rest[len(host):].split("#")[0].split("?")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [r for r in URL_RULES if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])]
        best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
        verdict = best[0] if best else "block" if url in bad else "allow"
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (
            host, path, best and best[1] + best[2], verdict)


def test_url_rules_give_the_stated_verdicts(spark):
    assert sorted(jobs.URL_RULES) == sorted(URL_RULES)
    expected = {  # made-up URLs
        "https://www.casino-win.example.org/en/14": "block", "https://example.org/en/1": "block",
        "https://example.org/en/2": "allow", "https://a.example.org/es/7": "block", "https://other.org/en/1": "allow",
        "https://a.example.com/fr/3": "allow", "https://a.example.com/de/3": "block", "https://a.example.com/en/1": "allow"}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    listed = spark.createDataFrame([], "listed_url string")
    found = {r.page_id: r.verdict for r in urls.judge(pages, jobs.URL_RULES, listed).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_other_spellings_of_a_junk_page_are_blocked(spark, tmp_path):
    # Made-up pages.
    junk = "<html><script>a<b</script><p>Lo*** mika&amp;&amp;&amp; ta### <b>ren.%%%</b></p>"
    plain = "<p>Lo mika ta ren, 100% so. A *** line and " + "more words " * 20 + "</p>"
    rows = [("http://www.mi.example.net/en/7.html?utm_source=x", junk), ("https://mi.example.net/en/7/#top", plain),
            ("https://mi.example.net/en/7", None), ("https://mi.example.net/en/8", plain), (None, junk),
            ("https://free-bets.example.net/en/9", plain), ("https://mi.example.net/en/10", "")]
    spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    found = {r.page_id: r.verdict for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(rows))] == ["block", "block", "block", "allow", "allow", "block", "allow"]


def test_rule_counts_equal_a_plain_count(docs):
    labeller = lines.LineLabeller([], np.zeros(0, bool))
    for row in lines.apply_rules(docs, labeller).collect():
        words = (row.text or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = {}
        for w in windows:
            times[w] = times.get(w, 0) + 1
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert row.kept == (not row.base_failed)


def held_out_accuracy(found, labels, label: str) -> float:
    rows = found.join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def large_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_learned_scores_hold_on_held_out_documents(spark, large_root):
    labels = jobs.table(spark, large_root, "labels")
    assert held_out_accuracy(jobs.toxicity_scores(spark, large_root), labels, "toxic") > 0.93
    assert held_out_accuracy(jobs.quality_scores(spark, large_root), labels, "quality") > 0.97
    langs = jobs.table(spark, large_root, "documents").select("doc_id", "lang")
    found = jobs.document_languages(spark, large_root).join(langs, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality_is_learned_from_all_pairs(spark):
    # Made-up texts; bad ones are often, not always, in large letters.
    rng = random.Random(12)
    rows = []
    for i in range(400):
        good = i % 3 > 0
        text = text_of(rng, rng.randint(5, 60) + 20 * good)
        rows.append((i, text.upper() if rng.random() < (0.2 if good else 0.7) else text, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(table.drop("quality"), table.drop("text"), F.lit(True))
    parts = model.parts(np.array([quality.statistics(text) for _, text, _ in rows]))
    inside = np.zeros((len(rows), len(model.weights)))
    np.put_along_axis(inside, parts, 1, axis=1)
    good = np.array([q for *_, q in rows]) > 0
    total = inside @ model.weights
    wrong = 1 / (1 + np.exp(total[good][:, None] - total[~good]))
    slope = (wrong.mean(axis=0) @ inside[~good] / (~good).sum() - wrong.mean(axis=1) @ inside[good] / good.sum()
             + 1e-3 * model.weights)
    assert np.abs(slope).max() < 1e-4
    assert abs((total < model.threshold).sum() - (~good).sum()) <= 2


def test_many_and_rare_languages_are_told_apart(spark):
    # Made-up languages, each with its own letters.
    rng = random.Random(8)
    def words(i: int) -> str:
        return " ".join("".join(chr(0x4E00 + 8 * i + rng.randrange(4)) for _ in range(4)) for _ in range(60))
    rows = [(words(i), f"l{i:03}") for i in range(150) for _ in range(3)] + [(words(150), "l150") for _ in range(3_000)]
    docs = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "doc_id long, text string, lang string")
    filters = language.learn_languages(docs, F.lit(True), limit=100)
    assert [filters.predict(words(i))[0] for i in range(151)] == [f"l{i:03}" for i in range(151)]
    few = docs.where("lang in ('l003', 'l150')")
    assert language.learn_languages(few, F.lit(True), limit=100).predict(words(3))[0] == "l003"


def test_toxic_words_are_found_in_scripts_without_spaces(spark):
    # Made-up texts: one arbitrary harmless word stands for a toxic one.
    rng = random.Random(9)
    for letters, word in (("天地人山水火木金土日月星", "石头"), ("กขคงจชซญดตถท", "ส้มโอ"), ("あいうえおかきくけこ", "りんご")):
        def run(n: int) -> str:
            return "".join(rng.choice(letters) for _ in range(n))
        rows = [(i, run(20) + (word if i % 4 == 0 else "") + run(20), int(i % 4 == 0)) for i in range(240)]
        table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(2)
        model = toxicity.learn_toxicity(table.drop("toxic"), table.drop("text"), F.lit(True))
        assert all(model.score(run(15) + word + run(15)) > 0.5 > model.score(run(30)) for _ in range(20))


def test_line_labels_separate_good_and_bad_documents(spark, large_root):
    docs, labels = jobs.table(spark, large_root, "documents"), jobs.table(spark, large_root, "labels")
    learned = lines.learn_lines(docs, labels, fold_of("doc_id", 5) != 0)
    found = lines.apply_rules(docs, learned).join(labels, "doc_id").where((fold_of("doc_id", 5) == 0) & ~F.col("base_failed"))
    kept = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5


def test_odd_and_empty_tables_have_defined_results(spark, docs):
    labels = spark.createDataFrame([(1, 0, 1), (2, 1, 0), (None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int")
    langs = docs.withColumn("lang", F.when(F.col("doc_id") < 50, "xx"))
    for rows in (langs, langs.limit(0)):
        n = rows.count()
        scored = [toxicity.score_toxicity(rows, toxicity.learn_toxicity(rows, labels, F.lit(True))),
                  quality.score_quality(rows, quality.learn_quality(rows, labels, F.lit(True))),
                  language.identify(rows, language.learn_languages(rows, F.lit(True)))]
        for found in scored:
            assert found.count() == n and found.where("score is null or score < 0 or score > 1").count() == 0
        assert jaccard.similar_groups(rows).count() == n
        assert mixing.mix(rows, [5, 2, 1]).count() == n
        assert bpe.encode_documents(rows, jobs.tokenizer_file("byte_bpe_50k.tiktoken")).count() == n
    unknown = scored[2]
    assert language.LanguageFilters({}).predict("abc") == (language.UNKNOWN, 0.0)
    assert "lang_pred" in unknown.columns


def test_empty_tables_of_tokens_and_vectors(spark, docs, tmp_path):
    files = seekable.write_tokens(docs.limit(0), str(tmp_path), jobs.tokenizer_file("byte_bpe_50k.json"), 2)
    assert seekable.read_tokens(spark, files, {"crc": "bigint"}, seekable.crc32_of).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_vectors(none).count() == 0
    assert seekable.crc32_of(b"abc") == (zlib.crc32(b"abc"),)


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd_root):
    docs = jobs.table(spark, odd_root, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_root)
        assert kept.dtypes == docs.dtypes and kept.count() > 0
    assert corpus_pipeline.run(spark, odd_root).count() > 0
