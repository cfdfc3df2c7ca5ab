"""Document operators against plain versions, over made-up odd rows and a small table."""

import hashlib
import zlib

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpusrank.llm import decontamination, jobs, language_id, language_model_scores, near_duplicates, packing, quality_model, quality_rules, repeated_passages

OPERATORS = {
    "near duplicates": lambda d: near_duplicates.near_duplicate_groups(d),
    "repeats": lambda d: repeated_passages.cut_repeats(d),
    "packing": lambda d: packing.pack_documents(d, jobs.tokenizer_file()),
    "rules": lambda d: quality_rules.judge_quality(d, quality_rules.language_references(d)),
    "languages": lambda d: language_id.identify_languages(d, language_id.fit(d)),
    "likelihood": lambda d: language_model_scores.score_texts(d, F.col("doc_id") % 2 == 0),
}


@pytest.fixture(scope="module")
def docs(spark):
    return plain.odd_documents(spark).persist()


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(plain.ODD_TEXTS))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name](docs.where("doc_id < 0")).count() == 0


def test_leaks_with_short_and_shared_items(spark, docs, texts):
    items = [(1, "ONE two three four five six seven eight nine ten"), (2, "the the the"), (3, None), (4, "word"), (5, "w1 w2, w3"),
             (6, "two three four five six seven eight nine ten eleven"), (7, "")]
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("doc_id", "n_words", decontamination.hit_words(F.col("hits")), "items").collect()
    assert {r[0]: (r[1], r[2], set(r[3])) for r in rows} == {d: plain.leaks(t, items) for d, t in texts}
    cleaned = {r.doc_id: r.text for r in decontamination.remove_hits(docs, found).collect()}
    assert cleaned[10] == "" and cleaned[5] == plain.ODD_TEXTS[5] and cleaned[0] is None


def test_leaks_in_several_passes(spark, docs, texts, monkeypatch):
    items = [(i, " ".join(f"w{(i + k) % 97}" for k in range(12))) for i in range(20)]
    monkeypatch.setattr(decontamination, "WINDOWS_PER_BROADCAST", 7)
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("doc_id", decontamination.hit_words(F.col("hits")), "items").collect()
    assert {r[0]: (r[1], set(r[2])) for r in rows} == {d: plain.leaks(t, items)[1:] for d, t in texts}


def test_quality_counts(docs, texts):
    rows = quality_rules.judge_quality(docs, quality_rules.language_references(docs)).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == {d: plain.quality_counts(t) for d, t in texts}


def test_near_duplicates(spark, docs, texts):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints, groups = plain.near_duplicates(texts)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {d: (prints[d], groups[d]) for d in prints}


def test_links_across_cut_tiles(spark, monkeypatch):
    random = np.random.default_rng(1)
    centres = random.integers(0, 2**63, 12)
    flips = np.array([[1 << int(b) for b in random.choice(63, 2, replace=False)] for _ in range(400)])
    prints = sorted({int(centres[i % 12] ^ a ^ (b if i % 3 else 0)) for i, (a, b) in enumerate(flips)})
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    links = near_duplicates.fingerprint_links(spark.createDataFrame(list(enumerate(prints)), "id long, fp long"), 2)
    found = {r.id: r.component for r in near_duplicates.connected_components(links).collect()}
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 2]
    assert {i: found.get(i, i) for i in range(len(prints))} == plain.components(pairs, range(len(prints)))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in near_duplicates.connected_components(links).collect()} == {(i, 0) for i in range(1, 60)}


@pytest.mark.parametrize("block_bytes, crowded_runs", [(4 << 20, 1 << 13), (3000, 1 << 13), (4 << 20, 1), (3000, 2)])
def test_repeated_passages(spark, block_bytes, crowded_runs, monkeypatch):
    passage = "a passage of more than fifty bytes that several of these made-up documents share. "
    texts = [*plain.ODD_TEXTS, passage + "first", "ü" + passage, passage[7:] + passage, "ab" * 200, "b" + "ab" * 90, passage * 3]
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_passages, "CROWDED_RUNS", crowded_runs)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = repeated_passages.cut_repeats(docs).collect()
    found = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert found == plain.without_earlier_repeats(enumerate(texts))


def test_equal_windows_of_more_than_two_mebibytes():
    letters = np.random.default_rng(3).integers(97, 101, (1 << 21) + 1000, np.uint8)
    letters[-500:] = letters[:500]
    classes, _ = repeated_passages.equal_windows([letters.tobytes()], 50)
    # Random windows of 50 letters are all different, but for the 451 that were copied.
    assert len(np.unique(classes)) == len(classes) - 451 and (classes[:451] == classes[-451:]).all()


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    pieces = packing.pack_documents(docs, jobs.tokenizer_file(), sequence_tokens=64, shard_documents=4).collect()
    for d, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        own = sorted((p for p in pieces if p.doc_id == d), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) == 64 and sum(n < 64 for n in sequences.values()) <= 3


def test_related_documents_share_sequences():
    random = np.random.default_rng(2)
    docs = [random.integers(100 * (i % 4), 100 * (i % 4) + 100, 50) for i in range(40)]
    together = {}
    for doc, _, _, sequence, _ in packing.fill_sequences(docs, 200):
        together.setdefault(sequence, []).append(doc % 4)
    assert np.mean([max(map(t.count, t)) / len(t) for t in together.values()]) > 0.8


def test_related_documents_meet_among_many_shards(spark):
    random = np.random.default_rng(4)
    topics = [["".join(map(chr, random.integers(97, 123, 6))) for _ in range(30)] for _ in range(40)]
    rows = [(i, " ".join(random.choice(topics[i % 40], 60))) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(docs, jobs.tokenizer_file(), sequence_tokens=1024, shard_documents=32).collect()
    together = {}
    for p in pieces:
        together.setdefault(p.sequence_id, []).append(p.doc_id % 40)
    assert np.mean([max(map(t.count, t)) / len(t) for t in together.values()]) > 0.6


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(docs):
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, language_id.fit(docs)).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[4] != "und"


def test_quality_verdicts(spark):
    usual = {"en": "the mill of the town and its old wheel stand by the river ", "fr": "le moulin de la ville est près de la rivière où "}
    rows = [(" ".join(usual[k] + f"{i} {j}" for j in range(12)), k) for i, k in enumerate(["en", "fr"] * 5)]
    rows += [(" ".join(f"#{i * 7919 % 1009}$ %%|{i}" for i in range(60)), None), *((t, ["en", "fr", None][i % 3]) for i, t in enumerate(plain.ODD_TEXTS))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    found = quality_rules.judge_quality(docs, quality_rules.language_references(docs)).orderBy("doc_id").collect()
    verdicts = set()
    for row, (text, _), distance in zip(found, rows, plain.divergences(rows), strict=True):
        n_words, *_, repeated = plain.quality_counts(text)
        failed = n_words < 10 or 100 * repeated > 20 * n_words
        assert abs(row.divergence - distance) < 1e-6
        assert (row.base_failed, row.kept) == (failed, not failed and (n_words < 50 or distance <= 0.25))
        verdicts.add((row.base_failed, row.kept))
    assert verdicts == {(True, False), (False, True), (False, False)}


def test_quality_on_held_out_labels(spark, data_dir):
    found = jobs.document_quality(spark, f"{data_dir}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    assert found.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_quality_without_labels(docs):
    model = quality_model.fit(docs, docs.withColumn("quality", F.lit(None).cast("int")))
    assert all(0 <= r[0] <= 1 for r in docs.select(model.score(F.col("text"))).collect())


def test_likelihood_beats_word_frequencies_on_held_out_documents(spark, data_dir):
    sums = jobs.document_likelihoods(spark, f"{data_dir}/sf0.01").where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert sums[0] < sums[1] < 0


def test_word_counts_behind_the_likelihood(docs, texts):
    rows = language_model_scores.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2).collect()
    words = lambda t: [*(t or "").translate(plain.LOWER).encode().split(), b"\n"]
    known = {w for d, t in texts if zlib.crc32(str(d).encode()) % 7 != 2 for w in words(t)}
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in rows} == {d: (len(words(t)), sum(w in known for w in words(t))) for d, t in texts}


def test_unlabelled_documents_stay_in_the_pipeline(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.collect()} == {*range(3, len(plain.ODD_TEXTS))}


def test_predicted_languages_fill_gaps(spark):
    words = {"en": "the and of this that with from ", "de": "und der nicht eine auch wird für ", "fr": "les des une dans pour avec être "}
    rows = [(i, words[k] * (3 + i % 5), k if i % 4 else None, i) for i, k in enumerate(["en", "de", "fr"] * 20)] + [(99, "123 !", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _id int")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: ["en", "de", "fr"][i % 3] for i in range(60)}


def test_a_long_text_is_scored_in_parts(docs):
    model = language_id.fit_pieces(["the and of this that with", "und der nicht eine auch wird"], ["en", "de"])
    texts = pa.array(["the and of this that with from " * 60_000, None, "und der nicht " * 3, "", "the and of this that with from " * 30])
    found = model.predict_batch(texts).to_pylist()
    assert [f["lang"] for f in found] == ["en", "und", "de", "und", "en"]
    assert abs(found[0]["score"] - found[4]["score"]) < 0.05 and found[1]["score"] == 0


def test_pipeline_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns and docs.count() > 0
    assert docs.where("n_chars <> length(text)").count() == 0
    leaks = decontamination.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert leaks.where(F.size("hits") > 0).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()
