"""Stages of the corpus pipeline on small made-up tables."""

from collections import Counter

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long"


def numbered(n, **changed):
    return " ".join(changed.get(f"w{i}", f"w{i}") for i in range(n))


def test_near_duplicates_share_runs_of_five_words(spark):
    # One word of 44 changed leaves 0.82 of the runs of four words and 0.78 of those of five; of 100 words, 0.90 of those of five.
    texts = [numbered(44), numbered(44, w20="other"), "long " + numbered(100), "long " + numbered(100, w50="other")]
    docs = spark.createDataFrame([(i, text, "s", len(text)) for i, text in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 1, 2]


def test_near_duplicates_are_dropped_by_row(spark):
    near, exact, other = numbered(100, w50="other"), "long " + numbered(70), "text of its own"
    rows = [(9, numbered(100)), (5, near), (9, other), (7, exact), (7, exact), (None, exact), (None, "no id"), (None, "no id"), (8, None), (8, "")]
    docs = spark.createDataFrame([(i, text, "s", 0) for i, text in rows], SCHEMA)
    found = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(5, near), (9, other), (7, exact), (None, "no id"), (8, None), (8, "")], key=str)


def test_toxic_documents_go_and_clean_ones_stay(spark, scratch):
    # Invented insults stand for toxic words.
    rng = np.random.default_rng(1)
    text = lambda i: " ".join(rng.choice([f"word{n}" for n in range(50)], 40)) + " grumblefool snarkwit" * (i % 4 == 0)
    rows = [(i, text(i), "s", "taken", 0) for i in range(600)] + [(600, None, "s", None, 0), (601, "", "s", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, toxic_score string, near_row long")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/some/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/some")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(602) if i % 4 or i >= 600}
    # Labels that mark nothing as toxic teach nothing.
    for name, few in (("none", labels.limit(0)), ("clean", labels.where("toxic = 0").limit(1))):
        few.write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{name}").count() == len(rows)
    near = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert near.columns == docs.columns and near.count() == len(rows)


def test_secrets_are_masked_and_documents_kept(spark):
    # A credential made up for the test.
    docs = spark.createDataFrame([(1, "password: hunter2hunter2 end", "s", 28), (2, "clean", "s", 5), (3, None, "s", None)],
                                 "doc_id long, text string, source string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert "hunter2" not in found[1].text and found[1].text.endswith(" end") and found[1].n_chars == len(found[1].text)
    assert found[2].text == "clean" and found[3].text is None


def test_mix_and_pack_take_clashing_names(spark):
    rows = [(i, f"text {i} " * (i + 1), f"s{i % 2}", 1, 2, 3) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_row long, Mix_Text long, mix_copies long")
    mixed = corpus_pipeline.mix(spark, docs, "")
    taken = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and set(taken.values()) <= {1, 2} and {(r.mix_row, r.Mix_Text) for r in mixed.collect()} == {(1, 2)}
    from postlens.llm.packing import pack_pieces
    packed = pack_pieces(spark.createDataFrame([(i, 100 + i, "x") for i in range(30)], "doc_id long, length long, shuffled string"))
    assert {r.shuffled for r in packed.collect()} == {"x"} and packed.count() == 30


def test_whole_run(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice([f"w{n}" for n in range(500)], 60)), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, rows[5][1], "en", "s0", 0) for i in range(10)] + [(200, None, None, None, None), (201, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces}.isdisjoint(range(100, 110)) and {r.doc_id for r in pieces} <= {r[0] for r in rows}
    fill = Counter()
    for r in pieces:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 1024
    # Pieces of a sequence follow each other without gaps.
    for sequence in fill:
        own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
