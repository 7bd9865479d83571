"""Every stage of the corpus pipeline on odd rows, and all stages in a row. All texts and identifiers are made up for the tests."""

from collections import Counter
from random import Random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, slot string, severity string, text_hash string, document string, id string"
TOPICS = "river stone garden winter market letter window silver bridge morning forest candle harbour summer village music".split()


def prose(seed: int, words: int = 60) -> str:
    pick = Random(seed)
    return " ".join(pick.choice(TOPICS) + pick.choice("abcdefgh") for _ in range(words))


def as_row(doc_id, text, source="web"):
    return doc_id, text, "en", source, len(text or ""), "r", "s", "v", "h", "d", "i"


@pytest.fixture(scope="module")
def tables(spark, scratch):
    insult = "you worthless grumblefink and snotwaffle "
    docs = [as_row(i, prose(i) + (" " + insult * 3 if i % 4 == 0 else ""), "forum" if i % 3 else "web") for i in range(120)]
    folder = f"{scratch}/corpus_tables"
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(80)] + [(None, None, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [(1, None), (2, ""), (None, prose(201)), (None, prose(202)), (3, prose(203)), (3, prose(203)), (3, prose(204)), (4, prose(205, 30_000))]
    rows = [as_row(i, t, None if i == 2 else "web") for i, t in texts] + [(None,) * 11]
    return spark.createDataFrame(rows, COLUMNS)


def kept(df):
    return Counter(map(tuple, df.collect()))


def test_toxicity_drops_insults_only(spark, tables, odd_docs):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, tables).collect()} == {i for i in range(120) if i % 4}
    assert kept(corpus_pipeline.drop_toxic(spark, odd_docs, tables)) == kept(odd_docs)


def test_near_duplicates_leave_one_row_of_each_text(spark, tables, odd_docs):
    left = kept(corpus_pipeline.drop_near_duplicates(spark, odd_docs, tables))
    assert set(left.values()) == {1} and not left - kept(odd_docs)
    assert {row[1] for row in left if row[1]} == {row[1] for row in kept(odd_docs) if row[1]}
    assert len([row for row in left if not row[1]]) == 1


def test_personal_data_is_hidden_and_all_rows_stay(spark, tables, odd_docs):
    docs = odd_docs.union(spark.createDataFrame([as_row(9, "write to ann@example.org now")], COLUMNS))
    found = kept(corpus_pipeline.hide_personal_data(spark, docs, tables))
    assert found.total() == docs.count()
    assert [row[4:] for row in found if row[0] == 9] == [(len("write to <EMAIL> now"), "r", "s", "v", "h", "d", "i")]
    assert {row[1] for row in found if row[0] != 9} == {row[1] for row in kept(odd_docs)}


def test_mixing_keeps_all_rows_and_spreads_small_sources(spark, tables, odd_docs):
    assert kept(corpus_pipeline.mix(spark, odd_docs, tables)) == kept(odd_docs)
    docs = spark.createDataFrame([as_row(i, "t", "small" if i % 10 == 0 else "large") for i in range(2_000)], COLUMNS)
    order = [r.source for r in corpus_pipeline.mix(spark, docs, tables).collect()]
    assert len(order) == 2_000 and abs(order[:400].count("small") - 100) <= 16


def test_stages_accept_an_empty_table(spark, tables, odd_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs.limit(0), tables).count() == 0


def test_all_stages_place_every_clean_document(spark, tables):
    placed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in placed} == {i for i in range(120) if i % 4}
    assert all(r.text == prose(r.doc_id) for r in placed)


def test_packing_places_every_word_of_odd_rows(spark, tables, odd_docs):
    placed = corpus_pipeline.pack(spark, odd_docs, tables).collect()
    assert sum(r.length for r in placed) == sum(len((r.text or "").split()) for r in odd_docs.collect())
    assert Counter(r.doc_id for r in placed if r.sequence_id is None) == Counter([1, 2, None])


def test_packed_sequences_follow_the_mix_however_files_are_read(spark, tables):
    docs = spark.createDataFrame([as_row(i, prose(i, 400), "small" if i < 1_000 else "large") for i in range(10_000)], COLUMNS)
    placed = corpus_pipeline.pack(spark, docs.orderBy("doc_id"), tables).orderBy("sequence_id", "offset").collect()
    assert len(placed) == 10_000
    for end in (1_000, 2_000, 3_000):
        assert abs(sum(r.doc_id < 1_000 for r in placed[:end]) / end - 0.25) < 0.04
