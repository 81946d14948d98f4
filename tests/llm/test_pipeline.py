"""The whole pipeline on small made-up documents, and its stages on awkward ones."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logweave.llm import bpe, mixing, sharding

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, copy_no int, shard int"


def made_up_text(draw: random.Random, lang: str, words: int) -> str:
    """Invented prose from the syllables of an invented language."""
    syllables = {"aa": ["ka", "lo", "mi", "tes", "ru"], "bb": ["schu", "worg", "ent", "ufz", "ich"]}[lang]
    return " ".join("".join(draw.choice(syllables) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(2)
    rows = [(i, made_up_text(draw, lang, draw.randint(20, 90)), lang, f"s{i % 3}") for i, lang in enumerate(["aa", "bb"] * 60)]
    passage = made_up_text(draw, "aa", 60)
    rows += [(200, "first � " + made_up_text(draw, "aa", 70) + passage + " end", "aa", "s0"), (201, made_up_text(draw, "aa", 70) + passage + " � and its end", None, "s1"),
             (202, passage[5:-5], "aa", "s1")]
    rows += [(300, rows[0][1], "aa", "s2"), (301, rows[1][1] + " more", "bb", None), (3, "ka lo mi " + rows[3][1], "aa", "s0")]
    rows += [(400, None, "aa", "s0"), (401, "", "aa", "s0"), (402, "12 + 34", "bb", "s1")]
    return [(*r, len(r[1] or ""), 0.5, "kept", 7, 8) for r in rows]


def test_pipeline_keeps_clean_documents_and_stores_their_ids(spark, documents, tmp_path):
    spark.createDataFrame(documents, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stages = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stages[name] = docs.collect()
        assert name == "tokens" or docs.columns == before.columns

    ids = {name: [r.doc_id for r in rows] for name, rows in stages.items()}
    assert set(ids["language"]) == {r[0] for r in documents} - {400, 401, 402}
    assert {r.lang for r in stages["language"]} == {"aa", "bb"}
    assert sorted(ids["near_duplicates"]) == sorted(set(ids["language"]) - {300, 301})
    texts = {r.doc_id: r.text for r in stages["repeated_passages"]}
    assert sorted(ids["repeated_passages"]) == sorted(set(ids["near_duplicates"]) - {202})
    assert "�" in texts[200] and "� and its end" in texts[201] and len(texts[201]) < len(texts[200])
    assert all((r.score, r.lang_pred, r.copy_no, r.shard) == (0.5, "kept", 7, 8) for r in stages["mixture"])
    assert set(ids["mixture"]) <= set(texts) and sorted(ids["tokens"]) == sorted(ids["mixture"])
    tokenizer = Tokenizer.from_str(bpe.vocabulary_text())
    for r in stages["tokens"]:
        assert r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(r.ids)


def test_stages_take_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_new_columns_replace_those_of_equal_names(spark, documents):
    docs = spark.createDataFrame(documents, COLUMNS)
    mixed = mixing.mix(docs, mixing.repetition_rates(docs))
    assert sorted(mixed.columns) == sorted(docs.columns) and mixed.agg({"copy_no": "min"}).first()[0] == 1
    placed = sharding.interleave(docs, "doc_id", "source", shards=4)
    assert placed.columns.count("shard") == 1 and {r.shard for r in placed.select("shard").collect()} == {0, 1, 2, 3}
