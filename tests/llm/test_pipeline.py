import random

import corpus_pipeline
from renewlens.llm.frames import materialize_and_clean_shuffle
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, data_dir, rows, labels):
    make_documents_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    clean = {i: generate_text(rng, 150) for i in range(60)}
    # Synthetic low-quality text: words are separated by runs of symbols.
    low_quality = {
        i: generate_text(rng, 75).replace(" ", " ### ") for i in range(100, 140)
    }
    unknown_language = {200: None, 201: "", 202: "12 34", 203: "ωψχ φυτ"}
    duplicates = {300: clean[1], 301: clean[2].replace(" ", "", 3)}
    near_duplicates = {400: f"{clean[3]} and more", 401: clean[4].upper()}
    texts = clean | low_quality | unknown_language | duplicates | near_duplicates
    rows = [
        (i, text, "aa" if i < 200 else None, None, None) for i, text in texts.items()
    ]
    labels = [(i, int(i in clean), 0) for i in [*clean, *low_quality][::2]] + [
        (1, None, None)
    ]
    data_dir = write_corpus(spark, tmp_path, rows + rows[:1], labels)

    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_and_clean_shuffle(stage(spark, docs, data_dir))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == [
        0,
        *clean,
        *low_quality,
        *duplicates,
        *near_duplicates,
    ]
    assert ids_by_stage["exact_dedup"] == [*clean, *low_quality, *near_duplicates]
    assert ids_by_stage["near_dedup"] == [*clean, *low_quality]
    assert (
        ids_by_stage["domain_mixing"][:60] == list(clean)
        and len(ids_by_stage["domain_mixing"]) < 70
    )
    assert ids_by_stage["piece_encoding"] == ids_by_stage["domain_mixing"]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in docs.collect()
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
