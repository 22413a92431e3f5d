"""End-to-end pipeline tests on a corpus with synthetic low-quality text, duplicates, contamination and secrets."""

from collections import Counter

import pytest

import corpus_pipeline
from holdfast.llm.corpus import stored
from holdfast.sources.storage import path_exists
from tests.llm.support import (
    COLLIDING_COLUMNS,
    documents,
    replace_random_words,
    generate_prose,
    read_sample_rows,
)
from tests.support import table, values


@pytest.fixture(scope="module")
def planted(corpus_folder):
    """Return clean sample documents (IDs from 0) and injected test cases (IDs from 100)."""
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_rows(
            corpus_folder, "labels", "doc_id", "quality"
        )
        if quality
    }
    texts = [
        text
        for doc_id, text in read_sample_rows(
            corpus_folder, "documents", "doc_id", "text"
        )
        if doc_id in high_quality_ids
    ]
    # Reversing the words keeps a text realistic but stops it from matching its duplicates or the benchmark.
    unique_texts = [
        " ".join(text.split()[::-2])
        for text in texts
        if len(text) > 3_000 and not set(text) & set("0123456789")
    ]
    benchmark_text = max(
        (text for (text,) in read_sample_rows(corpus_folder, "benchmark", "text")),
        key=len,
    )
    injected_rows = [
        (100, "%%% ".join(unique_texts[10].split()), "a"),
        (101, unique_texts[0], "b"),
        (102, replace_random_words(unique_texts[1], 0, 2), "b"),
        (103, f"{unique_texts[11][:1_500]} {benchmark_text}", "a"),
        (104, f"{unique_texts[12]} password=q7Lm2Vx9Rt4k", None),
        (105, generate_prose(1, 40_000), "a"),
    ]
    clean_rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in enumerate(unique_texts[:10])
    ]
    return [
        *clean_rows,
        *injected_rows,
        clean_rows[2],
        (None, unique_texts[13], None),
        (-1, None, None),
        (-2, "", "a"),
    ]


def test_each_stage_changes_only_targeted_rows(spark, corpus_folder, planted):
    docs, stage_outputs = documents(planted), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus_folder))
        rows = docs.collect()
        assert docs.columns == documents([]).columns and {row[3:] for row in rows} == {
            COLLIDING_COLUMNS
        }
        stage_outputs[name] = Counter(row[:3] for row in rows if row.text)

    def get_sorted_ids(row_counts):
        return sorted(doc_id for doc_id, *_ in row_counts.elements())

    assert get_sorted_ids(
        Counter(row for row in planted if row[1]) - stage_outputs["quality_classifier"]
    ) == [100]
    assert get_sorted_ids(
        stage_outputs["quality_classifier"] - stage_outputs["near_duplicates"]
    ) == [2, 101, 102]
    assert get_sorted_ids(
        stage_outputs["near_duplicates"] - stage_outputs["decontamination"]
    ) == [103]
    ((doc_id, text, _),) = (
        stage_outputs["secret_scan"] - stage_outputs["decontamination"]
    )
    assert doc_id == 104 and text.endswith(" password=[SECRET]")
    assert (
        stage_outputs["source_mix"].keys() <= stage_outputs["secret_scan"].keys()
        and max(stage_outputs["source_mix"].values()) == 2
    )


def test_every_stage_handles_null_and_empty_texts(spark, corpus_folder, planted):
    blank_rows = [(-1, None, None), (-2, "", "a"), (None, None, "a")]
    stages = dict(corpus_pipeline.STAGES)
    docs = documents([*blank_rows, planted[0]])

    def count_retained_blanks(stage_name):
        return Counter(
            row[:3]
            for row in stages[stage_name](spark, docs, corpus_folder).collect()
            if not row.text
        )

    assert count_retained_blanks("quality_classifier") in (
        Counter(),
        Counter(blank_rows),
    )
    for name in ("near_duplicates", "decontamination", "secret_scan"):
        assert count_retained_blanks(name) == Counter(blank_rows)
    # The null source has no words and so no sampling target; the other source is upsampled 1.5x.
    mixed_counts = count_retained_blanks("source_mix")
    assert (
        mixed_counts.keys() == set(blank_rows[1:]) and max(mixed_counts.values()) <= 2
    )


def test_failed_run_resumes_from_checkpoint_and_retains_at_most_two_stage_outputs(
    spark, tmp_path, monkeypatch
):
    source_dir = f"{tmp_path}/source"
    work_dir = tmp_path / "work"
    calls = []
    intermediate_files = []
    for name in ("documents", "labels", "benchmark"):
        documents(enumerate("abcde")).write.parquet(f"{source_dir}/{name}.parquet")

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            assert len(list(work_dir.glob("*/v*"))) <= 1 or len(calls) > 4
            if calls == [0, 1, 2, 3]:
                raise OSError("made-up failure")
            filtered_df = stored(docs.filter(docs.doc_id != doc_id))
            intermediate_files.extend(filtered_df.inputFiles())
            return filtered_df

        return f"without_{doc_id}", stage

    def run_pipeline():
        return values(
            corpus_pipeline.run(spark, source_dir, str(work_dir)), "text", "text"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(4)]
    )
    with pytest.raises(OSError, match="made-up failure"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ["e"] and calls == [0, 1, 2, 3, 3]
    assert intermediate_files and not any(
        path_exists(spark, file) for file in intermediate_files
    )
    documents([(9, "f")]).write.parquet(
        f"{source_dir}/documents.parquet", mode="append"
    )
    assert run_pipeline() == ["e", "f"] and calls[5:] == [0, 1, 2, 3]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    table("doc_id long, quality int", []).write.parquet(f"{tmp_path}/labels.parquet")
    table("item_id long, text string", [(1, "an item")]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns == documents([]).columns
