import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, split_words
from tickframe.errors import OccupiedOutputError
from tickframe.llm.corpus import DOCUMENT_SCHEMA
from tickframe.llm.exact_dedup import exact_duplicates
from tickframe.llm.mixing import plan_mixture
from tickframe.llm.personal_data import find_personal_data
from tickframe.llm.quality import score_quality
from tickframe.llm.suffix_dedup import remove_repeated_passages
from tickframe.llm.token_counts import length_histogram
from tickframe.llm.tokens import Encoder
from tickframe.sources.folders import list_names, get_shared_folder
from tickframe.sources.tables import small_table


def run_pipeline_on_rows(spark, folder, data) -> dict:
    """Run the pipeline on (id, text, source) rows and return each stage's persisted output."""
    rows = [(doc_id, text, None, source, None) for doc_id, text, source in data]
    docs = small_table(spark, DOCUMENT_SCHEMA, rows)
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    scratch_before = list_names(spark, get_shared_folder(spark))
    corpus_pipeline.run(spark, str(folder), f"{folder}/stages")
    assert list_names(spark, get_shared_folder(spark)) == scratch_before
    stages = {
        name: spark.read.parquet(f"{folder}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        stage_df.dtypes == docs.dtypes for stage_df in list(stages.values())[:-1]
    )
    return {name: stage_df.collect() for name, stage_df in stages.items()}


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    clean = [
        (i, generate_text(i, 200), ["a", "a", "b", None][i % 4]) for i in range(40)
    ]
    clean += [(None, generate_text(40, 200), "a"), (41, generate_text(41, 30_000), "a")]
    # Synthetic low-quality documents.
    low_quality = [(50, None, "a"), (51, "", "a"), (52, "buy now " * 50, "b")]
    low_quality += [(53, generate_text(53, 80).replace(" ", "$$$ "), "b")]
    duplicates = [
        clean[0],
        (60, generate_text(1, 200).capitalize(), "b"),
        (61, generate_text(2, 200) + " End.", "b"),
    ]
    stages = run_pipeline_on_rows(spark, tmp_path, clean + low_quality + duplicates)

    def get_sorted_ids(rows) -> list:
        return sorted((row[0] for row in rows), key=str)

    assert get_sorted_ids(stages["quality_rules"]) == get_sorted_ids(clean + duplicates)
    assert get_sorted_ids(stages["exact_dedup"]) == get_sorted_ids(
        clean[2:] + duplicates
    )
    assert get_sorted_ids(stages["near_dedup"]) == get_sorted_ids(
        clean[2:] + duplicates[:2]
    )

    def count_words(stage: str, *sources) -> int:
        return sum(
            len(split_words(row.text)) for row in stages[stage] if row.source in sources
        )

    assert count_words("mixing", "a", "b", None) == count_words(
        "near_dedup", "a", "b", None
    )
    assert count_words("mixing", "b", None) == 3 * count_words("near_dedup", "b", None)
    encoder = Encoder(spark)
    total_tokens = sum(len(encoder.encode(row.text)) + 1 for row in stages["mixing"])
    assert sum(segment.length for segment in stages["packing"]) == total_tokens
    assert (
        max(segment.sequence_id for segment in stages["packing"])
        == (total_tokens - 1) // 1024
    )


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert not any(run_pipeline_on_rows(spark, tmp_path, []).values())


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_filter_stages(*conditions: str, resume: bool):
        stages = [
            (
                f"stage_{index}",
                lambda spark, docs, _, condition=condition: docs.filter(condition),
            )
            for index, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages", resume)

    spark.range(0, 4, 1, 1).toDF("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    failing_condition = "if(doc_id < 3, true, raise_error('stopped'))"
    with pytest.raises(PySparkException, match="stopped"):
        run_filter_stages("doc_id > 0", failing_condition, resume=False)
    with pytest.raises(OccupiedOutputError, match="stage_0"):
        run_filter_stages("doc_id > 0", "doc_id < 3", resume=False)
    assert sorted(
        row.doc_id
        for row in run_filter_stages(
            failing_condition, "doc_id < 3", resume=True
        ).collect()
    ) == [1, 2]


@pytest.mark.parametrize(
    "report",
    [
        exact_duplicates,
        length_histogram,
        score_quality,
        remove_repeated_passages,
        find_personal_data,
        lambda docs: plan_mixture(docs, {}),
    ],
)
def test_report_is_empty_for_empty_input(spark, report):
    assert report(documents(spark, [])).collect() == []
