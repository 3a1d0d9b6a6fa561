from itertools import accumulate

import corpus_pipeline
from reelrank.llm.tables import read_table
from reelrank.llm.token_files import read_token_files
from reelrank.sources.workspace import materialize_large
from tests.llm import brute_force
from tests.llm.support import create_test_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rows = [tuple(row) for row in read_table(spark, sample_dir, "documents").collect()]
    rows += [rows[0], (None, *rows[1][1:]), (-1, None, None, None, None)]
    rows += [(-2, "", "en", "s", 0), (-3, "4 2", "en", "s", 3)]
    docs_df, stage_outputs = create_test_df(spark, rows, DOCUMENTS_SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize_large(
            stage(spark, docs_df, sample_dir)
        )
        assert docs_df.dtypes == input_dtypes
        assert {row[:5] for row in docs_df.collect()} <= set(rows)
        stage_outputs.append(
            {
                row.doc_id: row.text
                for row in docs_df.filter("doc_id IS NOT NULL").collect()
            }
        )
    language_filtered, deduplicated, decontaminated, mixed = stage_outputs

    assert min(language_filtered) == 0 and len(language_filtered) > 0.98 * len(rows)
    assert set(deduplicated) == {
        component_id
        for _, component_id in brute_force.find_near_duplicate_groups(
            language_filtered
        ).values()
    }
    contamination_results = brute_force.detect_contamination(
        deduplicated, read_table(spark, sample_dir, "benchmark").collect()
    )
    assert (
        set(decontaminated)
        == {
            doc_id for doc_id, result in contamination_results.items() if not result[-1]
        }
        < set(deduplicated)
    )
    assert set(mixed) < set(decontaminated)
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.encode(spark, docs_df, sample_dir).collect()
    ) == sorted(mixed)


def test_run_writes_token_files_with_contiguous_offsets(spark, sample_dir, tmp_path):
    rows = sorted(corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect())
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == len(rows) > 0


def test_every_stage_handles_empty_table(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_test_df(spark, [], DOCUMENTS_SCHEMA), sample_dir
            ).collect()
            == []
        )
