"""Test the corpus jobs on sample, edge-case and empty tables."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import jobs, jobs_sql
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.texts import library_ids

ROW_WISE_JOBS = [
    jobs.line_quality,
    jobs.toxicity_scores,
    jobs.languages,
    jobs.license_scan,
    jobs.token_export,
    jobs.quality_scores,
    jobs.token_round_trip,
]


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.line_quality, jobs_sql.TEXT_METRICS_SQL),
        (jobs.license_scan, jobs_sql.BASE_LICENSE_PHRASES_SQL),
        (jobs.nearest_vectors, jobs_sql.NEAREST_VECTORS_SQL),
    ],
    ids=["line_quality", "license_scan", "nearest_vectors"],
)
def test_results_match_reference_sql(spark, sample, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, table(sample, name))
        expected = connection.sql(sql).to_arrow_table()

    assert_tables_equal(job(spark, sample).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "source", "truth", "predicted", "fold", "least_accuracy"),
    [
        (jobs.quality_scores, "labels", "quality", "predicted", (0, 5), 0.98),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", (1, 3), 0.92),
        (jobs.languages, "documents", "lang", "lang_pred", (2, 4), 0.95),
    ],
)
def test_models_are_accurate_on_held_out_rows_without_label_leakage(
    spark, sample, tmp_path, job, source, truth, predicted, fold, least_accuracy
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]

    tables = {name: table(sample, name) for name in ("documents", "labels")}
    labels = dict(
        zip(tables[source]["doc_id"].to_pylist(), tables[source][truth].to_pylist())
    )
    masked_labels = [
        min(labels.values()) if is_held_out(doc_id) else label
        for doc_id, label in labels.items()
    ]
    tables[source] = (
        tables[source].drop_columns(truth).append_column(truth, pa.array(masked_labels))
    )
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")

    result = job(spark, sample).toArrow()

    assert_tables_equal(job(spark, str(tmp_path)), result)
    assert result["held_out"].to_pylist() == list(
        map(is_held_out, result["doc_id"].to_pylist())
    )
    eval_rows = [
        row for row in result.to_pylist() if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        sum(row[predicted] == labels[row["doc_id"]] for row in eval_rows)
        >= least_accuracy * len(eval_rows)
        > 0
    )


def test_checksums_match_library_token_ids(spark, sample):
    def compute_crc32(ids):
        return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))

    def compute_sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {
        row["doc_id"]: row["text"]
        for row in table(sample, "documents").sort_by("doc_id").to_pylist()
    }
    encoded = {doc_id: library_ids(text) for doc_id, text in texts.items()}

    assert collect_sorted_rows(
        jobs.token_round_trip(spark, sample),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            doc_id,
            len(ids),
            compute_sha256(",".join(map(str, ids))),
            compute_sha256(texts[doc_id]),
        )
        for doc_id, ids in encoded.items()
    ]
    assert collect_sorted_rows(
        jobs.token_export(spark, sample), "doc_id", "ids_crc32"
    ) == [(doc_id, compute_crc32([*ids, 2])) for doc_id, ids in encoded.items()]
    pieces = collect_sorted_rows(
        jobs.packed_pieces(spark, sample), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in pieces) == sum(
        len(ids) + 1 for ids in encoded.values()
    )
    for doc_id, start, length, checksum in pieces:
        assert checksum == compute_crc32([*encoded[doc_id], 2][start : start + length])


@pytest.mark.parametrize("job", ROW_WISE_JOBS)
def test_row_wise_jobs_return_one_result_per_edge_case_row(spark, odd_corpus, job):
    result = job(spark, odd_corpus).toArrow()

    assert_tables_equal(
        result.select(["doc_id"]), table(odd_corpus, "documents").select(["doc_id"])
    )
    assert len(set(result.column_names)) == result.num_columns
    if "score" in result.column_names:
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_packing_deduplication_and_vector_search_handle_edge_case_rows(
    spark, odd_corpus
):
    ids = table(odd_corpus, "documents").select(["doc_id"])
    clusters = collect_sorted_rows(jobs.duplicate_classes(spark, odd_corpus))
    neighbours = collect_sorted_rows(jobs.nearest_vectors(spark, odd_corpus))

    assert_tables_equal(
        jobs.packed_pieces(spark, odd_corpus).where("piece = 0").select("doc_id"), ids
    )
    assert [doc_id for doc_id, _ in clusters] == sorted(
        set(ids["doc_id"].drop_null().to_pylist())
    )
    assert [
        (doc_id, cluster_id) for doc_id, cluster_id in clusters if doc_id != cluster_id
    ] == [(41, 40), (42, 40), (43, 40), (52, 0)]
    assert [row[:2] for row in neighbours] == [
        (query, rank) for query in (0, 100, 200, 300) for rank in range(1, 8)
    ]


@pytest.mark.parametrize(
    "job",
    [*ROW_WISE_JOBS, jobs.packed_pieces, jobs.duplicate_classes, jobs.nearest_vectors],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_license_scan_uses_single_file_scan_and_no_python_udfs(spark, sample):
    plan = get_executed_plan(jobs.license_scan(spark, sample))

    assert plan.count("FileScan") == 1
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize(
    "job", [jobs.line_quality, jobs.toxicity_scores, jobs.quality_scores]
)
def test_scoring_prunes_columns_and_uses_single_python_udf_pass(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))

    assert plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize("names", [["documents"], ["documents", "labels"]])
def test_line_quality_filters_documents_correctly_with_or_without_labels(
    spark, sample, tmp_path, names
):
    for name in names:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")

    result = jobs.line_quality(spark, str(tmp_path)).where("NOT base_failed").toArrow()

    labelled_result = result.join(
        table(sample, "labels"), "doc_id", join_type="inner"
    ).to_pydict()
    assert labelled_result["kept"] == [
        quality == 1 for quality in labelled_result["quality"]
    ]
