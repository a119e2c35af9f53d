"""Tests for the corpus jobs on a data directory: digests, data leakage and the full pipeline."""

import hashlib
import zlib

import corpus_pipeline
from riskloom.cli import build_parser
from riskloom.llm import queries
from riskloom.llm.__main__ import JOBS
from riskloom.sources.workspace import Workspace
from tests.llm.texts import edited, make_text
from tests.support import collect_by_key


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_cli_help_lists_all_jobs():
    help_text = build_parser({job.__name__: job for job in JOBS}).format_help()
    assert len(JOBS) == 10 and all(job.__name__ in help_text for job in JOBS)


def test_digests_cover_only_base_spans(spark, documents, tmp_path):
    # The credentials and personal data are synthetic.
    text = f"{'a' * 24} secret=hunter22 xoxb-{'Z' * 10} 10.0.0.1 jo@mail.example to Mr Okafor"
    documents([text]).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "hex:0:24,assign:25:40"
    [row] = queries.document_secrets(spark, str(tmp_path)).collect()
    assert row == (
        0,
        1,
        0,
        1,
        sha256(base_spans),
        f"{base_spans},chat_token:41:56",
        sha256(text),
    )
    base_spans = "email:66:81,ip:57:65"
    [row] = queries.document_personal_data(spark, str(tmp_path)).collect()
    assert row == (0, 1, 1, 0, 0, sha256(base_spans), f"{base_spans},name:88:94")


def test_toxicity_scores_ignore_held_out_labels_languages_and_sources(
    spark, tiny_dir, tmp_path
):
    labels_df, docs_df = (
        queries.read_table(spark, tiny_dir, name) for name in ("labels", "documents")
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df.selectExpr("doc_id", "text", "'xx' AS lang").repartition(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline, modified = (
        collect_by_key(queries.document_toxicity(spark, d), "doc_id")
        for d in (tiny_dir, tmp_path)
    )
    assert len(baseline) == docs_df.count()
    for doc_id, row in baseline.items():
        assert abs(row.score - modified[doc_id].score) < 1e-6 and row.predicted == (
            row.score >= 0.5
        )
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)


def test_quality_filter_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.document_quality(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(int(keep) = quality))")
        .first()[0]
        > 0.95
    )


def test_pipeline_applies_every_stage(spark, documents, table, tmp_path):
    # The toxic term and the email address are synthetic.
    clean = [make_text(120, seed) for seed in range(150)]
    toxic = [
        f"{make_text(60, seed)} blarg {make_text(60, -seed - 1000)}"
        for seed in range(200, 240)
    ]
    copies = [
        clean[0],
        edited(clean[1], 1, 1),
        f"{make_text(50, 300)} {edited(make_text(40, 301), 4, 1)}",
    ]
    texts = [*clean, f"{make_text(50, 302)} jo@mail.example", *toxic, *copies]
    tables = {
        "documents": documents(texts, ["web", "books"]),
        "labels": table(
            "doc_id long, toxic int",
            [(n, int("blarg" in t)) for n, t in enumerate(texts)],
        ),
        "benchmark": table("item_id long, text string", [(1, make_text(40, 301))]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    workspace = Workspace(spark, str(tmp_path / "work"))
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path), workspace.root).collect()
    stage_dfs = [workspace.load(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(stage_df.dtypes == tables["documents"].dtypes for stage_df in stage_dfs)
    assert [stage_df.count() for stage_df in stage_dfs] == [154, 152, 151, 151]
    final_texts = dict(stage_dfs[-1].select("doc_id", "text").collect())
    assert final_texts == dict(enumerate([*clean, f"{make_text(50, 302)} [EMAIL]"]))
    assert all(row.text in final_texts[row.doc_id] for row in mixed_rows)
    assert abs(sum(row.n_words for row in mixed_rows) - 1.5 * (150 * 120 + 51)) <= 1
