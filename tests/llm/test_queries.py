"""End-to-end tests for the queries and the corpus pipeline on sample tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from paceline.llm import queries, warc
from tests.building import frame, rows_of
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.llm.test_repeated_spans import reference_remove_spans
from tests.llm.test_simhash import reference_components, plain_fingerprint


@pytest.fixture(scope="module")
def smallest_dir(data_dir) -> str:
    return str(Path(data_dir).with_name("sf0.001"))


def table(data_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def result(spark, query, data_dir: str) -> pd.DataFrame:
    pdf = query(spark, data_dir).toPandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def test_simhash_fingerprints_and_components_match_reference(spark, smallest_dir):
    texts = table(smallest_dir, "documents").text
    actual = result(spark, queries.simhash_components, smallest_dir)
    fingerprints = list(map(plain_fingerprint, texts))
    assert actual.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert (
        actual.component_id.tolist()
        == texts.index[reference_components(fingerprints, 4)].tolist()
    )


def test_repeated_span_removal_matches_reference(spark, smallest_dir):
    texts = table(smallest_dir, "documents").text
    actual = result(spark, queries.repeated_span_removal, smallest_dir)
    expected_bodies = reference_remove_spans(texts.tolist(), 200)
    assert actual.kept_sha256.tolist() == [
        hashlib.sha256(body).hexdigest() for body in expected_bodies
    ]
    assert (actual.n_bytes - actual.n_removed).tolist() == list(
        map(len, expected_bodies)
    )
    assert ((actual.n_spans > 0) == (actual.n_removed > 0)).all()


def test_archive_round_trip_stores_large_duplicates_as_revisit_records(
    spark, data_dir, tmp_path
):
    pages = table(data_dir, "pages")
    pages = pd.concat([pages, pages[::3], pages[::5]], ignore_index=True).rename_axis(
        "page_id"
    )
    pages.reset_index().to_parquet(tmp_path / "pages.parquet")
    actual = result(spark, queries.archive_round_trip, str(tmp_path))
    assert actual.index.equals(pages.index)
    assert actual.payload_digest.tolist() == [
        hashlib.sha1(page.encode()).hexdigest() for page in pages.html
    ]
    canonical_ids = (
        pages.reset_index().groupby("html").page_id.max()[pages.html].to_numpy()
    )
    revisit_mask = (canonical_ids != pages.index) & (
        pages.html.str.encode("utf-8").str.len() >= 1000
    ).to_numpy()
    assert revisit_mask.any() and actual.record_type.tolist() == [
        "revisit" if is_revisit else "response" for is_revisit in revisit_mask
    ]
    assert (
        actual.refers_to[revisit_mask].tolist() == canonical_ids[revisit_mask].tolist()
    )
    assert actual.refers_to[~revisit_mask].isna().all()


def test_corrupt_archive_is_logged_without_losing_other_pages(
    spark, smallest_dir, monkeypatch
):
    original_write = warc.write_archives
    archive_dirs = []

    def write_and_corrupt(pages, folder) -> None:
        original_write(pages, folder)
        archive_dirs.append(Path(folder))
        (archive_dirs[0] / "torn.warc.gz").write_bytes(b"\x1f\x8b\x08 made-up damage")

    monkeypatch.setattr(warc, "write_archives", write_and_corrupt)
    assert result(spark, queries.archive_round_trip, smallest_dir).index.equals(
        table(smallest_dir, "pages").index
    )
    assert rows_of(
        spark.read.parquet(str(archive_dirs[0].with_name("gaps"))), "offset", "length"
    ) == [(0, 18)]


def test_page_texts_match_article_tag_content(spark, data_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h\d)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<br>", " "),
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = table(data_dir, "pages")
    actual = result(spark, queries.page_texts, data_dir)
    assert actual.text.tolist() == list(map(extract_article_text, pages.html))
    assert actual.url.equals(pages.url) and actual.n_chars.tolist() == list(
        map(len, actual.text)
    )


def test_reports_every_verbatim_benchmark_leak(spark, data_dir):
    texts = table(data_dir, "documents").text
    items = table(data_dir, "benchmark").text
    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    reported_leaks = set(
        result(spark, queries.benchmark_leaks, data_dir).item_id.items()
    )
    assert (
        verbatim_leaks
        and verbatim_leaks <= reported_leaks
        and len(reported_leaks) < 0.05 * len(texts)
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    actual = result(spark, queries.document_languages, data_dir).join(
        table(data_dir, "documents")
    )
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in actual.index
    ]
    assert (actual.lang_pred == actual.lang)[
        actual.held_out
    ].mean() >= 0.98 and actual.score.between(0, 1).all()


def test_source_mix_size_is_within_tolerance_of_target(spark, data_dir):
    actual = result(spark, queries.source_mix, data_dir).join(
        table(data_dir, "documents")
    )
    targets = actual.groupby("source").target.first()
    assert (
        targets.sum()
        == pytest.approx(1.5 * actual["size"].sum())
        == pytest.approx(actual.taken.sum(), rel=0.05)
    )
    assert (actual.taken <= 2 * actual["size"]).all()


def test_toxicity_f1_on_held_out_documents(spark, data_dir):
    actual = result(spark, queries.toxicity_scores, data_dir).join(
        table(data_dir, "labels"), how="inner"
    )
    held_out = actual[actual.held_out]
    assert (
        2
        * (held_out.toxic * held_out.predicted).sum()
        / (held_out.toxic + held_out.predicted).sum()
        >= 0.75
    )


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    actual = result(spark, queries.quality_verdicts, data_dir).join(
        table(data_dir, "labels"), how="inner"
    )
    base_passed = actual[~actual.base_failed]
    assert (
        base_passed.kept[base_passed.quality == 1].mean() >= 0.98
        and base_passed.kept[base_passed.quality == 0].mean() <= 0.1
    )
    assert not actual.kept[actual.base_failed].any()


def test_every_token_is_scored(spark, data_dir):
    actual = result(spark, queries.pseudo_likelihood_scores, data_dir)
    assert actual.n_tokens.tolist() == [
        len(text.split()) for text in table(data_dir, "documents").text
    ]
    assert (actual.log_likelihood < 0).all()


def test_pipeline_applies_every_stage_and_removes_intermediate_output(
    spark, tmp_path, monkeypatch
):
    item = prose("item", 30)
    passage = prose("passage", 80)
    texts = [prose(n, 150) for n in range(20)]
    texts += [
        "123 456",
        texts[0].upper(),
        f"{prose('a', 99)} {passage}",
        f"{passage} {prose('b', 99)}",
    ]
    texts += [f"{prose('c', 99)} {item}"]
    rows = [(n, text, "aa", "web", len(text)) for n, text in enumerate(texts)]
    frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    monkeypatch.setattr(
        "paceline.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    output_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts_by_id = {row.doc_id: row.text for row in output_rows}
    assert texts_by_id == {
        **dict(enumerate(texts[:20])),
        22: prose("a", 99) + " ",
        23: " " + prose("b", 99),
    }
    assert 22 < len(output_rows) < 44 and all(
        row.n_chars == len(row.text) for row in output_rows
    )
    assert len(list((tmp_path / "shared").iterdir())) == 1
