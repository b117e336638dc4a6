"""Test the text queries against the sample data, using their production parameters."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from meteolake.llm import queries

SPANS_SCHEMA = "base_sha256 string, spans string"
LEADING_COLUMNS = {
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "secret_findings": f"doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, {SPANS_SCHEMA}",
    "personal_data_findings": f"doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, {SPANS_SCHEMA}",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_fingerprints": "doc_id bigint, fingerprint string",
    "near_duplicates": "doc_id bigint, fingerprint string, component_id bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "benchmark_leaks": "doc_id bigint, contaminated boolean",
    "token_export": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def table(data_root):
    return lambda name: pq.read_table(
        data_root / "sf0.01" / f"{name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="module")
def results(spark, data_root) -> dict[str, dict]:
    """Return each query's result rows, keyed by id."""

    def run_query(name: str) -> dict:
        result_df = getattr(queries, name)(spark, str(data_root / "sf0.01"))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            LEADING_COLUMNS[name]
        )
        result_rows = result_df.collect()
        assert len({row[0] for row in result_rows}) == len(result_rows)
        return {row[0]: row for row in result_rows}

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(LEADING_COLUMNS, pool.map(run_query, LEADING_COLUMNS)))


def test_queries_return_one_row_per_document(results, table):
    doc_ids = {row["doc_id"] for row in table("documents")}
    assert [
        name for name, rows_by_id in results.items() if rows_by_id.keys() != doc_ids
    ] == ["page_texts"]


def test_page_texts_match_article_blocks(results, table):
    for page in table("pages"):
        article = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert results["page_texts"][page["page_id"]].text == "\n".join(
            filter(None, blocks)
        )


@pytest.mark.parametrize("name", ["secret_findings", "personal_data_findings"])
def test_counts_and_digests_match_reported_spans(results, name):
    assert any(row.spans for row in results[name].values())
    for row in results[name].values():
        counts = {
            column[2:]: count
            for column, count in row.asDict().items()
            if column.startswith("n_")
        }
        base_spans = [
            span for span in row.spans.split(",") if span.partition(":")[0] in counts
        ]
        assert counts == {
            kind: sum(span.startswith(kind) for span in base_spans) for kind in counts
        }
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


@pytest.mark.parametrize(
    ("name", "column", "source", "truth", "bar"),
    [
        ("document_languages", "lang_pred", "documents", "lang", 0.99),
        ("quality_scores", "predicted", "labels", "quality", 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold(
    results, table, name, column, source, truth, bar
):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results[name].items()
    )
    pairs = [(results[name][row["doc_id"]], row[truth]) for row in table(source)]
    correct = [
        result[column] == expected for result, expected in pairs if result.held_out
    ]
    assert sum(correct) >= bar * len(correct) > 0


def test_latent_search_matches_brute_force_search(results, table):
    def normalise_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise_text, table("benchmark")))
    texts = {row["doc_id"]: normalise_text(row) for row in table("documents")}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert expected_ids and expected_ids == {
        doc_id for doc_id, row in results["benchmark_leaks"].items() if row.contaminated
    }
