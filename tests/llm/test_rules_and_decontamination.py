import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    deduplicate_texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from whirlgauge.llm import queries, queries_sql
from whirlgauge.llm.decontamination import (
    find_contamination_in_index,
    find_contamination,
)
from whirlgauge.llm.inverted_index import InvertedIndex
from whirlgauge.llm.line_frequency import apply_quality_rules
from whirlgauge.session import create_small_df

REFERENCE_SQL = {
    queries.quality_rules: queries_sql.QUALITY_RULES,
    queries.benchmark_hits: queries_sql.BENCHMARK_HITS,
}


def run_reference_sql(sql: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return sorted(connection.sql(sql).fetchall())


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_tables, query):
    tables = {
        name: pq.read_table(f"{small_tables}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    assert sorted(
        map(tuple, query(spark, small_tables).collect())
    ) == run_reference_sql(REFERENCE_SQL[query], **tables)


def test_removes_boilerplate_lines_per_host_and_flags_depleted_documents(spark):
    boilerplate = "Posted on day {} by the  keepers of this very site, with thanks"
    rows = [
        (
            n,
            f"{boilerplate.format(n)}\n{generate_text(n, 30)}\n\n{boilerplate.format(7).upper()}",
            "busy",
        )
        for n in range(5)
    ]
    rows += [
        (5, f"{boilerplate.format(5)}\nhardly anything", "busy"),
        (6, f"{boilerplate.format(6)}\n{generate_text(6, 30)}", "quiet"),
    ]
    rows += [(10 + n, generate_text("copied", 30), "busy") for n in range(9)]
    rows += [
        (20, "a b c d e f x a b c d e f #<\n \n \nz\nz\x0b", "quiet"),
        (21, "a " * 12, "quiet"),
    ]
    rows += [(*row, None) for row in make_edge_case_rows()]
    actual = (
        apply_quality_rules(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )

    sources = {doc_id: source for doc_id, _, source in rows}
    table = pa.Table.from_pylist(
        [
            {"doc_id": n, "text": text, "source": sources[n]}
            for n, text in deduplicate_texts_by_id(rows).items()
        ]
    )
    assert [row[:-1] for row in actual] == run_reference_sql(
        queries_sql.QUALITY_RULES, documents=table
    )
    cleaned_texts = {n: f"{generate_text(n, 30)}\n" for n in range(5)} | {
        5: "hardly anything"
    }
    assert {row.doc_id: row.text for row in actual} == deduplicate_texts_by_id(
        rows
    ) | cleaned_texts
    assert [row.doc_id for row in actual if row.depleted] == [5]
    assert [row.n_repeat_words for row in actual if row.doc_id in (20, 21)] == [12, 12]


def test_line_frequency_threshold_is_independent_of_host_size(spark):
    line_in_six_docs = generate_text("in six", 20)
    line_in_five_docs = generate_text("in five", 20)
    texts = [
        f"{line_in_six_docs if n < 6 else line_in_five_docs}\n{generate_text(n, 3)}"
        for n in range(11)
    ]
    text_host_pairs = [(text, host) for host in ("small", "large") for text in texts]
    text_host_pairs += [(generate_text(n, 12), "large") for n in range(100, 3600)]
    rows = [(n, *row) for n, row in enumerate(text_host_pairs)]
    actual = (
        apply_quality_rules(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in actual if row.n_lines_removed] == [
        *range(6),
        *range(11, 17),
    ]
    assert [row.doc_id for row in actual if not row.kept] == [*range(6), *range(11, 17)]

    table = pa.table(list(map(list, zip(*rows))), ["doc_id", "text", "source"])
    assert [row[:-1] for row in actual] == run_reference_sql(
        queries_sql.QUALITY_RULES, documents=table
    )


def test_contamination_matching_ignores_case_and_punctuation(spark):
    item = "one two three four five six seven eight nine ten eleven École"
    items = [
        (10, item),
        (9, item.upper()),
        (9, item),
        (2, "Short, item!"),
        (3, "?!"),
        (4, None),
        (None, "b other"),
    ]
    items += [(5, "la " * 11), (6, "solo")]
    rows = [
        (0, f"So: {item.replace(' ', ' - ')}."),
        (1, item.lower()),
        (2, item[4:-7]),
        (3, item[8:-7]),
    ]
    rows += [
        (4, "short\nITEM short item, short"),
        (5, "la " * 14),
        (6, "la " * 9),
        (7, "solo"),
        *make_edge_case_rows(),
    ]
    benchmark_df = create_small_df(spark, "item_id long, text string", items)
    actual = (
        find_contamination(make_documents_df(spark, rows), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in actual] == list(deduplicate_texts_by_id(rows))
    assert {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in actual
        if row.contaminated
    } == {
        0: (13, 12, ["10", "9"]),
        1: (12, 11, ["10", "9"]),
        4: (5, 4, ["2"]),
        5: (14, 14, ["5"]),
        7: (1, 1, ["6"]),
    }
    assert [row.n_words for row in actual if 9000 <= row.doc_id < 9005] == [
        0,
        0,
        0,
        2,
        30_000,
    ]


def test_persisted_index_supports_proximity_queries(spark, tmp_path):
    rows = [
        (0, "a b c d rare"),
        (1, "a b x c d rare"),
        (2, "b a c d rare"),
        (3, "a x x b c d rare"),
        (4, "a b c d"),
    ]
    InvertedIndex.build(make_documents_df(spark, rows), str(tmp_path / "index"))
    index = InvertedIndex.open(spark, str(tmp_path / "index"))
    benchmark_df = create_small_df(
        spark, "item_id long, text string", [(1, "a b c d rare")]
    )
    actual = (
        find_contamination_in_index(index, benchmark_df, slop=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_hit, row.n_near) for row in actual] == [
        (5, 0),
        (0, 1),
        (0, 1),
        (0, 0),
        (0, 0),
    ]


def test_handles_empty_tables(spark):
    empty_benchmark_df = create_small_df(spark, "item_id long, text string")
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0
    assert find_contamination(
        make_documents_df(spark, [(1, "a b")]), empty_benchmark_df
    ).collect() == [(1, 2, 0, [], False, 0)]
