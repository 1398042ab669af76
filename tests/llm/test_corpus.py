import pytest

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, collect_rows
from tillhouse.llm.corpus import select_keyed_texts, join_findings
from tillhouse.operators import prefilter


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_prefilters_texts_with_semi_join_when_findings_are_large(
    spark, monkeypatch, how
):
    keyed_df = select_keyed_texts(
        documents(
            spark,
            [
                *((n, generate_text(n, 9)) for n in range(50)),
                *edge_case_rows(long_words=9),
            ],
        )
    )
    subset_df = keyed_df.filter("doc_id % 4 = 0 OR doc_id IS NULL").distinct()
    findings_df = subset_df.selectExpr("doc_id", "text_key", "length(text) AS found")
    expected = collect_rows(join_findings(keyed_df, findings_df, how))
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)
    joined_df = join_findings(keyed_df, findings_df, how)
    assert "LeftSemi" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(collect_rows(joined_df), expected)
