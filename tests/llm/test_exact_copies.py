from llm.exact_copies import EXACT_COPY_REPORT_SQL, drop_exact_copies, exact_copies, exact_copy_report
from tests.conftest import duck
from tests.llm.odd_rows import TEXTS, documents


def test_report_matches_sql(spark, sf001):
    assert sorted(map(tuple, exact_copy_report(spark, sf001).collect())) == sorted(duck(sf001, EXACT_COPY_REPORT_SQL))


def test_a_text_with_most_rows_and_odd_rows(spark):
    rows = [(i, "same  text" if i % 3 else f"text {i}", "en") for i in range(100, 700)]
    found = {r.doc_id: r for r in exact_copies(documents(spark, TEXTS + rows)).collect() if r.doc_id is not None}
    assert found[100].group_size == 400 and found[100].kept and found[650].keep_id == 100
    assert (found[2].keep_id, found[3].keep_id, found[4].keep_id) == (2, 2, 4)
    assert found[6].keep_id == found[7].keep_id == 1 and found[300].group_size == 1
    kept = drop_exact_copies(documents(spark))
    assert kept.columns == documents(spark).columns and kept.count() == len(TEXTS) - 4
    assert exact_copies(documents(spark, [])).count() == 0
