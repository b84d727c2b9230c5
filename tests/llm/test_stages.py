"""Pipeline stages keep clean documents and the caller's columns, whatever the rows look like."""

import pytest

from shopstream.llm import decontaminate, quality, simhash, substring

SCHEMA = "doc_id long, text string, n_words string, items string, _id string, n_chars long"
# Made-up texts.
FIRST = "a quiet river runs past the old mill where two herons wait for fish every single morning in spring"
OTHER = "seven copper kettles hang above the stove and the cook counts them twice before the guests come down"


@pytest.fixture(scope="module")
def empty_benchmark(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [("q1", "which birds wait near the water mill for fish in the early hours of spring"), ("q2", None)]
    spark.createDataFrame(rows, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, text, "own", "own", "own", 7) for i, text in rows], SCHEMA)


def ids(df):
    return sorted((row.doc_id for row in df.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    # Id 2 stands on a copy of another document and on a text of its own.
    kept = simhash.keep_one_per_group(spark, table(spark, [(1, FIRST), (2, FIRST), (2, OTHER), (5, OTHER)]), "")
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == [(1, FIRST), (2, OTHER)]
    assert kept.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    assert ids(simhash.keep_one_per_group(spark, table(spark, [(1, FIRST), (1, FIRST), (None, FIRST)]), "")) == [1]
    assert ids(simhash.keep_one_per_group(spark, table(spark, [(None, FIRST), (None, FIRST), (None, None), (3, "")]), "")) == [3, None]


def test_stages_leave_other_columns_alone(spark, empty_benchmark):
    docs = table(spark, [(1, FIRST), (2, f"{OTHER} {FIRST}"), (3, None), (4, ""), (None, OTHER[:30])])
    cut = {row.doc_id: row for row in substring.drop_repeated_passages(spark, docs, "").collect()}
    assert cut[2].text.strip() == OTHER and cut[2].n_chars == len(cut[2].text) and cut[3].text is None
    clean = decontaminate.drop_contaminated(spark, docs, empty_benchmark)
    assert len(ids(clean)) == 5 and clean.columns == docs.columns
    assert {(row.n_words, row["items"], row._id) for row in [*cut.values(), *clean.collect()]} == {("own", "own", "own")}


def test_documents_stay_without_labels_to_learn_from(spark, empty_benchmark):
    docs = table(spark, [(1, FIRST), (1, FIRST), (2, None)])
    assert quality.keep_good_documents(spark, docs, empty_benchmark, threshold=0.5).collect() == docs.collect()


@pytest.mark.parametrize("stage", [simhash.keep_one_per_group, substring.drop_repeated_passages,
                                   decontaminate.drop_contaminated, quality.keep_good_documents])
def test_stages_take_empty_tables(spark, empty_benchmark, stage):
    docs = table(spark, [])
    kept = stage(spark, docs, empty_benchmark)
    assert kept.count() == 0 and kept.columns == docs.columns
