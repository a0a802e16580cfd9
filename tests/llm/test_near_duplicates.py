import pyarrow as pa
from pyspark.sql import functions as F

from shelfprice.llm.near_duplicates import (
    BANDS,
    ROWS,
    SHINGLE_WORDS,
    _sign,
    drop_near_duplicates,
    near_duplicate_classes,
)

from .data import SCHEMA, odd_documents, words


def _shingles(text):
    parts = (text or "").lower().split()
    return {tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4))} if parts else {()}


def _brute_force(texts):
    """The smallest id of each document's class, over all pairs."""
    sets = {i: _shingles(text) for i, text in texts.items()}
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_classes_equal_all_pairs(spark):
    texts = {}
    for group in range(12):
        base = words(group, 150)
        for copy in range(group + 1):  # edits pile up, so some pairs are linked only through others
            edited = list(base)
            for k in range(copy):
                edited[(37 * k + 11) % 150] = f"edit{group}x{k}"
            texts[group * 100 + copy] = " ".join(edited)
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == _brute_force(texts)


def test_large_group_of_near_copies(spark):
    base = words(7, 120)
    rows = []
    for i in range(700):
        edited = list(base)
        edited[i % 120] = f"w{i}"
        rows.append((i, " ".join(edited), "en", "a", 1))
    classes = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA))
    assert classes.select("class_id", "class_size").distinct().collect() == [(0, 700)]


def test_signature_is_the_same_among_few_and_many_documents():
    text = " ".join(words(1, 200))
    few, many = ([text], [text, *(f"short{i} text" for i in range(3_000))])
    alone, among = (next(_sign(iter([pa.record_batch([pa.array(range(len(x))), pa.array(x)], ["id", "text"])]),
                               BANDS, ROWS, SHINGLE_WORDS)).slice(0, 1).to_pylist() for x in (few, many))
    assert alone == among


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = near_duplicate_classes(docs)
    assert found.count() == docs.count()
    by_id = {r.doc_id: r.class_id for r in found.collect()}
    assert by_id[2] == by_id[3] == by_id[4] == 2 and by_id[1] == 1 and by_id[None] is None
    kept = drop_near_duplicates(docs.withColumn("text_key", F.lit("own")))
    assert kept.columns == [*docs.columns, "text_key"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 6]
    assert near_duplicate_classes(docs.limit(0)).count() == 0
