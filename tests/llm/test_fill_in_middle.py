"""Fill-in-middle against a plain version with regular expressions; all texts are made up for the tests."""

import hashlib
import random
import re

from quarry.llm import fill_in_middle

RNG = random.Random(11)
PARTS = ["word", "Zz", "@", "[", "`", "{", " ", "\n", "é", "日本", "\U0001f600", "1", "\0", "a"]
TEXTS = [None, "", "a", "é", "has <S> inside", "x" * 70_000, *("".join(RNG.choices(PARTS, k=RNG.randint(1, 40))) for _ in range(600))]


def expected(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[at : at + 8], 16) for at in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_arranged_and_restored(spark):
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, n int").repartition(3)
    arranged = fill_in_middle.fill_in_middle(docs)
    assert arranged.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = arranged.select("*", fill_in_middle.restored_text("output", "form").alias("restored")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row[2:7] == expected(row.doc_id, text) and row.restored == text
    assert {row.form for row in rows} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_missing_ids_and_repeated_rows(spark):
    rows = [(None, "one two"), (None, "one two"), (7, "three four"), (7, "three four")]
    found = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4 and len(set(found)) == 2


def test_documents_table(spark, odd_dir):
    rows = fill_in_middle.infilling_documents(spark, odd_dir).collect()
    texts = {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    assert {(r.doc_id, r.restored_sha256) for r in rows} == texts
