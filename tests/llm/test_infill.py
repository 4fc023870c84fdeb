"""Fill-in-the-middle against a plain version on code points."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import infill

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_version_and_restores_texts(spark):
    draw = random.Random(4)
    texts = [None, "", " ", "\n\n", "a", " a", "a ", "é\x85 x\x0b日本 \t😀", "has <M> inside", "<P <S <M> >", "x " * 9000, "< <P S> <"] * 4
    texts += ["".join(draw.choices(" \t\nabé日<>PSM", k=draw.randrange(60))) for _ in range(400)]
    rows = [(i if i % 50 else None, text, 1) for i, text in enumerate(texts)] + [(3, "twice here", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    made = infill.fill_in_middle(docs)
    found = made.withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, ((row.doc_id, *row[1:6]) for row in found))) == sorted(str((doc_id, *plain_version(doc_id, text))) for doc_id, text, _ in rows)
    assert sorted(row.restored for row in found) == sorted(text or "" for _, text, _ in rows)
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_equal_a_plain_count():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    index, places = infill.WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert (index.rank(symbol, places) == np.r_[0, np.cumsum(symbols == symbol)]).all()
