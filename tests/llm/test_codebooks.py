"""Vector codes against a plain version that compares every part with every entry."""

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import codebooks


def plain_version(vectors, parts=4, entries=256, rounds=4):
    """``vectors``: (key, vector) in ascending order."""
    numbers = np.floor(np.array([vector for _, vector in vectors], float) * 1024).astype(np.int64)
    codes, errors, books = [], np.zeros(len(numbers), np.int64), []
    for part in np.split(numbers, parts, axis=1):
        book = part[:entries].copy()
        for number in range(rounds + 1):
            away = ((part[:, None] - book) ** 2).sum(2)
            nearest = away.argmin(1)
            if number < rounds:
                for entry in set(nearest.tolist()):
                    own = part[nearest == entry]
                    book[entry] = own.sum(0) // len(own)
        codes.append(nearest)
        errors += away.min(1)
        books += book.ravel().tolist()
    return ["".join(f"{code:02x}" for code in row) for row in np.stack(codes, 1)], errors.tolist(), sha256(",".join(map(str, books)).encode()).hexdigest()


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label long, code int").repartition(5)


def test_codes_equal_a_plain_version(spark):
    random = np.random.default_rng(7)
    centres = random.normal(size=(9, 8))
    vectors = [*(centres[random.integers(0, 9, 500)] + 0.05 * random.normal(size=(500, 8))), *random.normal(size=(80, 8)), *[centres[0]] * 60, np.zeros(8)]
    rows = [(3 * i - 50, list(map(float, np.float32(vector))), None if i % 5 == 0 else i % 3, 1) for i, vector in enumerate(vectors)]
    odd = [(-90, None, 1, 1), (-91, [float("nan")] * 8, 1, 1), (-92, [None] + [1.0] * 7, 1, 1), (-93, [float("inf")] * 8, 1, 1), (-94, [1.0], 1, 1), (-95, [], 1, 1)]
    docs = table(spark, rows + odd)
    books = codebooks.learn_codebooks(docs)
    codes, errors, digest = plain_version([row[:2] for row in rows])
    found = codebooks.with_group_total(codebooks.encode_vectors(docs, books), "label", "error", "total").orderBy("vec_id").collect()
    assert books.digest() == digest
    assert [(row.vec_id, row.code, row.error) for row in found] == [(row[0], code, error) for row, code, error in zip(rows, codes, errors, strict=True)]
    for row in found:
        assert row.total == sum(error for (_, _, label, _), error in zip(rows, errors, strict=True) if label == row.label)


def test_few_odd_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], None, 0), (1, [1.0, 2.0, 3.0], None, 0), (2, [1e30, -1e30, 0.0], 4, 0)]
    docs = table(spark, rows)
    assert [row.error for row in codebooks.encode_vectors(docs, codebooks.learn_codebooks(docs)).collect()] == [0, 0, 0]
    none = docs.where(F.lit(False))
    assert codebooks.encode_vectors(none, codebooks.learn_codebooks(none)).count() == 0
