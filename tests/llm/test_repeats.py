"""Removal of repeated passages against a plain count of all windows."""

import random
import re
from collections import Counter

from tessera.llm import repeats

WORD = r"[^\x20\x09-\x0D]+"


def plain_version(texts, n):
    words = [re.findall(WORD, text or "") for text in texts]
    times = Counter(tuple(own[i: i + n]) for own in words for i in range(len(own) - n + 1))
    for own in words:
        covered = {i + k for i in range(len(own) - n + 1) if times[tuple(own[i: i + n])] > 1 for k in range(n)}
        yield len(own), len(covered), " ".join(word for i, word in enumerate(own) if i not in covered)


def check(spark, texts, n, counters=2**16):
    rows = [(i if i % 7 else None, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long").repartition(4)
    found = sorted(map(str, map(tuple, repeats.without_repeats(docs, n=n, counters=counters).collect())))
    assert found == sorted(str((row[0], *own)) for row, own in zip(rows, plain_version(texts, n), strict=True))


def test_equals_a_plain_count(spark):
    draw = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n", "a", "a " * 34, "b " * 35, "c " * 36, "日本 é\x85x\t" * 40, passage, f"x\n{passage}  y", passage.replace("p30", "q"), "z " + "b " * 35]
    texts += [" ".join(f"w{draw.randrange(1000)}" for _ in range(draw.randrange(120))) for _ in range(60)]
    texts += [f"{texts[-1]} {passage} {texts[-2]}"] * 9
    check(spark, texts, 35)


def test_short_windows_and_a_full_sketch(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("abcde", k=draw.randrange(30))) for _ in range(300)]
    for n in (1, 2, 5):
        check(spark, texts, n)
    many = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(2000)) for _ in range(150)] + [" ".join(f"v{i % 50}" for i in range(300))]
    check(spark, many, 4)
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
