"""The text preparation operators against brute force, round trips and held-out rows."""

import base64
import itertools
import os
import random
import re
import subprocess
import sys
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import bpe, compression, licenses, mixing, near_duplicates, personal, pivots, rules, toxicity
from tessera.llm.license_texts import TEMPLATES

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " ", "a", "a  b", "b a\n", "a b c a b c a", "| | | | |", "x\x0by\x85z\n\nx\x0by\x85z", "don't I'LL 日本語 😀 \x00 ½　",
             " " * 70, "it " * 400, "it " * 400]
LONG_WORDS = ["日本" * 60, " " * 301, "=" * 250, "aab" * 70]


def rows(spark, texts):
    """Rows with an extra column whose name other tables also use."""
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_the_reference_tokenizer_and_decode(spark, ranks_path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks_path, "rb"))}
    wanted = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.BytePairEncoder(bpe.read_ranks(ranks_path))
    encoded = encoder.encode(rows(spark, ODD_TEXTS + LONG_WORDS), cached_words=5)
    for row in encoded.withColumn("bytes", encoder.decode(F.col("ids"))).collect():
        assert list(row.ids) == wanted.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    assert encoder.encode(rows(spark, [])).count() == 0


def measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in rules.SYMBOLS), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    docs = rows(spark, ODD_TEXTS)
    for row in rules.judge(docs, rules.log_ratios(docs, rules.looks_trusted(F.col("text")))).collect():
        assert tuple(row)[1:6] == measures(ODD_TEXTS[row.doc_id])
        assert not (row.base_failed and row.kept)


def test_unlike_texts_are_dropped(spark):
    # both kinds of text are made up for the test
    good = [" ".join(f"w{(i * 7 + k * k) % 97}" for k in range(80)) for i in range(60)]
    bad = [" ".join(f"w{(i * 7 + k * k) % 97}*** |" for k in range(80)) for i in range(10)]
    docs = rows(spark, good + bad)
    kept = {row.doc_id for row in rules.judge(docs, rules.log_ratios(docs, rules.looks_trusted(F.col("text")))).where("kept").collect()}
    assert kept == set(range(60))


def jaccard_links(texts, n=5, least=0.8):
    sets = []
    for text in texts:
        words = re.findall(WORD, text or "")
        sets.append({tuple(words[i: i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    return {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= least * len(a | b)} for i, a in enumerate(sets)}


def test_near_duplicate_links_equal_brute_force(spark):
    base = [f"w{i}" for i in range(120)]
    copies = [" ".join(base[:k] + [f"v{k}"] + base[k + 1:]) for k in range(0, 120, 3)]  # a group of near copies larger than a block
    texts = ODD_TEXTS + copies + [" ".join(base[:100]), " ".join(base[:95]), " ".join(base[60:]), copies[0]]
    wanted = jaccard_links(texts)
    found = {row.doc_id: row for row in near_duplicates.near_duplicates(rows(spark, texts), block=16).collect()}
    assert {i: row.n_links for i, row in found.items()} == {i: len(links) for i, links in wanted.items()}
    for i, links in wanted.items():
        assert all(found[i].class_id == found[j].class_id for j in links) and found[i].class_id <= i


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    near = random.normal(size=16)
    vectors = [list(map(float, v)) for v in [*random.normal(size=(60, 16)), *(near + 0.1 * random.normal(size=(40, 16))), near, near]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0], []]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    wanted = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {row.vec_id: row for row in pivots.linked_vectors(table, block=16).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == list(wanted)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(found)))


def test_personal_data_is_replaced_consistently(spark):
    # the persons, numbers and passwords are made up for the test
    texts = ["Mr. John Smith, +1 (988) 555-2485", "Call 988-555-2485 or mail a.b@host.example.com", "Mrs. Anna SMITH of 10.2.3.4",
             "password=cd5c291ad0fad3 4041894974608795", "nothing 12 here", None, ""]
    docs = rows(spark, texts).withColumns({"text_key": F.lit(1), "text_surrogates": F.lit(2)})  # names that the operator uses itself
    replaced = personal.replace_personal_data(docs, "key")
    assert replaced.columns == docs.columns
    new = [row.text for row in replaced.orderBy("doc_id").collect()]
    assert new[4:] == texts[4:]
    for old in ("John", "Smith", "555-2485", "a.b@", "SMITH", "10.2.3.4", "cd5c291ad0fad3", "4041894974608795"):
        assert not any(old in text for text in new[:4])
    surname = re.fullmatch(r"Mr\. \w+ (\w+), \+1 \((\d{3})\) (\d{3}-\d{4})", new[0])
    assert surname[1].upper() in new[2] and f"{surname[2]}-{surname[3]}" in new[1]


def test_surrogates_stay_distinct(spark):
    values = spark.range(3000).select(F.lit("number").alias("kind"), F.lpad(F.col("id").cast("string"), 4, "5").alias("value"))
    given = personal.assign_surrogates(values, "key")
    assert given.count() == values.distinct().count() == given.select("surrogate").distinct().count()
    assert given.join(values.select(F.col("value").alias("surrogate")), "surrogate").count() == 0


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    # the persons are made up for the test
    texts = ["Mrs Anna Weber came. WEBER's dog and Anna stayed; the Webers left.", "Frau Dr. Anna Weber", "Prof. Anna Weber", "Weber alone"]
    new = [row.text for row in personal.replace_personal_data(rows(spark, texts), "key").orderBy("doc_id").collect()]
    given, surname = re.match(r"Mrs (\w+) (\w+) came", new[0]).groups()
    assert not {given, surname} & {"Anna", "Weber"}
    assert new == [f"Mrs {given} {surname} came. {surname.upper()}'s dog and {given} stayed; the Webers left.", f"Frau Dr. {given} {surname}",
                   f"Prof. {given} {surname}", "Weber alone"]


def test_given_names_stay_distinct(spark):
    names = [(kind, f"{start}{end}") for kind in ("male", "female") for start in ("Mar", "An", "Йо") for end in map(chr, range(97, 123))]
    given = personal.assign_surrogates(spark.createDataFrame([*names, ("female", "Maria")], "kind string, value string"), "key").collect()
    assert len({row.surrogate for row in given}) == len(given) == len(names) + 1
    assert not {row.surrogate for row in given} & {row.value for row in given}


def test_licenses_are_found_in_any_layout(spark):
    texts = ["Foo.\nlicensed UNDER the apache license version 2.0 yes", "x " * 50 + TEMPLATES["MIT#grant"].upper() + " y" * 9,
             TEMPLATES["MIT#grant"][:150], "a license", None, "", "Released under the MIT License."]
    found = {(row.doc_id, row.license) for row in licenses.find_licenses(rows(spark, texts)).collect()}
    assert found == {(0, "Apache-2.0"), (1, "MIT"), (6, "MIT")}


def test_short_notices_are_found(spark):
    texts = ["Foo (c) 2020. All rights reserved.", "// SPDX-License-Identifier: MIT\nint x;", "# SPDX-License-Identifier: LGPL-2.1-or-later",
             "Licensed under CC0 1.0.", "all rights are reserved", "All Rights Reserved", "SPDX-License-Identifier: BSD-3-Clause"]
    found = {(row.doc_id, row.license) for row in licenses.find_licenses(rows(spark, texts)).collect()}
    assert found == {(0, "All rights reserved"), (1, "MIT"), (2, "LGPL-2.1"), (3, "CC0-1.0"), (5, "All rights reserved"), (6, "BSD")}


def test_each_notice_gives_its_own_license(spark):
    names = list(TEMPLATES)
    both = TEMPLATES["GPL-2.0#header"] + " Other parts: " + TEMPLATES["GPL-3.0#header"]
    found = {}
    for row in licenses.find_licenses(rows(spark, [*TEMPLATES.values(), both])).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    assert found == {**{i: {name.split("#")[0]} for i, name in enumerate(names)}, len(names): {"GPL-2.0", "GPL-3.0"}}


def cheapest_flow(capacity, quota, repeats):
    """Most words, then least cost, over every way to give whole words."""
    ways = [range(size * repeats + 1) for size in capacity.values()]
    best = None
    for given in itertools.product(*ways):
        # Hall's condition: the sets that serve only some of the sources give no more than those want
        fits = all(sum(n for members, n in zip(capacity, given, strict=True) if set(members) <= set(some)) <= sum(quota[name] for name in some)
                   for k in range(1, len(quota) + 1) for some in itertools.combinations(quota, k))
        if fits:
            cost = sum(r * min(size, n - (r - 1) * size) for size, n in zip(capacity.values(), given, strict=True)
                       for r in range(1, repeats + 1) if n > (r - 1) * size)
            best = min(best or (1, 0), (-sum(given), cost))
    return best


def test_flow_costs_as_little_as_any_other():
    draw = random.Random(3)
    kinds = [members for k in (1, 2, 3) for members in itertools.combinations("abc", k)]
    for _ in range(60):
        capacity = {members: draw.randint(1, 3) for members in draw.sample(kinds, 3)}
        quota = {name: draw.randint(0, 7) for name in sorted({name for members in capacity for name in members})}
        given = mixing.route(capacity, quota, 3)
        cost = sum(r * max(0, min(size, given[members] - (r - 1) * size)) for members, size in capacity.items() for r in (1, 2, 3))
        assert (-sum(given.values()), cost) == cheapest_flow(capacity, quota, 3)


def test_flow_over_many_sets_takes_seconds():
    draw = random.Random(4)
    capacity = {tuple(sorted(draw.sample(range(300), 3))): draw.randint(1, 900) for _ in range(100_000)}
    capacity = {tuple(f"{name:03}" for name in members): size for members, size in capacity.items()}
    names = {name for members in capacity for name in members}
    quota = {name: sum(capacity.values()) * (1 + i % 3) // (2 * len(names)) for i, name in enumerate(sorted(names))}
    started = time.monotonic()
    given = mixing.route(capacity, quota)
    assert time.monotonic() - started < 60
    assert sum(given.values()) == sum(quota.values())


def test_flow_reroutes_shared_documents():
    assert mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, repeats=1) == {("a",): 10, ("a", "b"): 10}
    assert sum(mixing.route({("a",): 10, ("b",): 4}, {"a": 50, "b": 4}).values()) == 34


def test_targets_share_the_total_and_stop_at_three_times_a_source():
    targets = mixing.target_sizes({"b": 10, None: 1, "a": 89})
    assert targets[None] == 3 and targets["b"] == 30 and targets["a"] == pytest.approx(67)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), (F.col("id") % 37).alias("words"),
                                   F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    def taken():
        return mixing.mix(docs, F.array("source"), F.col("words")).orderBy("doc_id").collect()
    first = taken()
    assert first == taken() and max(row.times for row in first) <= 3
    sizes = Counter()
    for row in first:
        sizes[row.sources[0]] += row.size
    for name, target in mixing.target_sizes(dict(sizes)).items():
        assert sum(row.size * row.times for row in first if row.sources[0] == name) == pytest.approx(target, rel=0.01)


def test_mix_fills_the_gap_before_a_long_document(spark):
    sizes = [3000] * 3 + [40 + i % 50 for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, words long")
    for seed in range(1, 5):
        for target in (2500, 5000, 14000):
            taken = mixing.mix(docs, F.array(F.lit("a")), F.col("words"), {"a": target}, seed=seed).collect()
            left = target - sum(row.size * row.times for row in taken)
            again = target // sum(sizes)
            assert 0 <= left < min(row.size for row in taken if row.times == again)


def test_factorization_machine_learns_a_pair():
    # made-up texts: only the two words together are labelled 1
    random = np.random.default_rng(5)
    texts, labels = [], []
    for _ in range(3000):
        one, other = random.random(2) < 0.5
        words = [f"w{i}" for i in random.integers(0, 30, 5)] + ["alphaaa"] * int(one) + ["omegaaa"] * int(other)
        texts.append(" ".join(words))
        labels.append(float(one and other))
    labels = np.array(labels)
    model = toxicity.train(pa.array(texts[:2000]), labels[:2000])
    assert ((model.score(pa.array(texts[2000:])) >= 0.5) == labels[2000:]).mean() > 0.98
    assert 0 <= model.score(pa.array([None, ""], pa.string())).max() <= 1


def test_classifiers_without_labels_are_defined():
    empty = pa.array([], pa.string())
    assert toxicity.train(empty, np.zeros(0)).score(pa.array(["a"]))[0] == 0.5
    assert compression.train(empty, np.zeros(0)).score(pa.array(["a", None]))[0] == 0.5


@pytest.mark.parametrize(("query", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.97), (compression.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, tables, query, label, least):
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    scored = query(spark, tables("sf0.1")).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > least


def test_vectors_with_a_common_part_keep_their_links(spark):
    random = np.random.default_rng(11)
    vectors = 0.8 * random.normal(size=64) + random.normal(size=(1500, 64))
    vectors[1000:] = vectors[:500] + 0.55 * random.normal(size=(500, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    wanted = int((unit @ unit.T >= 0.9).sum()) - len(unit)
    table = spark.createDataFrame([(i, list(map(float, vector))) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = pivots.linked_vectors(table).agg(F.sum("n_links")).first()[0]
    assert wanted > 300 and 0.98 * wanted <= found <= wanted


def test_vector_index_needs_little_disk(tmp_path):
    """Measured in a process of its own, whose shuffle files have a folder of their own."""
    script = """
import sys
from pathlib import Path
from pyspark.sql import functions as F
from tessera.llm.pivots import linked_vectors
from tessera.session import build_session
spark = build_session("local[4]", extra={"spark.checkpoint.dir": sys.argv[1], "spark.cleaner.referenceTracking": "false"})
vectors = spark.range(10000).select(F.col("id").alias("vec_id"), F.array(*[F.randn(i).cast("float") for i in range(64)]).alias("embedding"))
linked_vectors(vectors).write.format("noop").mode("overwrite").save()
print(sum(path.stat().st_size for path in Path(sys.argv[1]).rglob("*") if path.is_file()))
"""
    env = {**os.environ, "SPARK_LOCAL_DIRS": str(tmp_path), "PYTHONPATH": str(Path(pivots.__file__).parents[2])}
    done = subprocess.run([sys.executable, "-c", script, str(tmp_path)], env=env, capture_output=True, text=True, check=True, timeout=300)
    assert int(done.stdout.split()[-1]) < 10 * 10000 * 64 * 4


def test_rows_with_null_and_repeated_keys_stay_apart(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (3, "other words"), (3, None)], "doc_id long, text string")
    found = sorted(map(str, map(tuple, near_duplicates.near_duplicates(docs).collect())))
    assert found == sorted(map(str, [(5, 5, 2, 5), (5, 5, 2, 5), (None, 5, 2, 5), (3, 3, 0, 3), (3, 3, 0, 3)]))
    vectors = spark.createDataFrame([(7, [1.0, 0.0]), (7, [1.0, 0.1]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, pivots.linked_vectors(vectors).collect())) == [(2, 0, 2, True), (7, 1, 7, True), (7, 1, 7, True)]
    words = spark.createDataFrame([(1, 10)] * 4 + [(None, 10)], "doc_id long, words long")
    taken = mixing.mix(words, F.array(F.lit("a")), F.col("words"), {"a": 20}).collect()
    assert len(taken) == 5 and sum(row.size * row.times for row in taken) == 20


def test_numbers_keep_their_country_and_are_found_whole(spark):
    # the numbers, addresses and keys are made up for the test
    texts = ["+49 30 1234567", "0171 2345678", "+49 171 2345678", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "at fe80::1ff:fe23:4567:890a now",
             "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "ghp_" + "a1B2c3D4e5F6" * 3, "std::a::b at 12:30:45"]
    new = [row.text for row in personal.replace_personal_data(rows(spark, texts), "key").orderBy("doc_id").collect()]
    assert new[8] == texts[8] and all(a != b for a, b in zip(new[:8], texts[:8], strict=True))
    shapes = [r"\+49 \d\d \d{7}", r"0\d{3} \d{7}", r"\+49 \d{3} \d{7}", r"DE\d\d( \d{4}){4} \d\d", r"GB\d\dNWBK\d{14}", r"at [0-9a-f]{4}::[0-9a-f]{3}(:[0-9a-f]{4}){3} now",
              r"([0-9a-f]{4}:){7}[0-9a-f]{4}", r"ghp_\w{36}"]
    for text, shape in zip(new, shapes, strict=False):
        assert re.fullmatch(shape, text), text
    assert new[1][1:] == new[2][4:]  # one number, with and without its country


def test_more_short_values_than_surrogates(spark):
    values = spark.range(10).select(F.lit("number").alias("kind"), F.col("id").cast("string").alias("value"))
    assert personal.assign_surrogates(values, "key", rounds=3).count() == 10
