import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlog.llm import queries, repeats, resampling, text, url_filter


def runs_by_definition(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - at >= max(period, least - period):
                found.setdefault((at, stop - at + period), period)
            at = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_those_by_definition(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 5000, "\x00 b " * 9]
    for _ in range(60):
        words = [draw.choice("abcdé"[: draw.randint(1, 5)]) for _ in range(draw.choice([1, 12, 60, 150]))]
        begin, period = draw.randrange(len(words)), draw.randint(1, 20)
        for i in range(begin + period, len(words)):
            words[i] = words[i - period]
        texts.append(draw.choice([" ", "\t", " \n"]).join(words))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").repartition(3)
    for least in (2, repeats.MIN_LENGTH):
        for row in docs.select("text", repeats.periodic_runs(F.col("text"), least).alias("r")).collect():
            words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
            expected = [(0, 1, len(words))] if len(words) > 4000 else runs_by_definition(words, least)
            assert [(r.start, r.period, r.length) for r in row.r.runs] == expected
            assert row.r.collapsed == collapsed(words, expected)


def test_run_digests(spark):
    # Made-up texts: one run of period 2, and two runs of the same length.
    docs = spark.createDataFrame([(1, "x " + "a b " * 7), (2, "a " * 12 + "- " + "b " * 12), (3, None)], "doc_id long, text string")
    one, two, none = queries.summarise_runs(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (1, 1, 14, 2, 7000)
    assert one.runs_sha256 == hashlib.sha256(b"1,14,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b").hexdigest()
    assert (two.n_runs, two.start, two.length) == (2, 0, 12)
    assert two.runs_sha256 == hashlib.sha256(b"0,12,1\n13,12,1\n").hexdigest()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_common_extensions_equal_a_plain_comparison():
    draw = np.random.default_rng(3)
    words = np.append(np.tile(draw.integers(1, 3, 40), 9), 99)
    one, other = (pair.ravel() for pair in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    one, other = one[one != other], other[one != other]
    found = repeats.CommonExtensions(words)(one, other)
    for a, b, n in list(zip(one.tolist(), other.tolist(), found.tolist()))[::37]:
        plain = next((k for k in range(len(words) - max(a, b)) if words[a + k] != words[b + k]), None)
        assert n == plain


def test_checksums_of_equally_long_features():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    starts = np.arange(0, 4000, 7)
    lengths = starts % 200
    expected = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert resampling.checksums(data, starts, lengths).tolist() == expected


def features_of(value):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in value or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_a_plain_computation(spark):
    draw = random.Random(2)
    vocabulary = ["Éa", "b2", "the", "THE", "x" * 300, "ünd", "c"]
    texts = [None, "", "!?", "a\x00b"] + [draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(7, texts[7], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    target = spark.createDataFrame([("the x b2",), (None,), ("c c ünd",)], "text string")

    raw, wanted = Counter(), Counter()
    for _, value, _ in rows:
        raw.update(features_of(value)[1])
    for (value,) in target.collect():
        wanted.update(features_of(value)[1])
    sizes = raw.total() + 10_000, wanted.total() + 10_000
    expected = []
    for doc_id, value, _ in rows:
        words, features = features_of(value)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((raw[b] + 1) * sizes[1]))) for b in features)
        noise = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        expected.append([doc_id, words, len(features), weight, score, None])
    candidates = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    for place, row in enumerate(candidates[: len(candidates) * 10 // 100]):
        row[5] = place + 1
    order = lambda row: (row[0], row[5] or 0)
    assert sorted(map(list, resampling.resample(docs, target, percent=10).collect()), key=order) == sorted(expected, key=order)


def test_resampling_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    nameless = spark.createDataFrame([(None, "a b " * 20)] * 2, "doc_id long, text string")
    assert [row["rank"] for row in resampling.resample(nameless, none, percent=50).orderBy("rank").collect()] == [None, 1]


RULES = queries.URL_RULES


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("HTTP://A.Example.COM/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://m.www.example.com/en/#/", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/://com/", "net", "/es/://com/", "net/es/", "block"),
        ("https://com", "com", "", None, "allow"),
        ("https://telecom/", "telecom", "/", None, "allow"),
        ("//com/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("a\nb://x.net?/fr/", "x.net", "", None, "allow"),
    ],
)
def test_longest_fitting_rule_decides(spark, url, host, path, rule, verdict):
    rows = spark.createDataFrame([(url, "kept")], "url string, host string")
    judged = url_filter.judge_urls(rows, RULES, url_filter.UrlModel(url_filter.ALLOW)).first()
    assert (judged["__host"], judged["__path"], judged["__rule"], judged["__verdict"], judged["host"]) == (host, path, rule, verdict, "kept")


def test_trees_tell_spam_like_urls(spark):
    # Made-up URLs: blocked ones have long hosts with digits and dashes, and many parameters.
    draw = random.Random(4)
    rows = []
    for i in range(1600):
        name = "".join(draw.choices("abcdefgh", k=draw.randint(4, 9)))
        if i % 2:
            rows.append((f"http://{name}-{draw.randrange(10**6)}-win.biz/{i}?a=1&b={i}&c=3", "block"))
        else:
            rows.append((f"https://{name}.org/{name}/{name}", "allow"))
        if i % 20 < 3:  # some of each kind look like the other
            rows[-1] = (rows[-1][0], draw.choice(["allow", "block"]))
    labelled = spark.createDataFrame(rows + [(None, "allow"), ("http://a.org/", None)], "url string, verdict string")
    held_out = F.crc32(F.col("url").cast("binary")) % 4 == 0
    model = url_filter.learn_urls(labelled.filter(~held_out))
    judged = url_filter.judge_urls(labelled.filter(held_out), [], model)
    assert judged.filter(F.col("verdict") == F.col("__verdict")).count() / judged.count() > 0.85


def test_urls_with_one_label_or_none(spark):
    none = spark.createDataFrame([], "url string, verdict string")
    assert url_filter.learn_urls(none).usual == "allow"
    assert url_filter.judge_urls(none, RULES, url_filter.learn_urls(none)).count() == 0
    assert url_filter.learn_urls(spark.createDataFrame([("http://a/", "block")], none.schema)).usual == "block"


def test_words_of_a_table_are_kept_apart():
    import pyarrow as pa

    table = text.word_table(pa.array(["a b", "b", "", " a"]))
    assert table.firsts.tolist() == [0, 2, 3, 3, 4]
    assert table.ids[0] == table.ids[3] and table.ids[1] == table.ids[2]
    assert table.data.tobytes() == b"a b b a "
