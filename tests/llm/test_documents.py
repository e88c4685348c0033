"""Sharding, mixing, packing and near-duplicates on small made-up documents."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spinlog.llm import minhash, mixing, packing, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, sources=None):
    rows = [(n, t, "en", sources[n] if sources else "s", None) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(words))


def test_a_new_shard_takes_records_only_into_itself(spark):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id").union(spark.createDataFrame([(None,), (5,)], "doc_id long"))
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    placed = sharding.assign_shards(rows, "doc_id", weights)
    found = placed.withColumn("grown", sharding.rendezvous_shard(F.col("doc_id"), weights | {3: 1.0})).collect()
    assert len(found) == 3002
    assert all(r.grown in (r.shard, 3) for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.44 < len(slots[2]) / 3002 < 0.56


def test_shards_of_an_empty_table_and_bad_weights(spark):
    named = spark.range(9).select("id", *[F.lit(1).alias(c) for c in ("s", "p", "n", "start")])
    assert sharding.assign_shards(named, "id", {0: 1.0}).count() == 9
    assert sharding.assign_shards(spark.range(0), "id", {0: 1.0}).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), {0: 0.0})


def test_targets_stop_at_twice_a_source_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 900)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # 3000 words: a is capped at 200; b and null share 2800 by 1 to 2, null is capped at 1800.
    assert found == {"a": 200.0, "b": 1000.0, None: 1800.0}


@pytest.mark.parametrize("few", [0, 100])
def test_a_mix_takes_the_smallest_keys_and_follows_given_weights(spark, monkeypatch, few):
    monkeypatch.setattr(mixing, "FEW_SOURCES", few)
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    rows = [(n, "ab"[n % 2] if n % 3 else None, " ".join(["word"] * (1 + n % 7)), 4.0 if n % 5 == 0 else None) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, good double")
    given = {"quality": F.col("good"), "share": 0.4}
    plan = mixing.plan_mix(docs, **given)
    found = mixing.mix_sources(docs, plan, quality=F.col("good")).collect()
    taken = {r.doc_id for r in found if r["__copies"]}
    assert len(found) == 600 and {r["__copies"] for r in found} == {0, 1}
    weight = F.coalesce("good", F.lit(1.0))
    keys = {r.doc_id: r.k for r in docs.select("doc_id", mixing.draw_key(F.col("doc_id"), weight, 17).alias("k")).collect()}
    for target in plan.collect():
        mine = sorted((keys[n], n, len(text.split())) for n, source, text, _ in rows if source == target.source)
        total, expected = 0, set()
        for _, n, size in mine:
            if total + size - target.target > size / 2:
                break
            total += size
            expected.add(n)
        assert taken & {n for _, n, _ in mine} == expected
    share = lambda good: sum(n in taken for n, *_, g in rows if (g is not None) == good) / sum((g is not None) == good for *_, g in rows)
    assert share(True) > 1.5 * share(False)


def test_a_mix_comes_near_its_targets(spark):
    texts = [prose(n, 5 + n % 50) for n in range(600)] + [None, "", "  "]
    sources = [("a", "b", "c", None)[n % 4 if n % 3 else 0] for n in range(603)]
    docs = frame(spark, texts, sources)
    plan = mixing.plan_mix(docs)
    found = mixing.mix_sources(docs, plan).collect()
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source] += r["__size"] * r["__copies"]
        target[r.source] = r["__target"]
        assert 0 <= r["__copies"] <= 2
    assert len(found) == 603
    assert all(abs(taken[s] - target[s]) <= 55 for s in target)
    assert {r["__copies"] for r in mixing.mix_sources(docs, plan).collect()} <= {0, 1, 2}


def test_packed_pieces_are_the_tokens_of_their_documents(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [None, "", "two  spaces", "tab\there <|endoftext|>", "<|endoftext|><|endoftext|> a  <|endoftext|>b", " lead\n\n x ", *(prose(n, 3 * n + 1) for n in range(40))]
    docs = frame(spark, texts).repartition(2)
    rows = packing.pack_documents(docs, lambda: packing.encoder_of(tokenizer_file), length=64, most_open=4).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        mine = sorted(pieces[doc], key=lambda r: r.piece)
        ids = [int.from_bytes(r.ids[a : a + 4], "little") for r in mine for a in range(0, len(r.ids), 4)]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in mine[1:]) and [r.piece for r in mine] == list(range(len(mine)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.15 * sum(r.length for r in rows) / 64 + 4


def same_groups(texts, similarity=0.8):
    """The least number of every group of near copies, by comparing all pairs."""
    sets = [frozenset(tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))) if (w := (t or "").split()) else None for t in texts]
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and least[a] < least[b] and len(x & y) >= similarity * len(x | y):
                    least[b], changed = least[a], True
    return least


def test_near_copies_are_grouped_as_by_comparing_all_pairs(spark):
    draw = random.Random(4)
    texts = [None, "", " ", "one", "one", "three short words", "three short words"]
    for seed in range(12):
        words = prose(seed, draw.choice([6, 60, 200])).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 100):
                changed[draw.randrange(len(words))] = "changed" + str(draw.random())
            texts.append("  ".join(changed) if copy % 2 else " ".join(changed))
    found = minhash.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(same_groups(texts)))
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)


def test_a_passage_repeated_in_one_text_hides_no_near_copy(spark):
    texts = []
    for seed in range(12):
        texts += [prose(seed, 100), " ".join([prose(seed, 100), *[prose(seed + 100, 15)] * 1000])]
    expected = same_groups(texts)
    assert expected == [n // 2 * 2 for n in range(24)]
    assert {r.doc_id: r.group_id for r in minhash.near_duplicates(frame(spark, texts)).collect()} == dict(enumerate(expected))


def test_a_copy_without_id_leaves_its_text_in_the_group(spark):
    words = prose(1, 100).split()
    rows = [(None, " ".join(words)), (None, prose(3, 100)), (1, " ".join([*words, "last"])), (2, " ".join([*words, "more"])), (3, " ".join(["some", *words])), (4, prose(2, 100))]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 1, False), (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)]


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(frame(spark, [])).count() == 0
