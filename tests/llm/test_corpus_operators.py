"""Each operator against a plain version of its rule, on small rows made up for the test."""

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.llm import archive_conversion, benchmark_decontamination, domain_rules, jaccard_join, license_scan, quality_classifier, sharding, source_mixing, substring_dedup, token_counts

SCHEMA = "doc_id long, text string, words string, key string"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("shard_pieces", [substring_dedup.SHARD_PIECES, 3])
def test_repeated_passages_go_from_later_documents(spark, shard_pieces):
    rng = random.Random(1)
    passages = [" ".join(f"p{k}w{rng.randrange(30)}" for _ in range(size)) for k, size in enumerate((12, 13, 20, 60))]
    rows = [(9, None), (10, ""), (11, " \t\n"), (None, passages[3])]
    for i in range(20, 60):
        own = [" ".join(f"o{i}x{rng.randrange(50)}" for _ in range(rng.randrange(15))) for _ in range(3)]
        rows.append((i, "\n".join([own[0], rng.choice(passages), own[1], rng.choice(passages), own[2]])))
    rows += [(70, rows[-1][1]), (70, rows[-1][1]), (71, "la " * 40), (72, "la " * 15 + "end")]
    first = {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    expected = []
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, *r.deduplicated) for r in substring_dedup.remove_repeats(_docs(spark, rows), shard_pieces=shard_pieces).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_benchmark_windows(spark):
    items = spark.createDataFrame([("a", "One two, three four five six seven eight nine ten eleven"), ("b", "Short item"), (None, "!!"), ("c", None)], "item_id string, text string")
    text = "so ONE two three four five six seven eight nine ten! and a short-item here"
    docs = _docs(spark, [(1, text), (1, text), (2, "one two three four five six seven eight nine"), (3, None), (4, "")])
    for size in (5_000_000, 1):  # one hash set, or several in turn
        got = {r.doc_id: r.leak for r in benchmark_decontamination.scan(docs, items, max_set_words=size).collect()}
        assert tuple(got[1]) == (16, [*range(1, 11), 13, 14], ["a", "b"])
        assert all(not got[i].hit_words for i in (2, 3, 4))
    assert sorted(r.doc_id for r in benchmark_decontamination.drop_contaminated(docs, items).collect()) == [2, 3, 4]
    cut = benchmark_decontamination.cut_contaminated(docs, items).where("doc_id = 1").first()
    assert cut.text.split() == ["so", "!", "and", "a", "-", "here"]


def test_license_notices(spark):
    rows = [(1, "Licensed UNDER the MIT\nlicense. " + "word " * 70 + "Apache License, Version 2.0; under the mit license"), (2, "mit licence under the"), (3, None), (4, ",,"),
            (5, "This work is licensed under the GNU General Public License, version 3."), (5, "x")]
    got = sorted((r.doc_id, *r.license) for r in license_scan.scan(_docs(spark, rows)).fillna("").collect() if r.doc_id != 3)
    assert got[0] == (1, 84, 3, 1, 80, "apache-2,mit", "apache-2,mit", 1.0)
    assert got[1][1:6] == (4, 0, None, None, "") and got[2][1] == 0
    assert {g[6] for g in got[3:]} == {"", "gpl-3"}


def test_usual_file_headers(spark):
    """The program's name is made up."""
    header = ("This file is part of Foo. Foo is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
    rows = [(1, header.format("General")), (2, header.format("Lesser General")), (3, isc), (4, "free software for the public, as published by the foundation")]
    got = {r.doc_id: r.license.labels for r in license_scan.scan(_docs(spark, rows)).collect()}
    assert got == {1: "gpl-family", 2: "gpl-family", 3: "isc", 4: ""}


def test_surface_rules_and_wording(spark):
    good = " ".join(f"plain{k % 25} text{k}" for k in range(40))
    bad = " ".join(f"#{k % 25}$ ***{k}" for k in range(40))
    docs = _docs(spark, [(1, good), (2, good + "\nline\nline"), (3, bad), (4, "a b c " * 40), (5, None), (6, "")])
    got = {r.doc_id: r for r in domain_rules.judge(docs, docs.where("doc_id < 3").select("doc_id")).collect()}
    assert (got[2].n_dup_lines, got[4].n_repeat_words, got[4].base_failed, got[5].n_words) == (1, 120, True, 0)
    assert got[3].n_symbols == bad.count("#") + bad.count("$") + bad.count("*")
    assert got[1].score > got[3].score and got[1].kept and not got[5].kept


def test_wording_depends_on_the_order_of_words(spark):
    """The shuffled text is made up for the test."""
    good = [f"plain{k % 25} text{k}" for k in range(40)]
    shuffled = " ".join(good).split()
    random.Random(3).shuffle(shuffled)
    docs = _docs(spark, [(1, " ".join(good)), (2, " ".join(good)), (3, " ".join(shuffled))])
    got = {r.doc_id: r.score for r in domain_rules.judge(docs, docs.where("doc_id < 3").select("doc_id")).collect()}
    assert got[1] == got[2] > got[3] + 0.1


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    assert not domain_rules.ratios(docs, docs).any()


def test_ordinal_model_on_held_out_rows(spark):
    rng = random.Random(2)
    kinds = [["awful", "nasty"], ["zzz!!", "qqq!!"], []]
    rows = [(i, " ".join([f"{rng.randrange(5000)}w" for _ in range(30)] + kinds[i % 3] * 2)) for i in range(1800)]
    docs = _docs(spark, [*rows, (1800, None), (1801, "")])
    grades = docs.where("doc_id < 1500").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    graded = quality_classifier.grade(docs, quality_classifier.fit(docs, grades, 3)).where("doc_id >= 1500").collect()
    right = [abs(r.quality.expected_grade - r.doc_id % 3) < 0.5 for r in graded if r.doc_id < 1800]
    assert len(graded) == 302 and np.mean(right) > 0.95


def test_no_ratings_no_grades(spark):
    docs = _docs(spark, [(1, "text"), (2, None)])
    model = quality_classifier.fit(docs, docs.select("doc_id", F.lit(None).alias("grade")), 3)
    assert model is None and all(r.quality.p_top is None for r in quality_classifier.grade(docs, model).collect())


def test_mixture_meets_targets(spark):
    totals = np.array([[900.0, 50.0], [30.0, 20.0]])
    shares = [0.5, 0.5], [0.7, 0.3]
    cells = spark.createDataFrame([(i, k, float(n), shares[0][i], shares[1][k]) for (i, k), n in np.ndenumerate(totals)], "a int, b int, n double, share_a double, share_b double")
    mixed = np.zeros((2, 2))
    for r in source_mixing.rake(cells, ["a", "b"]).collect():
        mixed[r.a, r.b] = r.n * r.factor
    assert mixed.sum() == pytest.approx(totals.sum())
    assert mixed.sum(1) / mixed.sum() == pytest.approx([0.5, 0.5]) and mixed.sum(0) / mixed.sum() == pytest.approx([0.7, 0.3])


def test_equal_sources_fare_alike(spark):
    docs = _docs(spark, [(i, "some words here") for i in range(200)]).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 100))
    axes = {"source": F.col("source")}
    mixed = source_mixing.mix(docs, {"source": (axes["source"], source_mixing.tempered_shares(docs, axes, 0.5)["source"])}).collect()
    assert len({r.mixing.source for r in mixed}) == 100 and all(r.mixing.weight == pytest.approx(1) for r in mixed)


def test_mixing_keeps_every_row(spark):
    docs = _docs(spark, [(i, "some words here") for i in range(40)] + [(None, None), (1, "")]).withColumn("source", F.when(F.col("doc_id") < 30, "big"))
    axes = {"source": F.col("source")}
    rows = source_mixing.mix(docs, {"source": (axes["source"], source_mixing.tempered_shares(docs, axes, 0.5)["source"])}).collect()
    assert len(rows) == 42 and {r.mixing.source for r in rows} == {"big", source_mixing.REST}
    assert all(0 < r.mixing.probability <= 1 for r in rows)


def test_tiny_source_does_not_thin_the_others(spark):
    rows = [(i, "some words here " * 50) for i in range(400)] + [(400, "word")]
    docs = _docs(spark, rows).withColumn("source", F.when(F.col("doc_id") < 400, F.concat(F.lit("s"), F.col("doc_id") % 20)))
    axes = {"source": F.col("source")}
    mixed = source_mixing.mix(docs, {"source": (axes["source"], source_mixing.tempered_shares(docs, axes, 0.9)["source"])})
    got = {r.doc_id: r.mixing for r in mixed.collect()}
    assert all(got[i].probability > 0.99 for i in range(400))
    assert got[400].sampled and got[400].repeats > 1.5


def test_slots_move_only_as_needed():
    sizes = {s: 10 + s % 7 for s in range(512)}
    first = sharding.assign(sizes, 8, 512)

    def load(m, n):
        return [sum(sizes[s] for s in m if m[s] == k) for k in range(n)]

    assert max(load(first, 8)) - min(load(first, 8)) <= 16
    grown = sharding.rebalance(first, sizes, 9)
    assert sum(grown[s] != first[s] for s in sizes) <= 1.2 * 512 / 9 and min(load(grown, 9)) > 0.9 * sum(sizes.values()) / 9
    assert set(sharding.rebalance(grown, sizes, 8).values()) == set(range(8))


def test_stored_map_is_edited(spark, tmp_path):
    docs, folder = _docs(spark, [(i, "text " * (i % 9)) for i in range(3000)]), str(tmp_path / "map")
    first = {r.slot: r.shard for r in sharding.keep_map(docs, folder, 4).collect()}
    assert {r.slot: r.shard for r in sharding.keep_map(docs, folder, 4).collect()} == first
    grown = {r.slot: r.shard for r in sharding.keep_map(docs, folder, 5).collect()}
    assert [p.name for p in sorted((tmp_path / "map").glob("version=*"))] == ["version=1", "version=2"]
    used = {r[0] for r in docs.select(sharding.virtual_slot(F.col("doc_id"))).distinct().collect()}
    assert set(grown.values()) == set(range(5)) and sum(grown[s] != first[s] for s in used) < len(used) / 3
    loads = sharding.place(docs, sharding.load_map(spark, folder)).groupBy("shard").agg(F.sum(sharding.text_bytes(F.col("text"))).alias("b")).toPandas()["b"]
    assert loads.max() < 1.05 * loads.mean()


def test_long_blank_stretches_count_like_short_ones():
    import base64

    import tiktoken

    # A made-up rank file: all bytes, and stretches of two, four and eight spaces.
    tokens = [bytes([b]) for b in range(256)] + [b" " * n for n in (2, 4, 8)]
    encoding = token_counts._encoding(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    assert isinstance(encoding, tiktoken.Encoding)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "'s", "1", ".", " " * rng.randrange(1, 30), "\n", "\u2003", "é"]) for _ in range(20))
        assert token_counts.count_tokens(text, encoding, 3) == len(encoding.encode_ordinary(text))
    assert token_counts.count_tokens("a" + " " * 2_000_000 + "b", encoding) == 250_005


def test_length_sums(spark):
    lengths = [0, 0, 3, 5, 5, 12]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).cache()
    assert {r.n_tokens: r.truncated_total for r in histogram.collect()} == {n: sum(min(n, x) for x in lengths) for n in set(lengths)}
    assert {r.context_limit: (r.n_cut, r.n_left) for r in token_counts.totals_at(histogram, [4, 100]).collect()} == {4: (3, 15), 100: (0, 25)}
    assert token_counts.length_quantile(histogram, 0.5) == 3


@pytest.mark.parametrize("version", [1, 2])
def test_archive_round_trip(spark, tmp_path, version):
    """The archives are made up for the test."""
    more = {1: "", 2: "200 - - 0 a.arc "}[version]
    about = f"{version} 0 Made\nfields\n\n"
    bodies = [b"same", b"", b"same", "ä\r\n\r\nb".encode()]
    content = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain {more}{len(about)}\n{about}".encode()
    for k, body in enumerate(bodies):
        block = b"HTTP/1.0 200 OK\r\n\r\n" + body
        content += f"http://a/{k} b 1.2.3.4 2020010100000{k} text/html {more}{len(block)}\n".encode() + block + b"\n"
    archives = spark.createDataFrame([("a", bytearray(gzip.compress(content))), ("b", None)], "archive string, content binary")
    assert archive_conversion.convert(archives, f"file://{tmp_path}/warc") == 4
    rows = sorted(archive_conversion.read_warc(spark, f"file://{tmp_path}/warc").collect(), key=lambda r: r.warc_date)
    assert [r.record_type for r in rows] == ["revisit", "response", "response", "response"]
    assert rows[0].refers_to == rows[2].record_id and rows[0].url == "http://a/0 b"
    assert [r.payload_bytes for r in rows] == [len(b) for b in bodies]
    assert rows[1].payload_digest == archive_conversion.digest(b"") and hashlib.sha1(b"").hexdigest()[:4] == "da39"


def test_damaged_archives():
    """Archives made up for the test: a broken header line, an unknown version, and a description that is kept."""
    about = b"7 0 Made\nfields\n\n"
    record = lambda name, body: b"http://a/%s 1.2.3.4 20200101000000 text/plain %d\n%s\n" % (name, len(body), body)
    content = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about + record(b"1", b"one")
    content += b"http://a/2 1.2.3.4 2020 text/plain x\nlost\nlines 12\n" + record(b"3 4", b"three\n\nlines") + b"http://a/5 1.2.3.4 20200101000000 text/plain 99\ncut"
    found = list(archive_conversion.read_arc(content))
    assert [(c.url, c.block) for c in found] == [("filedesc://a.arc", about), ("http://a/1", b"one"), ("http://a/3 4", b"three\n\nlines")]
    info = gzip.decompress(archive_conversion.to_warc(found[0], None))
    assert info.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and b"WARC-Filename: a.arc" in info and about in info


def test_other_columns_may_have_any_name(spark):
    names = ["a.b", "_found", "_key", "_spans", "_known_id", "_before", "_within", "carried_columns", "id", "words", "size", "n", "label", "weight", "row", "`q`"]
    texts = [(1, "under the mit license " * 9), (2, "under the mit license " * 9), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, *names, t) for i, t in texts], ["doc_id", *names, "text"])
    bench = spark.createDataFrame([("x", "no such words")], "item_id string, text string")
    model = quality_classifier.fit(docs, docs.select("doc_id", F.lit(1).alias("grade")), 3)
    axes = {"source": F.col("label")}
    placed = sharding.place(docs, spark.createDataFrame([(k, k % 2) for k in range(sharding.VIRTUAL_SLOTS)], "slot int, shard int"))
    results = {
        "license": license_scan.scan(docs), "leak": benchmark_decontamination.scan(docs, bench), "quality": quality_classifier.grade(docs, model),
        "deduplicated": substring_dedup.remove_repeats(docs), "place_in_shard": sharding.number_in_shard(placed, ["doc_id"]),
        "mixing": source_mixing.mix(docs, {"source": (axes["source"], source_mixing.tempered_shares(docs, axes, 0.5)["source"])}),
        None: benchmark_decontamination.cut_contaminated(docs, bench),
    }
    for added, result in results.items():
        rows = result.collect()
        assert len(rows) == 4 and all([r[c] for c in names] == names for r in rows), added
        assert added is None or added in result.columns
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == 3
