"""Corpus operators on small made-up texts, with nulls, repeats, clashing columns and no rows."""

from __future__ import annotations

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sextant.llm import (
    decontamination, language, licenses, lines, packing, quality, revisits, sharding, simhash,
    toxicity)
from sextant.llm.common import fit_logistic

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, fp string, words string")
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("ru", "sa", "to") for c in
         ("n", "r", "st", "ve", "x")]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [None, "", " \n\t ", "two words", prose(1, 40), prose(1, 40), prose(2, 9000),
             "a " * 30, "*** ||| " * 20, "Ünïcode straße 中文 café’s l'été", prose(3, 60) + "\n"
             + prose(4, 55), prose(5, 30) + "\n" + prose(4, 55)]
    found = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None) for i, t in enumerate(texts)]
    return [(*r, None, "x", "y", "z") for r in [*found, found[4], (None, prose(9, 20), None, None)]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_operator_takes_odd_and_empty_tables(spark, docs, nothing):
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    benchmark = spark.createDataFrame([(1, None), (None, prose(3, 30)), (2, "")],
                                      "item_id long, text string")
    tokenizer = packing.read_tokenizer()
    for table, n in ((docs, docs.count()), (nothing, 0)):
        assert quality.judge(table).count() == n
        assert sharding.shard_documents(table).count() == n
        assert language.identify(table, language.train(table)).count() == n
        assert simhash.near_duplicates(table).count() == n
        assert licenses.license_notices(table).count() == n
        assert lines.remove_repeats(table).count() == n
        assert toxicity.score_documents(table, toxicity.train(table, labels)).count() == n
        assert packing.pack_documents(table, tokenizer).where("piece = 0").count() == n
        left = decontamination.without_benchmark(table, benchmark)
        assert left.columns == table.columns and left.count() == n - bool(n)


def test_quality_counts_equal_a_plain_count(docs, rows):
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(grams)
        repeated = {j for i, g in enumerate(grams) if times[g] > 1 for j in range(i, i + 5)}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_outliers_of_small_sources_are_judged_by_larger_pools(spark):
    """A few texts of symbols among prose: in a large source, a small one, and a small language."""
    def text(seed: int, odd: bool) -> str:
        return prose(seed, 60).replace(" ", "#$%&|<>* " if odd else " ")

    groups = [("en", "big", 200), ("en", "tiny", 8), ("xx", "few", 6), (None, None, 3)]
    rows = [(1000 * g + i, text(1000 * g + i, i == 1), lang, source)
            for g, (lang, source, n) in enumerate(groups) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert not any(r["base_failed"] or r["distance"] is None for r in found.values())
    assert [i for i in sorted(found) if not found[i]["kept"]] == [1, 1001, 2001, 3001]


def test_outlier_estimates_equal_sorted_nearest_rows(spark):
    """Two pools with a seventh of outliers, against steps that sort all distances."""
    rng = np.random.default_rng(3)
    data = {k: np.concatenate([rng.normal(0, 1, (600, 4)) @ rng.normal(0, 1, (4, 4)),
                               rng.normal(9, 1, (100, 4))]) for k in ("a", "b")}
    found = quality.nearest_estimates(spark.createDataFrame(
        [([k], *map(float, x)) for k, rows in data.items() for x in rows],
        "pool array<string>, x0 double, x1 double, x2 double, x3 double")).collect()
    assert len(found) == 2
    for row in found:
        x = data[row["pool"][0]]
        near, dets = x[:600], []  # the planted bulk is a good start
        for _ in range(30):
            cov = np.cov(near.T, bias=True) + np.diag(np.square(quality.FLOOR))
            dets.append(np.linalg.slogdet(cov)[1])
            gap = x - near.mean(axis=0)
            near = x[np.argsort((gap @ np.linalg.inv(cov) * gap).sum(axis=1))[:525]]
        assert row["log_det"] == pytest.approx(min(dets), abs=0.15)


def test_shards_are_gapless_and_even_and_maps_change_little(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(
        F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    placed = sharding.shard_documents(docs, shards=4, slots=512).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    slots = sharding.slot_sizes(sharding.sized_records(docs, 512)).cache()
    first = sharding.edit_slot_map(slots, 4).cache()
    grown = sharding.edit_slot_map(slots, 5, 2, first).toPandas()
    both = grown.merge(first.toPandas(), on="virtual_slot").merge(
        slots.toPandas(), on="virtual_slot")
    assert len(both) == slots.count()
    moved = both["bytes"][both["shard_x"] != both["shard_y"]].sum()
    assert moved < 0.23 * both["bytes"].sum()


def test_token_pieces_equal_the_tokenizer(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, packing.read_tokenizer()).toPandas()
    for doc_id, text, *_ in rows[:12]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = packed[packed["doc_id"] == doc_id].drop_duplicates("piece").sort_values("piece")
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[k:k + 4096])
                                             for k in range(0, len(ids), 4096)]
    ends = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"].cumsum()
    assert (ends - packed["length"] == packed["offset"]).all() and ends.max() <= 4096


def test_two_smaller_pieces_replace_the_smallest():
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 0]


@pytest.mark.parametrize("limit", [4096, 3])
def test_fingerprint_components_equal_all_pairs(spark, limit):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in prints[:8]:
        for _ in range(6):
            prints.append(prints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
                          if rng.random() < 0.5 else base ^ 15 << rng.randrange(60))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long"),
                                      posting_limit=limit).collect()

    def groups(pairs):
        parent = {s: s for s in signed}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[max(top(a), top(b))] = min(top(a), top(b))
        return {s: top(s) for s in signed}

    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert groups([(r["a"], r["b"]) for r in links]) == groups(near)


def test_repeated_passages_go_and_first_ones_stay(docs):
    found = {r["doc_id"]: r["text"] for r in lines.remove_repeats(docs).collect()}
    assert found[10] == prose(3, 60) + "\n" + prose(4, 55)
    assert found[11] == prose(5, 30)
    assert found[4] == found[5] == prose(1, 40)


def test_a_passage_that_repeats_inside_a_text_keeps_its_first_occurrence(spark):
    a, b, c = (prose(50 + i, 25) for i in range(3))
    texts = [[a] * 6, [b, c] * 3, [a, a, c], [b, c, "end"]]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in lines.remove_repeats(docs).collect()}
    assert got == {0: [a, a], 1: [b, c, b], 2: [c], 3: ["end"]}


def test_passage_of_short_lines_is_cut_to_its_last_line():
    passage = "\n".join(prose(20 + i, 20) for i in range(4))
    spans = [(a, b) for a, b, *_ in lines.windows("own\n" + passage + "\nother")]
    assert (1, 3) in spans and (2, 4) in spans


def test_license_phrases_and_containment():
    found = licenses.scan("Licensed under the Apache License, Version 2.0. All rights reserved; cc by cc-by")
    assert found["base_labels"] == "cc-by,reserved" and found["n_base"] == 3
    assert (found["first_word"], found["last_word"]) == (8, 13)
    assert found["labels"] == "apache-2.0,cc-by,reserved"
    assert len([n for n in found["notices"] if n["label"] == "apache-2.0"]) == 1


def shortest_example(wording: str) -> str:
    """A text that ``wording`` matches: first alternatives, without what is optional."""
    wording = wording.replace(r"(?: \S+){1,200}?", " x").replace(r"\d", "1")
    while "(?:" in wording:
        wording = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], wording)
    return re.sub(r"\\", "", re.sub(r"[^\]]\?", "", re.sub(r"\[(.)[^\]]*\]", r"\1", wording)))


def test_every_license_rule_is_reached():
    for rule in licenses.rules():
        text = shortest_example(rule.pattern.pattern[len("(?<= )"):-len("(?= )")])
        assert rule.pattern.search(f" {text} "), (rule, text)
        assert rule.keywords & set(text.encode().split()), (rule, text)


@pytest.mark.parametrize("name, label", [
    ("LGPLv3", "lgpl-3.0"), ("LGPL3", "lgpl-3.0"), ("LGPLv2.1", "lgpl-2.1"), ("GPL2", "gpl-2.0"),
    ("GPL3", "gpl-3.0"), ("AGPLv3", "agpl-3.0"), ("AGPL3", "agpl-3.0")])
def test_short_license_names_are_enough(name, label):
    found = licenses.scan(f"This tool is released under {name}")
    assert found["labels"] == label and found["score"] == 0.95


@pytest.mark.parametrize("text, labels", [
    ("It runs on an Apache 2.4 web server", ""), ("Apache HTTP Server 2.0", ""),
    ("GNU Lesser General Public License version 2", "gpl,lgpl-2.0"),
    ("GNU Lesser General Public License, version 2.1 or later", "gpl,lgpl-2.1"),
    ("the Artistic License 1.0", "artistic-1.0"), ("the Artistic License", "artistic"),
    ("licensed under the GPL", "gpl"), ("a BSD license", "bsd"), ("GFDL", "gfdl"),
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"),
    ("you can redistribute it under the same terms as Perl itself", "perl"),
    ("see https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
     "except in compliance with the License.", "apache-2.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software", "mit"),
    ("Redistribution and use in source and binary forms are permitted. Neither the name of the "
     "author", "bsd-3-clause"),
    ("This file is not released under the GPL", ""), ("a common license to open the gate", "")])
def test_licenses_are_told_apart(text, labels):
    assert licenses.scan(text)["labels"] == labels


def test_license_base_counts_equal_a_plain_search():
    """Random words, many of them parts of the phrases, with odd separators between them."""
    rng = random.Random(8)
    pool = ["cc", "by", "CC", "general", "public", "License", "all", "rights", "reserved", "é", "x1"]
    for _ in range(300):
        text = "".join(rng.choice(pool) + rng.choice([" ", "-", "\n", ", "]) for _ in range(60))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items()
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        found = licenses.scan(text)
        assert (found["n_words"], found["n_base"]) == (len(words), len(places))
        assert found["base_labels"] == ",".join(sorted({label for _, label in places}))
        starts = [i for i, _ in places]
        assert (found["first_word"], found["last_word"]) == (
            min(starts, default=None), max(starts, default=None))


def test_segments_equal_the_best_sums():
    rng = np.random.default_rng(5)
    for _ in range(50):
        scores = rng.normal(-0.3, 1, 30)
        best = max(scores[a:b].sum() for a in range(30) for b in range(a + 1, 31))
        found = toxicity.segments(scores)
        assert found[0][2] == pytest.approx(best)
        spans = sorted(found)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_a_million_words_are_scanned_in_seconds():
    # Positive scores that start ever lower and end ever higher used to be compared with all before.
    for drift in (-0.5, 0.0, 0.5):
        scores = np.random.default_rng(0).normal(drift, 1, 1_000_000)
        began = time.monotonic()
        toxicity.segments(scores)
        assert time.monotonic() - began < 30


def test_toxic_texts_score_higher_than_clean_ones(spark):
    # Words and labels are made up for the test.
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = prose(i, 120).split()
        if i % 4 == 0:
            at = rng.randrange(100)
            words[at:at + 10] = rng.choices(["vexolt", "grubnak", "snarvit"], k=10)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scored = toxicity.score_documents(docs, model).where("crc32(cast(doc_id as string)) % 5 = 0").collect()
    toxic, clean = ([r.score for r in scored if (r.doc_id % 4 == 0) == kind] for kind in (True, False))
    assert min(toxic) > max(clean) and min(toxic) >= 0.5 > max(clean)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {
        t for i, t, toxic in rows if not toxic}


def test_learns_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.identify(docs.where("doc_id % 4 = 0"), language.train(
        docs.where("doc_id % 4 > 0"))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()


def test_confidence_is_learnt_from_every_text(spark):
    # Texts and languages are made up for the test.
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'aa', 'bb') AS lang",
        "concat(if(id % 2 = 0, 'kalo mira ', 'wexu tqyz '), id % 500) AS text")
    read = []
    fit = language.fit_leads
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "fit_leads", lambda rows: read.append(rows.count()) or fit(rows))
        model = language.train(docs)
    assert read == [30_000]
    assert model["slope"] > 0 and all(np.isfinite(model["limits"]))


def test_leads_are_fitted_like_on_one_machine(spark):
    rng = np.random.default_rng(5)
    lead = rng.exponential(0.5, 400)
    right = rng.random(400) < 1 / (1 + np.exp(1 - 6 * lead))
    rows = spark.createDataFrame([(float(x), bool(y)) for x, y in zip(lead, right)],
                                 "lead double, right boolean")
    assert language.fit_leads(rows) == pytest.approx(
        fit_logistic(np.append(lead, 0.0), np.append(right, 0.5)), rel=1e-6)


def test_every_text_shapes_the_latent_space(spark):
    docs = decontamination.with_terms(spark.range(60_000).selectExpr(
        "id AS doc_id", "concat('word', id % 300, ' other', id % 300) AS text"))
    terms = decontamination.TermMemo().of_words([f"word{i}" for i in range(300)])
    latent = decontamination.latent_terms(docs)
    assert (np.abs(latent[terms]).max(axis=1) > 0).all()


def test_leaks_are_found_inside_other_text(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 20 + i)) for i in range(8)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(i, prose(200 + i, 150 + i) + (
        " " + prose(100 + i, 20 + i) + " " if i < 8 else " ") + prose(300 + i, 90))
        for i in range(40)], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, items).where("shared = 1").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(8)}


def test_places_with_too_little_of_an_item_are_no_candidates():
    rng = np.random.default_rng(4)
    latent = rng.standard_normal((decontamination.TERMS, decontamination.RANK), dtype=np.float32)
    item = np.arange(100, 140)
    texts = [np.concatenate([rng.integers(1000, 9000, 200), part, rng.integers(1000, 9000, 200)])
             for part in (item[:20], item, item[10:])]
    holds = np.zeros((decontamination.TERMS, 1), dtype=np.uint8)
    holds[item] = 1
    found = decontamination.candidates(
        np.concatenate(texts), np.array([len(t) for t in texts]), latent, [item],
        decontamination.item_windows(latent, [item]), {24: holds})
    assert {text for text, _, _ in found} == {1, 2}


def altered_items(spark, alter) -> tuple:
    """Matches of 40 items of 30 to 49 words in texts that hold them altered, as id pairs."""
    rng = random.Random(11)  # all words are made up for the test

    def some(count: int) -> list[str]:
        return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(count)]

    items = [some(30 + i % 20) for i in range(40)]
    texts = [some(60 + i % 4) + alter(words, some) + some(90) for i, words in enumerate(items)]
    texts += [some(200) for _ in range(100)]
    found = decontamination.benchmark_matches(*[spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string")
        for name, rows in (("doc_id", texts), ("item_id", items))]).collect()
    return {(r["doc_id"], r["item_id"]) for r in found}, {(i, i) for i in range(40)}


def test_items_without_their_opening_are_found(spark):
    found, planted = altered_items(spark, lambda words, some: words[len(words) // 4:])
    assert found == planted


def test_reworded_items_are_found(spark):
    found, planted = altered_items(spark, lambda words, some: [
        some(1)[0] if i % 5 in (1, 3) and i < 0.6 * len(words) else w for i, w in enumerate(words)])
    assert found == planted


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "response", "http://A.org/x?utm_source=f", 10, {"ETag": "1", "Age": "0"}, "one"),
            (2, "response", "https://a.org/x#top", 20, {"ETag": "2"}, "two"),
            (3, "revisit", "a.org/x/", 15, {"etag": "1", "Age": "5", "Content-Length": "0"}, None),
            (4, "revisit", "a.org/x", 25, {"etag": "1"}, None),
            (5, "revisit", "a.org/x", 5, None, None), (6, "revisit", None, 5, None, None)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, url string, at long, "
                                    "headers map<string,string>, payload string").withColumns(
        {"captured_at": F.timestamp_seconds("at"), "payload_digest": F.lit(None).cast("string")})
    found = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: r["status"] for k, r in found.items()} == {
        3: "resolved", 4: "changed", 5: "no_response", 6: "no_response"}
    assert found[3]["payload"] == "one" and found[3]["headers"] == {"etag": "1", "age": "5"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
