"""The corpus operators on small made-up texts, with nulls, empty and repeated rows and clashing names."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import (
    decontaminate, dedup, language, language_model, licenses, line_rules, mixture, quality, shingles, token_files, url_filter)
from landfall.llm.tables import written
from landfall.session import new_run_dir

DOCUMENTS = "doc_id long, text string, source string, n_words string, score string"
SYLLABLES = ("ba", "ko", "ri", "tu", "mel", "san", "dor", "vi", "ne", "lu", "pa", "gri")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def table(spark, texts, source="s"):
    """Documents with two columns whose names the operators use for results."""
    return spark.createDataFrame([(i, text, source, "given", "given") for i, text in enumerate(texts)], DOCUMENTS)


def rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_passages_are_found_wherever_they_start(spark):
    items = [(1, prose(1, 30)), (2, "Only Four, short words!"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    ten = " ".join(prose(1, 30).upper().split()[7:17])
    texts = [f"{prose(2, 21)} {ten} {prose(3, 9)}", f"{prose(4, 9)} {' '.join(ten.split()[:9])} x", "so only four short words here",
             None, "", "...", prose(5, 400)]
    documents = table(spark, texts)
    got = rows(decontaminate.find_passages(documents.unionByName(documents.where("doc_id = 0")), benchmark))
    assert [(got[i]["n_hit"], got[i]["hit_items"]) for i in range(7)] == [
        (10, ["1"]), (0, []), (4, ["2"]), (0, []), (0, []), (0, []), (0, [])]
    assert got[0]["hit_spans"][0]["start"] == 21 and got[3]["n_words"] == 0
    kept = decontaminate.clean_documents(documents, benchmark)
    assert kept.columns == documents.columns and {row["doc_id"] for row in kept.collect()} == {1, 3, 4, 5, 6}
    assert decontaminate.find_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(documents.limit(0), benchmark).count() == 0


def test_passages_match_brute_force(spark):
    """A text made of benchmark text, passages that many items share, and rows that repeat a doc_id."""
    common = prose(11, 25)
    items = [f"{prose(12, 400)} {common}", f"{common} {prose(13, 30)}", common, " ".join(common.split()[3:9]), "one", None]
    texts = [items[0], " ".join([items[1], items[0]] * 3), f"one {common[:60]}", prose(14, 50), common.upper(), None]
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) for text in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = rows(decontaminate.find_passages(table(spark, texts), benchmark))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, held = set(), set()
        for item, own in enumerate(split):
            size = min(10, len(own))
            runs = {tuple(own[at:at + size]) for at in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in runs:
                    hit.update(range(at, at + size))
                    held.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["hit_items"]) == (len(words), len(hit), sorted(held))


def brute_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return [(len(own), component) for own, component in zip(sets, group, strict=True)]


def test_near_duplicates_match_brute_force(spark):
    base = prose(11, 150).split()
    chain = [" ".join([*[f"new{k}" for k in range(step)], *base[step:]]) for step in (0, 10, 20, 30, 40)]
    texts = [*chain, " ".join(base).upper(), "a b", "A  b", "a b c", None, "", " \n", prose(12, 80), prose(13, 80)]
    documents = table(spark, texts)
    got = rows(dedup.near_duplicates(documents))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == brute_groups(texts)
    kept = dedup.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and {row["doc_id"] for row in kept.collect()} == {0, 6, 8, 9, 10, 11, 12, 13}
    assert dedup.near_duplicates(documents.limit(0)).count() == 0


def test_a_delivery_loaded_twice_stays_once(spark):
    documents = table(spark, [prose(1, 40), prose(2, 40), prose(1, 40), None, ""])
    kept = dedup.drop_near_duplicates(documents.unionByName(documents))
    assert kept.columns == documents.columns and sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 3, 3, 4, 4]


def test_documents_of_crowded_keys_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(dedup, "CROWD", 3)
    passage, copied = prose(60, 70), prose(61, 90).split()
    quoting = [f"{passage} {prose(100 + i, 25 + i)}" for i in range(25)]
    copies = [" ".join([*copied[: 3 * i], f"edit{i}", *copied[3 * i + 1 :]]) for i in range(25)]
    almost = [" ".join([*copied[:k], *prose(200 + k, 90 - k).split()]) for k in range(70, 88, 3)]
    texts = [*quoting, *copies, *almost, quoting[3], " ".join(quoting[5].split()[2:])]
    got = rows(dedup.near_duplicates(table(spark, texts)))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == brute_groups(texts)


def test_documents_that_share_most_of_a_template_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(dedup, "CROWD", 5)
    texts = [f"{prose(7, 80)} {prose(100 + i, 25)}" for i in range(40)] + [f"{prose(7, 80)} {prose(100, 24)} end"]
    sets = written(table(spark, texts).select("doc_id", "text").mapInPandas(dedup._shingle_sets, "doc_id long, shingles array<long>"), "t-sets")
    together = spark.range(41).selectExpr("0L as key", "id as doc_id", "101L as n_shingles")
    assert {row["doc_id"] for row in dedup._spread_crowds(together, sets).collect()} == {0, 40}
    assert [row["component_id"] for row in dedup.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()] == [*range(40), 0]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    random.Random(1).shuffle(links)
    got = {row["node"]: row["component"] for row in dedup.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_line_rules_count_and_remove_boilerplate(spark):
    footer = "Read  more at site 12"
    texts = [f"{prose(20 + i, 60)}\n{footer.replace('12', str(i))}" for i in range(6)]
    texts += [None, "", "a b c\na b c\na b c d", " ".join(["x y z"] * 40), prose(40, 60), " \n".join([prose(41, 60)] * 2)]
    documents = table(spark, texts)
    judged = rows(line_rules.judge_documents(documents, most_documents=4))
    assert [judged[i]["removed_words"] for i in range(7)] == [0, 5, 5, 5, 5, 5, 0]
    assert [judged[i]["kept"] for i in range(12)] == [True] * 6 + [False] * 4 + [True, False]
    assert (judged[8]["n_dup_lines"], judged[8]["n_repeat_words"], judged[9]["n_repeat_words"], judged[6]["n_words"]) == (1, 9, 120, 0)
    assert line_rules.judge_documents(documents.limit(0)).count() == 0
    many = " ".join(prose(50, 500).split() * 2)  # more repeated windows than are looked up one by one
    assert rows(line_rules.judge_documents(table(spark, [many])))[0]["n_repeat_words"] == 1000


@pytest.mark.parametrize("size", [100, 1000])
def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark, size):
    notice, passage = "Read more below", prose(80, 25)
    texts = [f"{prose(1000 + i, 60)}\n{notice if i % 10 == 0 else ''}\n{'Yes.' if i % 50 == 1 else ''}\n{passage if i < 12 else ''}"
             for i in range(size)]
    judged = rows(line_rules.judge_documents(table(spark, texts)))
    wanted = {i: 3 * (i % 10 == 0 and size > 100) + 25 * (i < 12) for i in range(1, size)}
    assert {i: judged[i]["removed_words"] for i in wanted} == wanted and judged[0]["removed_words"] == 0


def test_mixture_meets_targets(spark):
    parts = [table(spark, [prose(i, 5 + i % 40) for i in range(200)], source) for source in ("a", "b", None)]
    documents = parts[0].unionByName(parts[1].limit(20)).unionByName(parts[2]).unionByName(table(spark, [None, ""], "a"))
    plan = mixture.plan_mixture(documents).collect()
    for source in {(row["source_size"], row["target"]) for row in plan}:
        own = [row for row in plan if (row["source_size"], row["target"]) == source]
        assert abs(sum(row["taken"] for row in own) - own[0]["target"]) <= 0.05 * own[0]["target"] + 45
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) and all(0 <= at <= 1 for at in row["positions"]) for row in plan)
    assert sorted(plan) == sorted(mixture.plan_mixture(documents.repartition(7)).collect())
    mixed = mixture.mix_documents(parts[0])
    assert mixed.columns == parts[0].columns and mixed.count() >= 200
    assert mixture.plan_mixture(documents.limit(0)).count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    texts = ["Hello,  world. It's  fine ", None, "", " a\n b\t\tc .d", "x<|endoftext|> y", "é\u00a0ü \u2003z, ..", "nul\0 byte", prose(60, 9000)]
    manifest = token_files.write_token_files(table(spark, texts).repartition(3), new_run_dir(spark, "t-tokens"), path)
    got, start = rows(token_files.read_token_files(manifest)), 0
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    assert token_files.token_index(table(spark, texts).limit(0)).count() == 0


def test_plain_words_go_straight_to_the_merges(monkeypatch):
    """Ids equal those of the whole text, and only pieces with other characters take the tokenizer's general way."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    encoder, general = token_files.Encoder(path), []
    plain = ["Über den Fluß*** x2,5 (a+b)&&& end.\nNext", "Ωμέγα Жизнь ƀǅ. __init__ #12", "a\nb. 7up\n", "\n"]
    odd = ["don't a'b 'll", "x  y", "e\u0301 ½ ² x² 日本", "a \n b\n\nc", "\x7f\x01 \u00ad"]
    usual = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: general.extend(texts) or usual(texts))
    for text, ids in zip([*plain, *odd], encoder([*plain, *odd]), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text
    assert {"Über", " Fluß***", " (a+b)&&&", " end.\nNext", " Жизнь"}.isdisjoint(general) and " a'b" in general


def test_pipeline_writes_tokens_in_training_order(spark):
    documents = table(spark, [prose(i, 20 + i % 7) for i in range(60)], "a").unionByName(table(spark, [prose(99, 900)], "b"))
    mixed = written(corpus_pipeline.mix_sources(spark, documents, ""), "t-mixed")
    order = [row["doc_id"] for row in mixture.mix_documents(documents).collect()]
    index = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    assert [row["doc_id"] for row in index] == order and order != sorted(order)


def test_a_sequence_is_read_alone(spark):
    """Any sequence can be taken from a memory-mapped file without reading those before it."""
    documents = table(spark, [prose(i, 3000) for i in range(6)])
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    manifest = token_files.write_token_files(documents.coalesce(1), new_run_dir(spark, "t-tokens"), path).collect()
    every = np.concatenate([ids for file in sorted(manifest) for _, ids in token_files._documents_of(file["path"])])
    start = 0
    for file in sorted(manifest):
        ids, mask = token_files.read_sequence(file["path"], 1)
        begin = start + token_files.SEQUENCE
        assert (ids[mask] == every[begin : begin + token_files.SEQUENCE][: mask.sum()]).all() and mask.any()
        start += file["n_ids"]


def test_url_rules(spark):
    urls = ["https://A.example.NET/en/1?q", "http://example.net/de/", "http://notexample.com/de/x", "x://b.example.com/de/#a", "http://a.org/fr",
            "http://net", "example.net/en/", None, "", "http://best-casino.org/", "http://a.org/x.example.com/de/"]
    pages = spark.createDataFrame([(i, url, "given") for i, url in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    got = rows(url_filter.judge_urls(pages, url_filter.rule_table(spark)), "page_id")
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(12)] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("example.com/de/", "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), ("example.net/en/", "allow")]
    assert (got[0]["host"], got[0]["path"], got[7]["host"]) == ("a.example.net", "/en/1", "")
    assert url_filter.judge_urls(pages.limit(0), url_filter.rule_table(spark)).count() == 0


def test_unwanted_words_match_in_any_case_at_every_break(spark):
    blocked = ["http://a.org/Casino/", "http://a.org/casino+win", "http://a.org/x%20POKER%2Fy", "http://a.org/best/Online_Pharmacy.html",
               "http://roulette.a.org/", "http://a.org/(pills)", "http://a.org/adserver"]
    allowed = ["http://a.org/casinova", "http://a.org/pharmacy/", "http://a.org/%C3%A9poker", "http://a.org/essex/chat", "http://a.org/"]
    pages = spark.createDataFrame(list(enumerate([*blocked, *allowed])), "page_id long, url string")
    got = rows(url_filter.judge_urls(pages, url_filter.rule_table(spark)), "page_id")
    assert [got[i]["verdict"] for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_vectors_of_many_short_texts_come_in_small_blocks():
    runs = list(shingles.blocks(["a"] * 700, language.BLOCK_TEXTS))
    assert [first for first, _ in runs] == [0, 256, 512] and sum(len(part) for _, part in runs) == 700


def test_languages_and_missing_texts(spark):
    kinds = {"en": "the and of with that was ".split(), "fr": "le de une pour être où ".split()}
    texts = [(i, " ".join(random.Random(i).choices(kinds[lang], k=30)), lang) for i in range(60) for lang in [("en", "fr")[i % 2]]]
    examples = spark.createDataFrame([*texts, (60, None, "en"), (61, "the", None)], "doc_id long, text string, lang string")
    model = language.train(examples)
    asked = table(spark, ["that was the end of the day", "une autre où être", None, "", "12 34 !"])
    got = rows(language.predict_languages(asked, model))
    assert [got[i]["lang_pred"] for i in range(5)] == ["en", "fr", "und", "und", "und"]
    assert language.train(examples.limit(0)) is None
    assert {row["lang_pred"] for row in language.predict_languages(asked, None).collect()} == {"und"}


def test_licences_are_found_in_any_place(spark):
    notice = licenses.NOTICES["BSD-text"]
    texts = [f"{prose(70, 37)} {notice.upper()} {prose(71, 200)}", "all RIGHTS reserved.", "All rights were reserved", None, "",
             f"{prose(72, 50)}\nReleased under the MIT License.", prose(73, 5000), " ".join(notice.split()[:10])]
    found = sorted((row["doc_id"], row["license"]) for row in licenses.find_notices(table(spark, texts)).collect())
    assert found == [(0, "BSD-text"), (1, "Proprietary"), (5, "MIT")]


def test_usual_wordings_and_full_texts_of_licences_are_found(spark):
    full = licenses.all_notices()["MPL-2.0-full"][0]
    wanted = {
        "Licensed under the MIT license.": {"MIT"}, "available under CC BY-SA 4.0": {"CC-BY-SA-4.0"}, "It is under the ISC License": {"ISC"},
        "Dual licensed under the GNU General Public License, version 3": {"GPL-3.0"}, licenses.NOTICES["LGPL-text"]: {"LGPL-text"},
        "SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"}, "// SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0"},
        "License: MIT": {"MIT"}, "The MIT License (MIT)": {"MIT"}, "it is MIT licensed": {"MIT"}, "CC BY-SA 4.0": {"CC-BY-SA-4.0"},
        "He lost his license. MIT took him.": set(), f"Copyright 1999 A. Nobody. All rights reserved. {licenses.NOTICES['BSD-text']}": {"BSD-text"},
        licenses.NOTICES["GPL-text"]: {"GPL-text"}, "released under CC0": {"CC0-1.0"}, "under the mitten": set(), full: {"MPL-2.0-full"}}
    found = {i: set() for i in range(len(wanted))}
    for row in licenses.find_notices(table(spark, [f"{prose(90, 40)} {text} {prose(91, 40)}" for text in wanted])).collect():
        found[row["doc_id"]].add(row["license"])
    assert list(found.values()) == list(wanted.values())


def test_bands_miss_no_notice_in_the_longest_window():
    for (_, step), group in licenses.Notices(licenses.all_notices()).groups.items():
        for _, own in group["notices"]:
            shared = licenses.LEAST_CONTAINED * len(own)
            if len(own) > step // 2:  # notices that repeat their own wording have fewer shingles
                assert (1 - shared / (2 * step + len(own) - shared)) ** licenses.BANDS <= licenses.MISS_CHANCE


def test_quality_learns_from_labels(spark):
    texts = [prose(i, 80) if i % 2 else " ".join(f"{word.upper()}!!" for word in prose(i, 80).split()) for i in range(120)]
    documents = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(81, None)], "doc_id long, quality int")
    got = rows(quality.score_quality(documents, labels))
    assert all((got[i]["score"] > 0.5) == bool(i % 2) for i in range(80, 120))
    assert len(got) == 122 and 0 <= got[120]["score"] <= 1
    assert {row["score"] for row in quality.score_quality(documents, labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("trained", [True, False])
def test_language_model_is_a_distribution(spark, trained):
    documents = table(spark, [" ".join(random.Random(i).choices(["a", "b", "c"], k=50)) for i in range(40)] + [None, ""])
    training = documents if trained else documents.limit(0)
    counts = language_model.count_words(training)
    vocabulary, model = language_model.train(training, counts)
    word = np.arange(vocabulary.size)
    for near, far in ((0, 0), (1, vocabulary.size // 2), (vocabulary.size // 2, vocabulary.size - 1)):
        logs = model.log_probabilities(word, np.full(len(word), near), np.full(len(word), far))
        assert np.exp(logs).sum() == pytest.approx(1)
    got = rows(language_model.score_texts(documents, counts, vocabulary, model).withColumn("ok", F.col("score") <= 0))
    assert all(row["ok"] for row in got.values()) and got[40]["n_tokens"] == 1 and got[0]["n_known"] == (51 if trained else 0)


def test_language_model_learns_pairs_of_rare_words(spark):
    pairs = [(f"left{k}", f"right{k}") for k in range(600)]
    documents = table(spark, [" ".join(word for pair in random.Random(i).choices(pairs, k=300) for word in pair) for i in range(200)])
    counts = language_model.count_words(documents)
    vocabulary, model = language_model.train(documents.coalesce(1), counts)
    assert vocabulary.size == 1201 + language_model.SHARED
    for near, far in ((0, 0), (1, 1000), (1201, 700)):
        every = np.arange(vocabulary.size)
        logs = model.log_probabilities(every, np.full(len(every), near), np.full(len(every), far))
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)
    got = rows(language_model.score_texts(documents, counts, vocabulary, model))
    assert sum(row["score"] - row["base_score"] for row in got.values()) > 0.15 * sum(row["n_tokens"] for row in got.values())


@pytest.mark.parametrize("rows", [[3, 1, 3, 7, 3, 1, 0], [2, 5, 4], [6, 6]])
def test_repeated_rows_move_once_along_the_sum_of_their_slopes(rows):
    none = np.zeros(0, dtype=np.int64)
    vocabulary = language_model.Vocabulary(none, none, np.ones(9, dtype=np.int64), np.ones(9, dtype=np.int64), 1)
    trainer = language_model.Trainer(vocabulary, language_model.start_parameters(vocabulary), 1)
    draw = np.random.default_rng(5)
    slopes = {1: draw.standard_normal((len(rows), language_model.WIDTH), dtype=np.float32), 2: draw.standard_normal(len(rows), dtype=np.float32)}
    wanted = {}
    for part, every in slopes.items():
        total = np.zeros_like(trainer.now[part])
        np.add.at(total, rows, every)
        wanted[part] = trainer.now[part] + language_model.RATE * total / np.sqrt(1e-6 + total * total)
    trainer._move_by(np.array(rows), slopes)
    for part in wanted:
        assert trainer.now[part] == pytest.approx(wanted[part], abs=1e-6)


def test_base_scores_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_WORDS", 40)  # most words then share a group's vectors
    texts = [prose(i, 60) for i in range(12)] + [None, "", "never seen", prose(0, 60)]
    training = table(spark, texts[:12] + texts[15:])
    words = [word for text in [*texts[:12], texts[15]] for word in text.split()]
    seen = {word: words.count(word) for word in set(words)}
    total, distinct = len(words) + 13, len(seen) + 1
    counts = language_model.count_words(training)
    vocabulary, model = language_model.train(training, counts)
    assert len(vocabulary.words) <= 40 and (vocabulary.tokens, vocabulary.distinct) == (total, distinct)
    documents = table(spark, texts)
    got = rows(language_model.score_texts(documents.unionByName(documents), counts, vocabulary, model))
    for i, text in enumerate(texts):
        tokens = [seen.get(word, 0) for word in (text or "").split()] + [13]
        expected = sum(np.log10((count + 1) / (total + distinct + 1)) for count in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(count > 0 for count in tokens), total)
        assert got[i]["base_score"] == pytest.approx(expected) and got[i]["score"] <= 0
    # All words together, those of the groups included, have a probability of 1 at most.
    alone = language_model.score_texts(table(spark, [*seen]), counts, vocabulary, model).agg(F.sum(F.pow(F.lit(10.0), F.col("score")))).first()[0]
    assert 0 < alone <= 1


def test_long_texts_hash_like_short_ones(monkeypatch):
    text = prose(7, 5000)
    whole = shingles.word_hashes([text])[0]
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 1000)
    assert (shingles.word_hashes([text])[0] == whole).all()
    runs = list(shingles.blocks(["a" * 400, None, "b" * 700, text, "", "c"]))
    assert [(first, len(part)) for first, part in runs] == [(0, 2), (2, 1), (3, 1), (4, 2)]


def test_documents_given_twice_are_judged_as_if_given_once(spark):
    notice = " ".join(["This notice closes every page of the host and is the same on all of them"] * 2) + " " + prose(99, 12)
    documents = table(spark, [f"{prose(i, 60)}\n{notice}" for i in range(15)])
    once, twice = (rows(line_rules.judge_documents(docs)) for docs in (documents, documents.unionByName(documents)))
    assert {i: (row["kept"], row["removed_words"]) for i, row in once.items()} == {i: (row["kept"], row["removed_words"]) for i, row in twice.items()}
    assert all(row["kept"] for row in twice.values()) and sum(row["removed_words"] > 0 for row in twice.values()) == 14
