"""Language identification, quality rules, repeated passages and near duplicates."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispersa.llm import language, line_quality, near_duplicates, repeated_spans
from dispersa.llm.components import connected_components

from .conftest import prose, words


def test_languages_are_told_apart(spark, make_docs, odd_texts):
    """Two made-up languages with different syllables."""
    def text(seed, vowels):
        return " ".join(words(seed, 60)).translate(str.maketrans("aeiou", vowels))
    rows = [(i, text(i, "aaeei"), "aa") for i in range(40)] + [(i, text(i, "ouuoo"), "oo") for i in range(40, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, learn_from=F.col("doc_id") % 4 != 2)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows)
    odd = {r.doc_id: r for r in language.identify(make_docs(*enumerate(odd_texts), (None, "bada")), model).collect()}
    assert [i for i, r in odd.items() if r.lang_pred == "und"] == [
        i for i, t in enumerate(odd_texts) if not re.search(r"[^\W\d_]", t or "")]
    assert odd[None].lang_pred in ("aa", "oo")
    kept = language.keep_identified(make_docs(*enumerate(odd_texts), (None, "bada"), (99, text(3, "aaeei"))), model)
    assert kept.columns == make_docs().columns and {None, 99} < {r.doc_id for r in kept.collect()} <= {i for i, r in odd.items() if r.lang_pred != "und"} | {99}
    nothing = language.fit(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in language.identify(docs, nothing).collect()} == {("und", 0.0)}


def test_many_languages_keep_their_words(spark):
    """A hundred made-up languages, one of them with a single document."""
    rows = [(i, " ".join(f"{w}{chr(0x4E00 + i % 99)}" for w in words(i % 3, 60)), f"l{i % 99:02}") for i in range(297)]
    docs = spark.createDataFrame([*rows, (1000, "dolo muru tonu", "oo")], "doc_id long, text string, lang string")
    model = language.fit(docs, words_per_language=30)
    assert len(model.languages) == 100 and len(model.rows[0]) == 99 * 30 + 3
    assert {r.lang_pred for r in language.identify(docs.where("lang = 'oo'"), model).collect()} == {"oo"}


def brute_quality(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    seen = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(seen))


def test_quality_measures_equal_a_plain_count(make_docs, odd_texts):
    texts = odd_texts[:-2] + ["a b c a b c a", "x y\nx y\nz\n\nx y", "# | <b> a\u00a0b", "a a a a a"]
    got = {r.doc_id: r for r in line_quality.judge(make_docs(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_quality(text), text
        assert r.base_failed and not r.kept


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark, make_docs):
    menu = "Home about contact news 12"
    carriers = [(i, f"{menu}\n{prose(i)}") for i in range(8)]
    mostly_menu = (100, "\n".join([prose(100, 55), *[menu] * 20]))
    copies = [(i, prose(500)) for i in range(200, 230)]
    docs = make_docs(*carriers, mostly_menu, *copies, (None, prose(7)), copies[0])
    got = {r.doc_id: r for r in line_quality.judge(docs, max_documents=5).collect()}
    assert not got[100].kept
    assert all(r.kept for i, r in got.items() if i != 100)
    assert [len(got[i].boilerplate) for i, _ in carriers] == [0] + [1] * 7
    clean = line_quality.clean(docs, max_documents=5)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r for r in clean.collect()}
    assert texts[0].text == carriers[0][1]
    assert texts[1].text == prose(1) and texts[1].n_chars == len(prose(1)) and 100 not in texts
    assert clean.count() == docs.count() - 1
    assert line_quality.clean(docs.limit(0)).count() == 0
    # other hosts have lines of their own
    alone = docs.withColumn("source", F.col("doc_id").cast("string"))
    assert line_quality.judge(alone, max_documents=5).agg(F.max(F.size("boilerplate"))).first()[0] == 0


def test_one_of_many_edited_copies_stays_whole(make_docs):
    shared = [" ".join(words(i, 8)) for i in range(12)]
    copies = [(i, "\n".join([*shared, f"edited {' '.join(words(1000 + i, 5))}"])) for i in range(10, 40)]
    short = (1, "\n".join(shared[:5]))  # fails by itself, so it may not keep lines from the others
    kept = line_quality.clean(make_docs(*reversed(copies), short, (None, copies[0][1] + "\nlast"))).collect()
    assert [(r.doc_id, r.text) for r in kept] == copies[:1]
    without_ids = line_quality.clean(make_docs(*((None, text) for _, text in copies))).collect()
    assert sorted(r.text for r in without_ids) == sorted(text for _, text in copies)


def test_long_notices_are_boilerplate(make_docs):
    notice = " ".join(words(70, 40))
    pages = [(i, f"{notice}\n{prose(i, 20)}") for i in range(25)]
    articles = [(i, f"{prose(i)}\n{notice}") for i in range(30, 35)]
    texts = {r.doc_id: r.text for r in line_quality.clean(make_docs(*pages, *articles)).collect()}
    assert texts == {0: pages[0][1]} | {i: prose(i) for i, _ in articles}


def test_large_hosts_may_repeat_ordinary_lines_more_often(spark, make_docs):
    thanks = [(i, f"{prose(i)}\nThanks.") for i in range(22)]
    menu = [(i, f"{prose(i)}\nHome about contact") for i in range(100, 130)]
    small = make_docs(*thanks, *menu)
    others = spark.range(1000, 5400).select(F.col("id").alias("doc_id"), F.format_string("Page %d", "id").alias("text"), F.lit("a").alias("source"))
    for docs, losing in ((small, 21 + 29), (small.select(*others.columns).union(others), 29)):
        assert line_quality.judge(docs).where("not base_failed and size(boilerplate) > 0").count() == losing


def test_repeated_passages_stay_once(make_docs, odd_texts):
    passage = prose(900, 60)
    docs = make_docs((3, f"{prose(1)} {passage} {prose(2)}"), (1, f"{prose(3)}\n{passage}"), (2, prose(4)), (5, passage),
                     (6, f"{passage}\n{prose(6)}\n{passage}"), (None, passage), (7, None), (8, ""), (9, "Short one. Short one."))
    got = {r["row"].doc_id: r for r in repeated_spans.remove_repeats(docs).collect()}
    text = {i: r["row"].text for i, r in got.items()}
    assert text[1] == f"{prose(3)}\n{passage}" and text[2] == prose(4)
    assert passage not in text[3] and text[3].startswith(prose(1)) and text[3].endswith(prose(2))
    assert text[5] == "" and text[6].strip() == prose(6)
    assert text[None] == passage and text[7] is None and text[8] == "" and text[9] == "Short one. Short one."
    assert got[5].n_removed > 0 and got[5]["row"].n_chars == 0
    assert repeated_spans.remove_repeats(docs.limit(0)).count() == 0


def test_a_passage_inside_long_sentences_is_found():
    shared = " ".join(words(77, 80))
    first, second = (f"{' '.join(words(s, 40))} {shared} {' '.join(words(s + 1, 40))}" for s in (1, 3))
    known = repeated_spans.runs(repeated_spans.sentences(first), 25)[0]
    left = repeated_spans.remove_spans(second, known, 25)[0]
    assert len(left.split()) < 110 and left.startswith(" ".join(words(3, 40)[:30]))


def test_short_passages_inside_long_sentences_are_found():
    for n in range(51, 66):
        for seed in range(1000 * n, 1000 * n + 50, 10):
            shared = words(seed, n)
            first, second = (" ".join([*words(seed + k, 40), *shared, *words(seed + k + 1, 40)]) for k in (1, 3))
            known = repeated_spans.runs(repeated_spans.sentences(first), 25)[0]
            assert repeated_spans.remove_spans(second, known, 25)[1] > 0, (n, seed)


def test_passages_without_spaces_are_found():
    def passage(seed):  # made-up sentences of ten Chinese characters
        rng = random.Random(seed)
        return "".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(10)) + "。" for _ in range(5))
    known = repeated_spans.runs(repeated_spans.sentences(passage(1) + passage(2)), 25)[0]
    assert repeated_spans.remove_spans(passage(3) + passage(2) + passage(4), known, 25) == (passage(3) + passage(4), 5)
    assert repeated_spans.count_words(["ab", "c日本d", "é"]) == 6


def test_sentences_add_up_to_the_text(odd_texts):
    for text in filter(None, odd_texts):
        assert "".join(repeated_spans.sentences(text)) == text


def brute_groups(texts, percent=85):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and both and 100 * both >= percent * union and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("block, percent", [(500, 85), (8, 85), (30, 60), (500, 95)])
def test_near_duplicates_equal_all_pairs(make_docs, odd_texts, block, percent):
    rng, texts = random.Random(5), {}
    for family in range(6):
        base = words(family, 200)
        for copy in range(25):
            own = list(base)
            for _ in range(rng.randint(0, 6 if percent > 60 else 25)):
                own[rng.randrange(len(own))] = "changed" + str(rng.randint(0, 10**6))
            texts[1000 - family * 30 - copy] = " ".join(own).upper() if copy % 2 else " ".join(own)
    texts |= dict(enumerate(odd_texts)) | {50: "one two", 51: "ONE  two", 52: "two one"}
    docs = make_docs(*texts.items(), (None, texts[50]), (50, texts[50]))
    rows = near_duplicates.group_duplicates(docs, percent, block=block).collect()
    want = brute_groups(texts, percent)
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (*want[r.doc_id], r.doc_id == want[r.doc_id][1])
    left = near_duplicates.drop_duplicates(docs, percent=percent, block=block)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({g for _, g in want.values()})
    assert near_duplicates.group_duplicates(docs.limit(0)).count() == 0


def test_duplicates_meet_in_a_bucket_whose_smallest_and_largest_ids_are_strangers(spark):
    def signature(*parts):  # 120 values, a quarter for each part
        return np.repeat(np.array(parts, "<u2"), 30).tobytes()

    # all share one band; 3 and 4 agree, as do 5 and 6, and 7 is alone
    strangers = [(1, signature(1, 1, 1, 1)), (9, signature(9, 9, 9, 9)), (7, signature(7, 7, 7, 7))]
    pairs = [(3, signature(3, 3, 3, 3)), (4, signature(3, 3, 3, 4)), (5, signature(5, 5, 5, 5)), (6, signature(5, 5, 5, 6))]
    sketches = spark.createDataFrame([(i, [77, i], bytearray(s)) for i, s in strangers + pairs],
                                     "doc_id long, bands array<long>, signature binary")
    family = {r.node: r.component for r in near_duplicates.families(sketches, 0.6).collect()}
    assert family.get(4) == family.get(3, 3) and family.get(6) == family.get(5, 5)
    assert not {1, 9} & {*family, *family.values()}


@pytest.mark.parametrize("one_task", [0, 1000])
def test_components_of_long_paths_and_stars(spark, one_task):
    rng = random.Random(1)
    path = list(range(100, 160))
    rng.shuffle(path)
    links = [*zip(path, path[1:]), *((5, i) for i in range(200, 240)), (7, 7), (9, 8), (8, 9)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), one_task).collect())
    assert got == {i: 100 for i in path if i != 100} | {i: 5 for i in range(200, 240)} | {9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
