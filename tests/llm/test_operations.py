"""Each operation against a brute-force version or an exact round trip, on small tables
with nulls, empty texts, repeated rows and clashing column names. All rows are made up."""

import collections
import math
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.llm import sharding
from clickscope.llm.chats import chat_windows, escape, read_back, unescape
from clickscope.llm.decontaminate import benchmark_leaks
from clickscope.llm.jaccard_join import near_duplicate_groups
from clickscope.llm.language import fit_languages, predicted_language
from clickscope.llm.neighbours import nearest_neighbours
from clickscope.llm.packing import pack_documents
from clickscope.llm.repeats import merge_runs, front_coded, remove_repeats
from clickscope.llm.sharding import shuffle_into_shards
from clickscope.llm.token_counts import TokenCounter
from clickscope.llm.token_ids import WordTokenizer
from clickscope.llm.url_rules import judge_urls

DOCS = "doc_id bigint, text string, shard string, kept string, digest string"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    base, passage = prose(rng, 150), prose(rng, 90)
    edited = base.split()
    edited[70] = "changed"
    texts = [None, "", " ", "one", "one", base, base, " ".join(edited), prose(rng, 40) + " " + passage,
             passage + " é" + prose(rng, 60), prose(rng, 3000), "a" * 450, *[prose(rng, 80) for _ in range(20)]]
    rows = [(i, t, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS).repartition(3).checkpoint()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_whole_and_even(docs):
    out = shuffle_into_shards(docs, 4).collect()
    assert sorted((r["doc_id"], r["text"]) for r in out if r["text"]) == \
        sorted((r["doc_id"], r["text"]) for r in docs.collect() if r["text"])
    slots = collections.defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert {len(s) for s in slots.values()} <= {8, 9} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("allow", "com", "/"), ("block", "b.com", "/en"), ("allow", "a.b.com", "/en/x/")],
                                  "verdict string, host string, path string")
    urls = {"http://B.com/en?x": ("block", "b.com/en"), "http://a.b.com/en/x/1": ("allow", "a.b.com/en/x/"),
            "http://bb.com/en": ("allow", "com/"), "http://b.com": ("block", None), "b.com/en": ("block", None), None: ("block", None)}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, "http://bb.com/en"]], "url string, rule string")
    out = judge_urls(pages, rules, default="block").collect()
    assert len(out) == 7 and all((r["verdict"], r["rule"]) == urls[r["url"]] for r in out)


def test_neighbours_agree_with_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=16).tolist() for _ in range(600)] + [[1.0] * 16] * 9
    rows = list(enumerate(vectors)) + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id % 20 = 0 or vec_id = 900"), table).collect()
    matrix = np.array(vectors)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    got, right = collections.defaultdict(list), 0
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r["query_id"]].append(r["vec_id"])
    for query, ids in got.items():
        cosines = unit @ unit[query]
        cosines[query] = -2
        right += len(set(ids) & set(np.lexsort((np.arange(len(unit)), -cosines.round(12)))[:5].tolist()))
    assert len(got) == 31 and right >= 0.9 * 5 * 31
    assert got[600] == [601, 602, 603, 604, 605]


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    word = {"x": "abcde", "y": "vwxyz"}
    text = lambda lang: " ".join("".join(rng.choices(word[lang], k=5)) for _ in range(60))
    labelled = spark.createDataFrame([(i, text("xy"[i % 2]), "xy"[i % 2]) for i in range(60)], "doc_id long, text string, lang string")
    model = fit_languages(labelled)
    asked = spark.createDataFrame([(text("x"), "x"), (text("y"), "y"), (None, "und"), ("12 !", "und")], "text string, lang string")
    assert all(r[0] == r[1] for r in asked.select("lang", predicted_language(F.col("text"), model)["lang_pred"]).collect())
    assert fit_languages(labelled.limit(0)).languages == []


def test_texts_without_content_do_not_use_up_the_sample(spark):
    rows = [(i, None, "x") for i in range(400)] + [(400 + i, "some words here", "x") for i in range(3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(fit_languages(labelled, sample_docs=5).languages) == {"x"}


def test_learning_languages_holds_the_sample_once(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 60), "xyz"[i % 3]) for i in range(900)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    tracemalloc.start()
    try:
        width = fit_languages(labelled).centroids.shape[1]
        assert tracemalloc.get_traced_memory()[1] < 2.5 * 4 * width * len(rows)
    finally:
        tracemalloc.stop()


def test_large_draws_follow_the_same_law(monkeypatch):
    """Draws of 3 from cells of 2, 1 and 3 rows against the exact chances."""
    cells, rng = np.array([2, 1, 3]), np.random.default_rng(5)
    monkeypatch.setattr(sharding, "LARGEST_DRAW", 0)
    drawn = collections.Counter(tuple(sharding.draw_split(rng, cells, 3).tolist()) for _ in range(20000))
    for counts in [(a, b, 3 - a - b) for a in range(3) for b in range(2)]:
        chance = math.prod(math.comb(n, k) for n, k in zip(cells.tolist(), counts)) / math.comb(6, 3)
        assert abs(drawn[counts] / 20000 - chance) < 0.015


@pytest.mark.parametrize("chunk", [5, 64, 1 << 16])
def test_token_counts_equal_the_library(docs, chunk):
    from tokenizers import Tokenizer

    library, counter = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), TokenCounter(tokenizer("byte_bpe_50k.json"))
    odd = ["a\n \n b  c", "  x", "don't <|endoftext|>x", "\u0378 new", "漢字 é", "a \t b ", "aaaa" * 50]
    for text in odd + [r["text"][:600] for r in docs.collect() if r["text"]]:
        assert counter.count(text, chunk) == len(library.encode(text, add_special_tokens=False).ids), text[:40]


def test_jaccard_groups_agree_with_brute_force(docs):
    out = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs, words=3, percent=90).collect()}
    assert {i: c for i, c in out.items() if i != c} == {4: 3, 6: 5, 7: 5}


def test_jaccard_groups_of_five_words_and_of_empty_tables(docs):
    out = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert {i: c for i, c in out.items() if i != c} == {4: 3, 6: 5, 7: 5}
    assert near_duplicate_groups(docs.where("text is null")).collect() == [(0, 0, 0)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("find", [near_duplicate_groups, remove_repeats])
def test_only_the_tables_of_the_result_stay_on_disk(spark, docs, find):
    root = spark.conf.get("spark.checkpoint.dir")
    written = lambda: {f for f in os.listdir(root) if os.path.exists(os.path.join(root, f, "_SUCCESS"))}
    before = written()
    out = find(docs)
    assert len(written() - before) == 1 and out.count() == docs.count()


def test_chains_of_many_sets_agree_with_comparing_all_pairs(spark):
    rng = random.Random(8)
    words = prose(rng, 2500).split()
    starts = [0]
    while starts[-1] < 2300:
        starts.append(starts[-1] + rng.choice([1, 2, 3, 4, 7, 9]))
    texts = [" ".join(words[s:s + 120]) for s in starts] + [None, ""]
    sets = [{tuple(t.split()[i:i + 3]) for i in range(118)} if t else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).checkpoint()
    twice = table.unionAll(table)   # the same rows again, in the same order
    out = near_duplicate_groups(twice, words=3, percent=90).collect()
    assert len(texts) > 400 and 20 < len(set(group)) < 200
    assert sorted((r["doc_id"], r["component_id"]) for r in out) == sorted([*enumerate(group)] * 2)


def test_words_with_other_punctuation_are_not_encoded_again():
    words = WordTokenizer(tokenizer("word_bpe_49k.json"))
    library, seen = words.library, []

    class Watched:
        def encode(self, text, **options):
            seen.extend(text.split())
            return library.encode(text, **options)

    words.library = Watched()
    texts = ["Made, up words.", "(made up) words, up-made 12!", "", "words' (up).", "It's up's"]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    found = words.encode_batch(texts[:2]) + words.encode_batch(texts[2:])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert len(seen) == len(set(seen)) and seen.count("made") == 1


def test_packing_fills_sequences_without_gaps(docs):
    from tokenizers import Tokenizer

    packed = pack_documents(docs, tokenizer("word_bpe_49k.json"), 256).toPandas().sort_values(["sequence_id", "offset"])
    ends = (packed["offset"] + packed["length"] if "length" in packed else packed["offset"] + packed["ids"].str.len() // 4)
    assert (ends.groupby(packed["sequence_id"]).shift(1).fillna(0) == packed["offset"]).all() and ends.max() <= 256
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    ten = packed[packed["doc_id"] == 10].sort_values("piece")
    text = next(r["text"] for r in docs.collect() if r["doc_id"] == 10)
    assert np.frombuffer(b"".join(ten["ids"]), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0]


def test_repeated_strings_agree_with_brute_force(docs):
    least, rows = 400, [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    counts = collections.Counter(t[i:i + least] for _, t in rows for i in range(len(t) - least + 1))
    expected = []
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - least + 1):
            if counts[text[i:i + least]] > 1:
                gone[i:i + least] = True
        expected.append((doc, bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = remove_repeats(docs.withColumn("cut", F.lit(1)).withColumn("copies", F.lit(2)).withColumn("spans", F.lit(3)), least).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in found) == sorted(expected)
    assert {(r["digest"], r["cut"], r["copies"], r["spans"]) for r in found} == {("y", 1, 2, 3)}
    assert remove_repeats(docs.limit(0), least).count() == 0


def test_merged_runs_know_their_common_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(n)) for n in (0, 1, 30, 17, 5)]
    merged = [(runs[run][place], same) for run, place, same in merge_runs([front_coded(r) for r in runs])]
    assert [m[0] for m in merged] == sorted(s for r in runs for s in r)
    assert [m[1] for m in merged[1:]] == [len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(merged, merged[1:])]


def test_edited_benchmark_passages_are_found(spark, docs):
    rng = random.Random(8)
    item = prose(rng, 40)
    leaked = item[:60] + "#" + item[61:]
    table = docs.select("doc_id", "text").unionAll(
        spark.createDataFrame([(100, prose(rng, 50) + " " + leaked.upper() + " end"), (101, None)], "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(table, benchmark).collect()] == [(100, 7)]
    assert benchmark_leaks(table, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_must_occur_as_words(spark):
    table = spark.createDataFrame([(1, "so Two\nthirds, then"), (2, "two thirdsx"), (3, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, "two thirds"), (8, " "), (9, "")], "item_id bigint, text string")
    assert [tuple(r) for r in benchmark_leaks(table, benchmark).collect()] == [(1, 7, 3, 13, 0)]


def test_benchmark_passages_with_an_inserted_character_are_found_at_every_position(spark):
    rng = random.Random(11)
    item, filler = prose(rng, 40)[:80], prose(rng, 10)
    edited = item[:20] + "#" + item[21:40] + "#" + item[40:60] + "#" + item[61:]
    table = spark.createDataFrame([(n, filler[:n] + edited + filler) for n in range(20)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r["doc_id"]: r["edits"] for r in benchmark_leaks(table, benchmark).collect()}
    assert found == dict.fromkeys(range(20), 3)


def test_chats_read_back_whole(spark):
    rng = random.Random(4)
    marks = r"</s>[INST] \</s> ok \\[/INST]"
    turns = [(1, None, None, None), (1, 0, "system", "be kind"), (2, 0, "tool", marks), (2, 1, "assistant", marks)]
    turns += [(1, i, "assistant" if i % 2 else "user", prose(rng, 30) + marks) for i in range(1, 40)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows(table, F.size(F.split("text", " ")), budget=150, history=60)
    assert windows.where("conv_id = 1").count() > 5
    whole = {r["conv_id"]: r for r in read_back(windows).collect()}
    ordered = sorted(((r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "") for r in turns))
    for conv, row in whole.items():
        said = "".join(f"{r[2]}\n{r[3]}\n" for r in ordered if r[0] == conv)
        learnt = "".join(r[3] for r in ordered if r[0] == conv and r[2] == "assistant")
        sha = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
        assert (row["turns_sha256"], row["loss_sha256"]) == (sha(said), sha(learnt))
    assert unescape(escape(marks)) == marks
